"""Streaming: watermark, late data, archives, restarts, and stream = batch."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from ticksmith.operators.decode import decode_ticks
from ticksmith.plans import batch
from ticksmith.schemas import RECORD_SCHEMA
from ticksmith.sources.files import record_stream
from ticksmith.streaming import bars as sb
from ticksmith.streaming import late, live
from ticksmith.streaming.sinks import AVAILABLE_NOW, CheckpointMismatch, run_to_end, start_parquet_sink

B = 1776218400000  # 2026-04-15 02:00:00 UTC


def _at(seconds):
    return datetime.datetime(2026, 4, 15, 2, 0) + datetime.timedelta(seconds=seconds)


def _write_batch(spark, folder, ticks):
    """Append one file of made-up bus records, one tick per (seconds after
    B, volume)."""
    rows = []
    for i, (sec, vol) in enumerate(ticks):
        payload = {"symbol": "AAA", "price": 100.0, "volume": vol}
        if sec is not None:
            payload["timestamp"] = B + sec * 1000
        rows.append((b"AAA", json.dumps(payload).encode(), "t", 0, i, _at(0), 1))
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


F5_BATCHES = [
    [(10, 1), (70, 2)],
    [(20, 4), (120, 8), (None, 128)],
    [(130, 16)],
    [(30, 32), (190, 64)],
]


def _replay(spark, folder):
    return record_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


def test_watermark_emits_each_bar_once_and_drops_late_ticks(spark, scratch):
    folder = os.path.join(scratch, "in")
    for b in F5_BATCHES:
        _write_batch(spark, folder, b)
    q = start_parquet_sink(sb.record_bar_stream(_replay(spark, folder)), f"{scratch}/bars", f"{scratch}/ck",
                           (), AVAILABLE_NOW)
    run_to_end(q)
    got = {r.window_start: r.total_volume for r in spark.read.parquet(f"{scratch}/bars").collect()}
    assert got == {_at(0): 5, _at(60): 2}
    ticks = spark.createDataFrame(
        [(i, _at(s), v) for i, b in enumerate(F5_BATCHES) for s, v in b if s is not None],
        "batch_id long, event_time timestamp, volume int",
    )
    marks = {r.batch_id: r.watermark for r in sb.batch_watermarks(ticks).collect()}
    assert marks == {0: None, 1: _at(10), 2: _at(60), 3: _at(70), 4: _at(130)}
    late = sb.dropped_as_late(ticks, sb.batch_watermarks(ticks)).collect()
    assert [(r.batch_id, r.volume) for r in late] == [(3, 32)]


def test_tick_archive_keeps_every_row_and_restart_resumes(spark, scratch):
    folder = os.path.join(scratch, "in")
    for b in F5_BATCHES:
        _write_batch(spark, folder, b)
    out, ck = f"{scratch}/archive", f"{scratch}/ck"
    run_to_end(live.start_tick_archive(_replay(spark, folder), out, ck, AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == 8
    _write_batch(spark, folder, [(200, 1)])
    run_to_end(live.start_tick_archive(_replay(spark, folder), out, ck, AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == 9
    with pytest.raises(CheckpointMismatch):
        live.start_tick_archive(_replay(spark, folder), out, f"{scratch}/fresh", AVAILABLE_NOW)
    assert spark.read.parquet(out).count() == 9
    assert not os.path.exists(f"{scratch}/fresh/commits")


def test_bar_archive_resumes_open_windows(spark, scratch):
    folder = os.path.join(scratch, "in")
    for b in F5_BATCHES[:2]:
        _write_batch(spark, folder, b)
    out, ck = f"{scratch}/bars", f"{scratch}/ck"
    run_to_end(live.start_bar_archive(_replay(spark, folder), out, ck, AVAILABLE_NOW))
    for b in F5_BATCHES[2:]:
        _write_batch(spark, folder, b)
    run_to_end(live.start_bar_archive(_replay(spark, folder), out, ck, AVAILABLE_NOW))
    got = {r.window.start: r.total_volume for r in spark.read.parquet(out).collect()}
    assert got == {_at(0): 5, _at(60): 2}


def _closed(df, ticks):
    w = ticks.agg(F.max("event_time")).first()[0] - datetime.timedelta(minutes=1)
    return df.where(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(w))


def test_landing_folder_as_a_text_stream(spark, scratch):
    from ticksmith.operators.decode import decode_lines
    from ticksmith.sources.files import landing_line_stream

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up landing files: a byte-order mark, CRLF endings, a blank line.
    lines = [
        "﻿" + json.dumps({"symbol": "AAA", "price": 1.0, "volume": 1, "timestamp": B + 1_000}) + "\r",
        "",
        json.dumps({"symbol": "AAA", "price": 3.0, "volume": 2, "timestamp": B + 50_000}) + "\r",
        json.dumps({"symbol": "AAA", "price": 9.0, "volume": 4, "timestamp": B + 200_000}) + "\r",
    ]
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    bars = sb.flat_bar_stream(decode_lines(landing_line_stream(spark, folder)))
    q = start_parquet_sink(bars, f"{scratch}/bars", f"{scratch}/ck", (), AVAILABLE_NOW)
    run_to_end(q)
    got = [(r.window_start, r.avg_price, r.total_volume) for r in spark.read.parquet(f"{scratch}/bars").collect()]
    assert got == [(_at(0), 2.0, 3)]


def test_live_job_gated_to_sessions_sees_only_session_ticks(spark, scratch):
    folder = os.path.join(scratch, "in")
    # Made-up ticks: 02:00 UTC is 09:00 in the exchange's zone; 04:40 UTC is
    # lunch. Gated ticks alone drive the watermark, so the in-session tick at
    # 02:03 is what closes the 02:00 bar.
    _write_batch(spark, folder, [(0, 1), (30, 2), (180, 16), (2 * 3600 + 40 * 60, 4), (2 * 3600 + 45 * 60, 8)])
    tables = live.ParquetTables(f"{scratch}/store", f"{scratch}/alerts")
    q = live.start_store_and_alert(_replay(spark, folder), tables, f"{scratch}/ck", AVAILABLE_NOW,
                                   sessions_only=True)
    run_to_end(q)
    got = {r.window_start: r.total_volume for r in tables.read_bars(spark).collect()}
    assert got == {_at(0): 3}


def test_live_job_refuses_a_new_checkpoint_on_stored_batches(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write_batch(spark, folder, [(0, 1), (180, 2)])
    tables = live.ParquetTables(f"{scratch}/store", f"{scratch}/alerts")
    run_to_end(live.start_store_and_alert(_replay(spark, folder), tables, f"{scratch}/ck", AVAILABLE_NOW))
    before = tables.read_bars(spark).collect()
    assert len(before) == 1
    with pytest.raises(CheckpointMismatch):
        live.start_store_and_alert(_replay(spark, folder), tables, f"{scratch}/new", AVAILABLE_NOW)
    assert tables.read_bars(spark).collect() == before
    _write_batch(spark, folder, [(400, 4)])
    run_to_end(live.start_store_and_alert(_replay(spark, folder), tables, f"{scratch}/ck", AVAILABLE_NOW))
    assert tables.read_bars(spark).count() == 2


def test_all_queries_stop_when_one_ends(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write_batch(spark, folder, [(0, 1)])
    spark.streams.resetTerminated()
    short = live.start_tick_archive(_replay(spark, folder), f"{scratch}/a", f"{scratch}/cka", AVAILABLE_NOW)
    endless = live.start_bar_archive(_replay(spark, folder), f"{scratch}/b", f"{scratch}/ckb", {"processingTime": "1 second"})
    live.await_any_then_stop(spark, [short, endless], timeout=60)
    assert not short.isActive and not endless.isActive


def test_late_tick_report_resumes_and_a_retry_leaves_one_copy(spark, scratch):
    folder, report, ticks = os.path.join(scratch, "in"), f"{scratch}/report", f"{scratch}/late"

    def run(checkpoint="ck"):
        run_to_end(late.start_late_tick_report(record_stream(spark, folder, "*.parquet"), ticks, report,
                                               f"{scratch}/{checkpoint}", AVAILABLE_NOW))

    for batch_ticks in ([(10, 1), (190, 2)], [(20, 4), (130, 8), (30, None)], [(125, 16)]):
        _write_batch(spark, folder, batch_ticks)
        run()
    rows = late.read_report(spark, report).orderBy("trigger_time").collect()
    assert [(r.n_records, r.n_late, r.late_volume, r.oldest_event_time) for r in rows] == [
        (2, 0, 0, None), (3, 2, 4, _at(20)), (1, 0, 0, None)]
    assert [r.watermark for r in rows] == [datetime.datetime(1970, 1, 1), _at(130), _at(130)]
    again = decode_ticks(spark.read.parquet(folder).withColumn("appended", F.col("timestamp")), keep=("appended",))
    late.LateTicks(ticks, report)(again.limit(0), 2)
    assert late.read_report(spark, report).count() == 2 and late.read_late_ticks(spark, ticks).count() == 2
    with pytest.raises(CheckpointMismatch):
        run("new")
