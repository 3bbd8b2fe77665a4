"""Sources and sinks: bus options, landing folders, archives, the bar store."""

import datetime
import glob
import os
import shutil

from ticksmith.operators.decode import decode_lines, decode_ticks
from ticksmith.schemas import BAR_SCHEMA
from ticksmith.sources import archive as ar
from ticksmith.sources import barstore as bs
from ticksmith.sources import bus
from ticksmith.sources.files import landing_lines, record_stream
from ticksmith.streaming import live
from ticksmith.streaming.sinks import AVAILABLE_NOW, run_to_end

T0 = datetime.datetime(2026, 4, 15, 2, 0)


def _bars(spark, rows):
    out = []
    for sym, minute, vol in rows:
        ws = T0 + datetime.timedelta(minutes=minute)
        out.append((sym, 1.0, vol, 1.0, 1.0, ws, ws + datetime.timedelta(minutes=1)))
    return spark.createDataFrame(out, BAR_SCHEMA)


def test_bus_source_options():
    opts = bus.bus_source_options("b:9092", max_offsets_per_trigger=7200)
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "stock-ticks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "7200",
    }
    assert bus.bus_sink_options("b:9092", "t") == {"kafka.bootstrap.servers": "b:9092", "topic": "t"}


def test_landing_folder_reads_lines_of_every_file(spark, scratch):
    # A made-up landing folder; one line is deliberately not JSON.
    day = os.path.join(scratch, "landing", "ticks", "date=2026-04-15")
    os.makedirs(day)
    with open(os.path.join(day, "a.jsonl"), "w", encoding="utf-8") as f:
        f.write('﻿{"symbol":"AAA","price":1.0,"volume":1,"timestamp":1}\r\n\r\n')
        f.write('{ "timestamp": 2, "volume": 2, "symbol": "BBB", "price": 2 }\r\n')
    with open(os.path.join(day, "b.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"symbol":"CCC","price":3.0}\nnot json\n')
    got = sorted((r.symbol or "", r.price) for r in decode_lines(landing_lines(spark, f"{scratch}/landing")).collect())
    assert got == [("", None), ("AAA", 1.0), ("BBB", 2.0), ("CCC", 3.0)]


def test_archive_rerun_replaces_the_partitions_it_writes(spark, scratch):
    path = f"{scratch}/archive"
    bars = _bars(spark, [("AAA", 0, 1), ("AAA", 1, 2)])
    other_day = _bars(spark, [("AAA", 60 * 24, 3)])
    ar.write_archive(ar.bar_archive_rows(bars.unionByName(other_day)), path)
    ar.write_archive(ar.bar_archive_rows(bars), path)
    back = ar.read_archive(spark, path, ar.BAR_ARCHIVE_SCHEMA)
    assert back.count() == 3
    assert back.columns == ["window", "symbol", "avg_price", "total_volume", "high_price", "low_price", "date"]
    assert {r.date for r in back.collect()} == {datetime.date(2026, 4, 15), datetime.date(2026, 4, 16)}
    today = ar.bar_archive_rows(bars, ar.PROCESSING_DATE).select("date").distinct().collect()
    assert len(today) == 1


def test_store_put_and_upsert_are_idempotent(spark, scratch):
    path = f"{scratch}/store"
    bs.append_bars(_bars(spark, [("AAA", 0, 1), ("AAA", 0, 1), ("AAA", 0, 2), ("BBB", 70, 5)]), path)
    new = _bars(spark, [("AAA", 0, 2), ("AAA", 1, 3)])
    bs.put_bars(spark, path, new)
    bs.put_bars(spark, path, new)
    stored = bs.read_store(spark, path)
    assert stored.count() == 4
    assert sorted((r.symbol, r.total_volume) for r in stored.collect()) == [
        ("AAA", 1), ("AAA", 2), ("AAA", 3), ("BBB", 5)
    ]
    bs.upsert_bars(spark, path, _bars(spark, [("AAA", 0, 9)]))
    bs.upsert_bars(spark, path, _bars(spark, [("AAA", 0, 9)]))
    assert sorted((r.symbol, r.total_volume) for r in bs.read_bars(spark, path).collect()) == [
        ("AAA", 3), ("AAA", 9), ("BBB", 5)
    ]


def test_store_range_read_prunes_partitions_and_pushes_bounds(spark, scratch, capsys):
    path = f"{scratch}/store"
    bs.append_bars(_bars(spark, [("AAA", m, m) for m in range(0, 600, 7)]), path)
    got = bs.read_lookback(spark, path, T0 + datetime.timedelta(minutes=300))
    assert sorted(r.total_volume for r in got.collect()) == [m for m in range(0, 600, 7) if 295 <= m < 300]
    got.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


def test_missing_store_reads_as_empty(spark, scratch):
    assert bs.read_bars(spark, f"{scratch}/nothing").count() == 0


def test_latest_end_reads_only_the_newest_dates(spark, scratch):
    from ticksmith.operators.history import latest_end

    path = f"{scratch}/store"
    bs.append_bars(_bars(spark, [("AAA", m, 1) for m in (0, 5, 60 * 24 * 3 + 7)]), path)
    micros = int(T0.replace(tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    assert latest_end(bs.read_store(spark, path)) == micros + (60 * 24 * 3 + 8) * 60_000_000
    assert latest_end(_bars(spark, [("AAA", 3, 1)])) == micros + 4 * 60_000_000
    assert bus.bus_source_options("b", min_partitions=64)["minPartitions"] == "64"


def test_compacting_the_live_log_is_idempotent(spark, scratch):
    store, log = f"{scratch}/store", f"{scratch}/log"
    bs.append_bars(_bars(spark, [("AAA", 0, 1)]), store)
    bs.write_batch(_bars(spark, [("AAA", 1, 2), ("AAA", 60 * 24 + 5, 3)]), log, 0)
    bs.write_batch(_bars(spark, [("AAA", 1, 2), ("AAA", 60 * 24 + 5, 3)]), log, 0)
    assert bs.read_log(spark, log).count() == 2
    for _ in range(2):
        bs.compact_log(spark, store, log, datetime.date(2026, 4, 16))
    assert sorted(r.total_volume for r in bs.read_store(spark, store).collect()) == [1, 2]


def test_settled_archive_holds_the_committed_ticks_by_event_date(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/tick_records.parquet").repartition(4)
    records.write.parquet(f"{scratch}/in")
    stream = record_stream(spark, f"{scratch}/in", "*.parquet", max_files_per_trigger=1)
    run_to_end(live.start_tick_archive(stream, f"{scratch}/live", f"{scratch}/ck", AVAILABLE_NOW))
    # A file that a failed task left behind is not in the commit log.
    day = next(name for name in os.listdir(f"{scratch}/live") if name.startswith("date="))
    part = next(name for name in os.listdir(f"{scratch}/live/{day}") if name.endswith(".parquet"))
    shutil.copy(f"{scratch}/live/{day}/{part}", f"{scratch}/live/{day}/part-left-behind.parquet")

    ticks = decode_ticks(records)

    def settle(**kwargs):
        ar.settle_tick_archive(spark, f"{scratch}/live", f"{scratch}/settled", **kwargs)
        stored = ar.read_archive(spark, f"{scratch}/settled", ar.TICK_ARCHIVE_SCHEMA)
        assert stored.exceptAll(ar.tick_archive_rows(ticks)).count() == 0 and stored.count() == ticks.count()
        return {r.date: r.n_files for r in ar.archive_files(spark, f"{scratch}/settled").collect()}

    assert set(settle().values()) == {1}
    assert set(settle().values()) == {1}
    assert max(settle(file_bytes=8192).values()) > 2
    # The live archive goes on.
    records.limit(5).write.mode("append").parquet(f"{scratch}/in")
    stream = record_stream(spark, f"{scratch}/in", "*.parquet")
    run_to_end(live.start_tick_archive(stream, f"{scratch}/live", f"{scratch}/ck", AVAILABLE_NOW))
    assert spark.read.parquet(f"{scratch}/live").count() == ticks.count() + 5


def test_each_large_file_of_a_settled_archive_has_its_own_task(spark, scratch):
    # Made-up ticks: 500 on each of eight days.
    ticks = spark.range(4000).selectExpr(
        "'AAA' symbol", "double(id) price", "int(id) volume", "1776218400000L + id * 172800 timestamp",
        "timestamp_millis(1776211200000L + id * 172800) event_time",
    )
    ar.tick_archive_rows(ticks, ar.PROCESSING_DATE).repartition(4).write.partitionBy("date").parquet(f"{scratch}/live")
    size = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/live/*/*.parquet"))
    ar.settle_tick_archive(spark, f"{scratch}/live", f"{scratch}/settled", file_bytes=size // 16)
    files = glob.glob(f"{scratch}/settled/*/*.parquet")
    assert 16 <= len(files) <= 24 and len({os.path.basename(f).split("-")[1] for f in files}) == len(files)
    assert ar.read_archive(spark, f"{scratch}/settled", ar.TICK_ARCHIVE_SCHEMA).drop("date").exceptAll(ticks).count() == 0
