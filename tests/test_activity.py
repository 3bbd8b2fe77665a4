"""Streams that remember ticks or alerts: their results do not depend on how the
records are cut into micro-batches, nor on restarts."""

import datetime
import json

import pytest

from ticksmith.operators.decode import decode_ticks
from ticksmith.schemas import ALERT_SCHEMA, RECORD_SCHEMA
from ticksmith.sources.files import record_stream
from ticksmith.streaming import activity
from ticksmith.streaming import bars as sb
from ticksmith.streaming.sinks import AVAILABLE_NOW, run_to_end, start_parquet_sink

T0 = datetime.datetime(2026, 4, 15, 2, 0)  # the start of a morning session
MILLIS = 1776218400000


def _at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


def _records(spark, ticks):
    """Made-up bus records of ``(symbol, seconds after T0, volume)``."""
    rows = [(None if s is None else s.encode(),
             json.dumps({"symbol": s, "price": 100.0, "volume": v, "timestamp": MILLIS + int(t * 1000)}).encode(), "t", 0, i, T0, 1)
            for i, (s, t, v) in enumerate(ticks)]
    return spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)


def _run(spark, scratch, batches, build, read=record_stream):
    """Deliver one batch after another to the stream, which is started anew for
    each; returns its output and its last progress."""
    query = None
    for batch in batches:
        batch.write.mode("append").parquet(f"{scratch}/in")
        query = start_parquet_sink(build(read(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/ck", (), AVAILABLE_NOW)
        run_to_end(query)
    return spark.read.parquet(f"{scratch}/out"), query


def test_copies_in_later_batches_do_not_count(spark, scratch):
    batches = [
        [("A", 10, 1), ("A", 10, 1), (None, 10, 1), ("A", 100, 2)],
        # The watermark is at 40 seconds: the first minute is still open.
        [("A", 10, 1), ("A", 30, 4), (None, 10, 1)],
        [("A", 200, 8), ("A", 30, 4)],
        # Too late for its minute.
        [("A", 10, 1), ("A", 400, 16)],
    ]
    got, query = _run(spark, scratch, [_records(spark, b) for b in batches], sb.deduplicated_bar_stream)
    assert sorted((r.symbol or "", r.window_start, r.total_volume) for r in got.collect()) == [
        ("", _at(0), 1), ("A", _at(0), 5), ("A", _at(60), 2), ("A", _at(180), 8)]
    # One open minute is left: its bar and the digest of its tick.
    assert [s.numRowsTotal for s in query.lastProgress.stateOperators] == [1, 1]


TICKS = [("A", 0, 1), ("A", 29.999, 2), ("A", 59.999, 4), ("A", 85, 8), ("B", 10, 1), ("B", 10, 1), (None, 20, 2), (None, 49, 2),
         ("A", 500, 16), ("B", 310, 1), ("B", 700, 2), ("A", 9100, 1), ("A", 20000, 1)]


@pytest.mark.parametrize("cuts", [(), (4,), (1, 3, 7, 10)])
def test_bursts_grow_over_batches(spark, scratch, cuts):
    bounds = [0, *cuts, len(TICKS)]
    batches = [_records(spark, TICKS[i:j]) for i, j in zip(bounds, bounds[1:])]
    got, _ = _run(spark, scratch, batches, lambda records: activity.trading_bursts(decode_ticks(records)))
    rows = sorted((r.symbol or "", r.burst_start, r.burst_end, r.n_ticks, r.total_volume) for r in got.collect())
    assert rows == [
        ("", _at(20), _at(49), 2, 4),
        ("A", _at(0), _at(29.999), 2, 3), ("A", _at(59.999), _at(85), 2, 12), ("A", _at(500), _at(500), 1, 16),
        ("A", _at(9100), _at(9100), 1, 1),
        ("B", _at(10), _at(10), 2, 2), ("B", _at(310), _at(310), 1, 1), ("B", _at(700), _at(700), 1, 2),
    ]


@pytest.mark.parametrize("cuts", [(), (4,), (1, 3, 7, 10)])
def test_each_silence_raises_one_alert(spark, scratch, cuts):
    bounds = [0, *cuts, len(TICKS)]
    batches = [_records(spark, TICKS[i:j]) for i, j in zip(bounds, bounds[1:])]
    got, _ = _run(spark, scratch, batches, lambda records: activity.silence_alerts(decode_ticks(records)))
    # The session ends after 9,000 seconds; the tick after that is outside.
    assert sorted((r.symbol, r.last_event_time, r.alert_time, r.session) for r in got.collect()) == [
        (s, _at(t), _at(t + 300), "morning") for s, t in (("A", 85), ("A", 500), ("B", 10), ("B", 310), ("B", 700))]


def test_a_silence_at_the_end_of_the_session_raises_no_alert(spark, scratch):
    ticks = [("A", 8700, 1), ("B", 8700.001, 1), ("C", 20000, 1)]
    got, _ = _run(spark, scratch, [_records(spark, ticks)], lambda records: activity.silence_alerts(decode_ticks(records)))
    assert [(r.symbol, r.alert_time) for r in got.collect()] == [("A", _at(9000))]


def test_alerts_pair_over_batches_and_are_forgotten(spark, scratch):
    def alerts(rows):
        return spark.createDataFrame([(_at(60 * m), s, k, float(m), 2.0, 1.0) for s, m, k in rows], ALERT_SCHEMA).coalesce(1)

    jump, high = "PRICE_JUMP", "HIGH_VOLUME"
    batches = [
        [("A", 0, jump), ("A", 0, high), ("B", 0, jump), (None, 0, jump), (None, 0, high), ("C", 3, high)],
        [("A", 5, high), ("B", 6, high), ("C", 4, jump), ("A", 2, jump)],
        [("D", 200, jump)],
        [("D", 201, high)],
    ]
    got, query = _run(spark, scratch, [alerts(b) for b in batches], sb.confirmed_jumps,
                      lambda s, folder: s.readStream.schema(ALERT_SCHEMA).parquet(folder))
    rows = sorted((r.symbol, r.jump_start, r.volume_start) for r in got.collect())
    assert rows == [(s, _at(60 * j), _at(60 * v)) for s, j, v in (("A", 0, 0), ("A", 0, 5), ("A", 2, 5), ("D", 200, 201))]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
