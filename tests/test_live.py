"""The live job's per-batch handler: idempotent retries, both modes, and
both table backends."""

import datetime
import uuid

import pytest

from ticksmith.operators.bars import nest_window
from ticksmith.schemas import BAR_SCHEMA
from ticksmith.sources import barstore as bs
from ticksmith.streaming import live

T0 = datetime.datetime(2026, 4, 15, 2, 0)


def _bars(spark, rows):
    out = []
    for sym, minute, vol, low, high in rows:
        ws = T0 + datetime.timedelta(minutes=minute)
        out.append((sym, (low + high) / 2, vol, high, low, ws, ws + datetime.timedelta(minutes=1)))
    return spark.createDataFrame(out, BAR_SCHEMA)


STORED = [("AAA", m, 100, 10.0, 10.0) for m in range(5)] + [("FFF", 3, 10, 1.0, 1.0)]
BATCH = [("AAA", 5, 301, 10.0, 11.0), ("FFF", 4, 100, 1.0, 1.0), ("FFF", 5, 10, 1.0, 1.0), (None, 5, 9, 1.0, 2.0)]


def _alerts(df):
    return sorted((r.symbol or "", r.window_start, r.alert_type, r.value_before, r.value_after, r.change_percentage)
                  for r in df.collect())


def _minute(m):
    return T0 + datetime.timedelta(minutes=m)


def test_retried_batch_adds_no_copy(spark, scratch):
    tables = live.ParquetTables(f"{scratch}/store", f"{scratch}/alerts")
    bs.append_bars(_bars(spark, STORED), tables.store)
    handler = live.StoreAndAlert(tables)
    batch = nest_window(_bars(spark, BATCH))
    handler(batch, 7)
    first = _alerts(tables.read_alerts(spark))
    handler(batch, 7)
    assert _alerts(tables.read_alerts(spark)) == first
    assert bs.read_store(spark, tables.store).count() == len(STORED)
    assert bs.read_log(spark, tables.live_log).count() == len(BATCH)
    assert tables.read_bars(spark).count() == len(STORED) + len(BATCH)
    assert first == [
        ("", _minute(5), "PRICE_JUMP", 1.0, 2.0, 100.0),
        ("AAA", _minute(5), "HIGH_VOLUME", 100.0, 301.0, 201.0),
        ("AAA", _minute(5), "PRICE_JUMP", 10.0, 11.0, 10.0),
        ("FFF", _minute(4), "HIGH_VOLUME", 10.0, 100.0, 900.0),
    ]


def test_anchored_mode_uses_one_baseline_per_batch(spark, scratch):
    tables = live.ParquetTables(f"{scratch}/store", f"{scratch}/alerts")
    bs.append_bars(_bars(spark, STORED), tables.store)
    live.StoreAndAlert(tables, mode=live.ANCHORED)(nest_window(_bars(spark, BATCH)), 0)
    got = [a for a in _alerts(tables.read_alerts(spark)) if a[2] == "HIGH_VOLUME"]
    assert got == [("AAA", _minute(5), "HIGH_VOLUME", 100.0, 301.0, 201.0)]


def test_empty_batch_writes_nothing(spark, scratch):
    tables = live.ParquetTables(f"{scratch}/store", f"{scratch}/alerts")
    live.StoreAndAlert(tables)(nest_window(_bars(spark, [])), 0)
    assert tables.read_alerts(spark).count() == 0
    assert tables.read_bars(spark).count() == 0


def test_preview_shows_bars_and_alerts(spark, scratch, capsys):
    tables = live.ParquetTables(f"{scratch}/store", f"{scratch}/alerts")
    live.StoreAndAlert(tables, preview=True)(nest_window(_bars(spark, BATCH)), 0)
    shown = capsys.readouterr().out
    assert "total_volume" in shown and "301" in shown
    assert "PRICE_JUMP" in shown and shown.count("alert_type") == 1


def test_unknown_mode_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        live.StoreAndAlert(live.ParquetTables(f"{scratch}/a", f"{scratch}/b"), mode="other")
