"""Every batch job on tiny made-up tables, including an empty bar store and
ticks only on a Saturday, so that no anchor exists."""

import datetime
import inspect
import json

import pytest

from ticksmith.plans import batch
from ticksmith.schemas import BAR_SCHEMA, RECORD_SCHEMA

SAT = datetime.datetime(2026, 4, 18, 3, 0)  # a Saturday, 10:00 local


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    # Made-up records: two ticks on a Saturday and one unparseable payload.
    payloads = [
        {"symbol": "AAA", "price": 10.0, "volume": 5, "timestamp": int(SAT.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)},
        {"symbol": "AAA", "price": 12.0, "volume": 50, "timestamp": int(SAT.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000) + 60_000},
    ]
    rows = [(b"AAA", json.dumps(p).encode(), "t", 0, i, SAT, 1) for i, p in enumerate(payloads)]
    rows.append((None, b"{oops", "t", 0, 9, SAT, 1))
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{base}/tick_records.parquet")
    spark.createDataFrame([(json.dumps(payloads[0]), "landing/x.jsonl", 1)], "value string, file string, line_no int") \
        .write.parquet(f"{base}/tick_lines.parquet")
    spark.createDataFrame([], BAR_SCHEMA).write.parquet(f"{base}/bar_history.parquet")
    return base


JOBS = sorted(
    name for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_tiny_tables(spark, tables, name):
    df = getattr(batch, name)(spark, tables)
    assert df.count() >= 0


def test_no_weekday_means_no_anchored_batch(spark, tables):
    assert batch.anchored_volume_alerts(spark, tables).count() == 0
    assert batch.batch_bars_with_baseline(spark, tables).count() == 0


def test_empty_store_gives_empty_store_reads(spark, tables):
    assert batch.stored_lookback_bars(spark, tables).count() == 0
    assert batch.stored_volume_baseline(spark, tables).count() == 0
    assert batch.bar_history_alerts(spark, tables).count() == 0


def test_saturday_ticks_have_no_session_but_still_make_bars(spark, tables):
    assert batch.trading_session_ticks(spark, tables).count() == 0
    assert batch.minute_bars(spark, tables).count() == 2
    feed = batch.alert_feed(spark, tables).collect()
    assert [(r.alert_type, r.value_before, r.value_after) for r in feed] == [("HIGH_VOLUME", 5.0, 50.0)]
