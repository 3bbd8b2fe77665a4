"""Daily tables: percentiles from stored sketches, movers, volume subtotals."""

import pytest
from pyspark.sql import functions as F

from ticksmith.operators import daily
from ticksmith.operators.sessions import in_session
from ticksmith.plans import batch


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_percentiles_are_within_one_percent_of_the_ranks(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    prices = in_session(batch.trading_session_ticks(spark, base).drop("session")).where("price IS NOT NULL").select(
        F.col("symbol").alias("s"), daily.trade_date("event_time").alias("d"), "price")
    found = batch.daily_price_percentiles(spark, base)
    assert found.columns == ["symbol", "trade_date", "n_prices", "p05", "p50", "p95"]
    shares = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    checks = [F.count_if(F.col("price") < F.col(p)) / F.count("*") <= q + 0.01 for p, q in shares.items()]
    checks += [F.count_if(F.col("price") <= F.col(p)) / F.count("*") >= q - 0.01 for p, q in shares.items()]
    joined = found.join(prices, F.col("symbol").eqNullSafe(F.col("s")) & (F.col("trade_date") == F.col("d")))
    rows = joined.groupBy("symbol", "trade_date", "n_prices", "p05", "p50", "p95").agg(
        F.count("*").alias("n"), F.min("price").alias("low"), F.max("price").alias("high"), *[c.alias(f"c{i}") for i, c in enumerate(checks)]
    ).collect()
    assert len(rows) == found.count() == prices.select("s", "d").distinct().count() > 0
    for r in rows:
        assert r.n == r.n_prices and r.low <= r.p05 <= r.p50 <= r.p95 <= r.high
        assert all(r[f"c{i}"] for i in range(6)), r


def test_longer_periods_come_from_the_same_sketches(spark):
    ticks = spark.range(20_000).select(
        F.lit("A").alias("symbol"), F.col("id").cast("double").alias("price"),
        # From 02:00 UTC on two days, a tick every half second.
        F.timestamp_millis(F.lit(1776218400000) + F.col("id") % 2 * 86_400_000 + F.col("id") * 250).alias("event_time"))
    sketches = daily.minute_price_sketches(ticks)
    row = daily.price_percentiles(sketches, by=("symbol",), shares=(0.01, 0.25, 0.99)).first()
    used = in_session(ticks).count()
    assert row.n_prices == used
    for name, share in (("p01", 0.01), ("p25", 0.25), ("p99", 0.99)):
        assert abs(row[name] / used - share) < 0.01


def test_movers_are_limited_before_the_days_are_gathered(spark):
    rows = [("2026-04-15", f"S{i}", float(i // 2 * (-1) ** i)) for i in range(40)] + [("2026-04-15", None, 99.0), ("2026-04-14", "S1", None)]
    summary = spark.createDataFrame(rows, "trade_date string, symbol string, change_percentage double").select(
        "*", F.lit(1.0).alias("close_price"), F.lit(1).cast("long").alias("total_volume"))
    got = daily.top_movers(summary, 3)
    assert sorted((r["rank"], r.symbol) for r in got.collect()) == [(1, "S38"), (1, "S39"), (3, "S36"), (3, "S37")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and ", 3, Partial" in plan


def test_subtotals_come_from_one_pass(spark, data_root):
    report = batch.market_volume_report(spark, f"{data_root}/sf0.001")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2 and plan.count("Expand") == 1
    assert daily.volume_report(batch.ticks(spark, f"{data_root}/sf0.001").where("false")).count() == 0
