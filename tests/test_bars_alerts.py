"""Bars and both alert kinds on small hand-made inputs."""

import datetime

from pyspark.sql import functions as F

from ticksmith.functions.timecols import event_time_from_millis
from ticksmith.operators import alerts as al
from ticksmith.operators.bars import bars, latest_window
from ticksmith.operators.history import dedup_bars, lookback_bars, merge_bars
from ticksmith.operators.sessions import in_session, with_session
from ticksmith.schemas import BAR_SCHEMA

T0 = datetime.datetime(2026, 4, 15, 2, 0)
TICK = "symbol string, price double, volume int, timestamp long, event_time timestamp"


def _ticks(spark, rows):
    out = []
    for sym, price, vol, ms in rows:
        et = None if ms is None else T0 + datetime.timedelta(milliseconds=ms)
        out.append((sym, price, vol, None, et))
    return spark.createDataFrame(out, TICK)


def _bars(spark, rows):
    """rows: (symbol, minute after T0, volume, low, high)"""
    out = []
    for sym, m, vol, low, high in rows:
        ws = T0 + datetime.timedelta(minutes=m)
        out.append((sym, None if low is None else (low + high) / 2, vol, high, low, ws, ws + datetime.timedelta(minutes=1)))
    return spark.createDataFrame(out, BAR_SCHEMA)


def _minute(m):
    return T0 + datetime.timedelta(minutes=m)


def test_bars_skip_nulls_group_null_symbols_and_drop_timeless_ticks(spark):
    ticks = _ticks(spark, [
        ("AAA", 100.0, 10, 0), ("AAA", 110.0, 30, 30_000), ("AAA", 90.0, 20, 59_999),
        ("AAA", 200.0, 5, 60_000), ("AAA", None, 7, 61_000), ("BBB", 50.0, None, 1_000),
        (None, 10.0, 1, 2_000), ("BBB", 999.0, 999, None),
    ])
    got = {(r.symbol, r.window_start): (r.avg_price, r.total_volume, r.high_price, r.low_price, r.window_end)
           for r in bars(ticks).collect()}
    assert got == {
        ("AAA", _minute(0)): (100.0, 60, 110.0, 90.0, _minute(1)),
        ("AAA", _minute(1)): (200.0, 12, 200.0, 200.0, _minute(2)),
        ("BBB", _minute(0)): (50.0, None, 50.0, 50.0, _minute(1)),
        (None, _minute(0)): (10.0, 1, 10.0, 10.0, _minute(1)),
    }
    assert latest_window(bars(ticks)).first()[0] == _minute(1)


def test_wider_bars_align_to_the_epoch(spark):
    ticks = _ticks(spark, [("AAA", 1.0, 1, 0), ("AAA", 3.0, 2, 299_999), ("AAA", 5.0, 4, 300_000)])
    got = sorted((r.window_start, r.avg_price, r.total_volume) for r in bars(ticks, "5 minutes").collect())
    assert got == [(_minute(0), 2.0, 3), (_minute(5), 5.0, 4)]


def test_price_jump_threshold_is_strict_and_safe_against_zero(spark):
    rows = [("A", 0, 1, 100.0, 105.0), ("B", 0, 1, 100.0, 105.01), ("C", 0, 1, 90.0, 110.0),
            ("D", 0, 1, 100.0, 100.0), ("E", 0, 1, 0.0, 10.0), ("F", 0, 1, -10.0, 10.0),
            ("G", 0, 1, None, None), (None, 0, 1, 100.0, 200.0)]
    got = {r.symbol: (r.value_before, r.value_after, r.change_percentage, r.alert_type)
           for r in al.price_jump_alerts(_bars(spark, rows)).collect()}
    assert got == {"B": (100.0, 105.01, 5.01, "PRICE_JUMP"), "C": (90.0, 110.0, 22.22, "PRICE_JUMP"),
                   None: (100.0, 200.0, 100.0, "PRICE_JUMP")}


VOLUME_BARS = [
    *[("AAA", m, 100, 1.0, 1.0) for m in range(5)], ("AAA", 5, 301, 1.0, 1.0),
    ("BBB", 4, 100, 1.0, 1.0), ("BBB", 5, 300, 1.0, 1.0),
    ("CCC", 0, 10, 1.0, 1.0), ("CCC", 3, 20, 1.0, 1.0), ("CCC", 5, 60, 1.0, 1.0),
    ("DDD", -1, 10, 1.0, 1.0), ("DDD", 5, 1000, 1.0, 1.0),
    ("EEE", 4, 0, 1.0, 1.0), ("EEE", 5, 5, 1.0, 1.0),
    ("FFF", 3, 10, 1.0, 1.0), ("FFF", 4, 100, 1.0, 1.0), ("FFF", 5, 10, 1.0, 1.0),
    ("GGG", 3, None, 1.0, 1.0), ("GGG", 4, 10, 1.0, 1.0), ("GGG", 5, 40, 1.0, 1.0),
    (None, 4, 1, 1.0, 1.0), (None, 5, 100, 1.0, 1.0),
]


def _alerts(df):
    return {(r.symbol, r.window_start): (r.value_before, r.value_after, r.change_percentage) for r in df.collect()}


def test_per_bar_volume_alerts(spark):
    got = _alerts(al.volume_alerts(_bars(spark, VOLUME_BARS)))
    assert got == {
        ("AAA", _minute(5)): (100.0, 301.0, 201.0),
        ("CCC", _minute(5)): (15.0, 60.0, 300.0),
        ("EEE", _minute(5)): (0.0, 5.0, None),
        ("FFF", _minute(4)): (10.0, 100.0, 900.0),
        ("GGG", _minute(5)): (10.0, 40.0, 300.0),
    }


def test_trailing_baseline_counts_only_existing_bars_in_range(spark):
    got = {(r.symbol, r.window_start): (r.avg_volume, r.n_bars)
           for r in al.trailing_volume_baseline(_bars(spark, VOLUME_BARS)).collect()}
    assert got[("CCC", _minute(5))] == (15.0, 2)
    assert got[("DDD", _minute(5))] == (None, 0)
    assert got[("GGG", _minute(5))] == (10.0, 1)
    assert all(k[0] is not None for k in got)


def test_trailing_baseline_is_exact_across_bucket_edges(spark):
    # Bars every minute over two days, crossing the midnight bucket edge.
    start = datetime.datetime(2026, 4, 14, 23, 50)
    rows = [("AAA", start + datetime.timedelta(minutes=i), i + 1) for i in range(20)]
    df = spark.createDataFrame(
        [(s, 1.0, v, 1.0, 1.0, ws, ws + datetime.timedelta(minutes=1)) for s, ws, v in rows], BAR_SCHEMA
    )
    got = {r.window_start: (r.n_bars, r.avg_volume) for r in al.trailing_volume_baseline(df).collect()}
    for i, (_, ws, _) in enumerate(rows):
        hist = [v for _, w, v in rows if ws - datetime.timedelta(minutes=5) <= w < ws]
        assert got[ws] == (len(hist), (sum(hist) / len(hist)) if hist else None)


def test_anchored_alerts_use_one_baseline_for_the_batch(spark):
    history = _bars(spark, VOLUME_BARS)
    batch = history.where(F.col("window_start") >= F.lit(_minute(4)))
    got = _alerts(al.anchored_volume_alerts(batch, history))
    assert got == {
        ("AAA", _minute(5)): (100.0, 301.0, 201.0),
        ("CCC", _minute(5)): (15.0, 60.0, 300.0),
        ("EEE", _minute(5)): (0.0, 5.0, None),
        ("GGG", _minute(5)): (10.0, 40.0, 300.0),
    }
    joined = al.bars_with_baseline(batch, history)
    fff = {r.window_start: r.avg_volume for r in joined.where(F.col("symbol") == "FFF").collect()}
    assert fff == {_minute(4): 55.0, _minute(5): 55.0}


def test_alert_feed_keeps_both_kinds_of_one_bar(spark):
    rows = [("AAA", 0, 10, 100.0, 100.0), ("AAA", 1, 100, 100.0, 120.0)]
    feed = al.alert_feed(_bars(spark, rows)).collect()
    assert sorted(r.alert_type for r in feed) == ["HIGH_VOLUME", "PRICE_JUMP"]


def test_tie_never_fires(spark):
    # Three history bars summing to 10: a mean of 3.333... times 3 ties 10.
    rows = [("AAA", 0, 3, 1.0, 1.0), ("AAA", 1, 3, 1.0, 1.0), ("AAA", 2, 4, 1.0, 1.0), ("AAA", 3, 10, 1.0, 1.0)]
    assert al.volume_alerts(_bars(spark, rows)).count() == 0


def test_sessions_are_weekday_local_hours_to_the_microsecond(spark):
    cases = [
        (datetime.datetime(2026, 4, 15, 1, 59, 59, 999999), None),
        (datetime.datetime(2026, 4, 15, 2, 0), "morning"),
        (datetime.datetime(2026, 4, 15, 4, 29, 59, 999999), "morning"),
        (datetime.datetime(2026, 4, 15, 4, 30), None),
        (datetime.datetime(2026, 4, 15, 6, 0), "afternoon"),
        (datetime.datetime(2026, 4, 15, 7, 59, 59, 999999), "afternoon"),
        (datetime.datetime(2026, 4, 15, 8, 0), None),
        (datetime.datetime(2026, 4, 18, 2, 0), None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "event_time timestamp")
    assert [r.session for r in with_session(df).collect()] == [s for _, s in cases]
    assert in_session(df).count() == 4


def test_store_reads_dedup_range_and_merge(spark):
    rows = [("AAA", 0, 10, 1.0, 1.0), ("AAA", 0, 10, 1.0, 1.0), ("AAA", 0, 11, 1.0, 1.0),
            ("AAA", 4, 12, 1.0, 1.0), ("AAA", 5, 13, 1.0, 1.0), (None, 1, 1, 1.0, 1.0)]
    store = _bars(spark, rows)
    assert dedup_bars(store).count() == 5
    assert dedup_bars(dedup_bars(store)).count() == 5
    assert lookback_bars(store, _minute(5)).count() == 4
    new = _bars(spark, [("AAA", 0, 99, 1.0, 1.0), (None, 1, 7, 1.0, 1.0), ("BBB", 0, 5, 1.0, 1.0)])
    merged = merge_bars(store, new)
    assert merged.count() == 3 + 2
    assert merge_bars(merged, new).exceptAll(merged).count() == 0
    vols = sorted((r.symbol or "", r.total_volume) for r in merged.collect())
    assert vols == [("", 7), ("AAA", 12), ("AAA", 13), ("AAA", 99), ("BBB", 5)]


def test_sessions_and_bars_do_not_depend_on_the_session_time_zone(spark):
    ticks = _ticks(spark, [("AAA", 1.0, 1, 0), ("AAA", 2.0, 2, 4 * 3600_000 + 29 * 60_000)])
    before = [tuple(r) for r in with_session(bars(ticks).withColumnRenamed("window_start", "event_time")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in with_session(bars(ticks).withColumnRenamed("window_start", "event_time")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r[-1] for r in before] == ["morning", "afternoon"]


def test_local_weekday_from_epoch_micros(spark):
    from ticksmith.functions.timecols import local_weekday

    days = [datetime.datetime(1970, 1, 1), datetime.datetime(1969, 12, 31, 23, 59), datetime.datetime(2026, 4, 18, 12),
            datetime.datetime(2026, 4, 20), datetime.datetime(2026, 4, 19, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp")
    got = [r[0] for r in df.select(local_weekday(F.unix_micros("t"))).collect()]
    assert got == [d.weekday() for d in days]


def test_ticks_at_the_ends_of_time_do_not_fail_the_bars(spark):
    last, minute = 9223372036854775, 60_000
    times = [-last, -last + minute, -last + 4 * minute, -last + 5 * minute, 0, last - 5 * minute, last - 4 * minute, last - minute, last]
    ticks = spark.createDataFrame([("AAA", 100.0, 10, t) for t in times], "symbol string, price double, volume int, t long")
    built = bars(ticks.withColumn("event_time", event_time_from_millis(F.col("t"))))
    starts = [r[0] for r in built.select(F.unix_micros("window_start")).orderBy("window_start").collect()]
    assert starts == [t // minute * minute * 1000 for t in times[2:-2]]
    assert [r.n_bars for r in al.trailing_volume_baseline(built).orderBy("window_start").select("n_bars").collect()] == [0, 1, 0, 0, 1]
    assert al.alert_feed(built).count() == 0
