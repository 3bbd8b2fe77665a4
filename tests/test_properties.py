"""Laws of bars and alerts on seeded random ticks, against brute force."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticksmith.operators import alerts as al
from ticksmith.operators.bars import bars

T0 = datetime.datetime(2026, 4, 15, 2, 0)
TICK = "symbol string, price double, volume int, timestamp long, event_time timestamp"
SYMBOLS = ["AAA", "BBB", "aaa", " AAA", None]


def _random_ticks(seed, n=500, minutes=40):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        sym = rnd.choice(SYMBOLS)
        price = rnd.choice([None, 0.0, -5.0] + [float(rnd.randint(50, 150)) for _ in range(20)])
        vol = rnd.choice([None, 0] + [rnd.randint(1, 1000) for _ in range(20)] + [rnd.randint(5000, 20000)])
        t = None if rnd.random() < 0.03 else T0 + datetime.timedelta(microseconds=rnd.randint(0, minutes * 60_000_000))
        rows.append((sym, price, vol, None, t))
    return rows


def _minute(t):
    return t.replace(second=0, microsecond=0)


def _brute_bars(rows):
    groups = defaultdict(list)
    for sym, price, vol, _, t in rows:
        if t is not None:
            groups[(sym, _minute(t))].append((price, vol))
    out = {}
    for key, ticks in groups.items():
        vols = [v for _, v in ticks if v is not None]
        out[key] = sum(vols) if vols else None
    return out


def _brute_volume_alerts(rows, factor=3, lookback=datetime.timedelta(minutes=5)):
    vols = _brute_bars(rows)
    alerts = {}
    for (sym, ws), vol in vols.items():
        if sym is None or vol is None:
            continue
        hist = [v for (s, w), v in vols.items() if s == sym and ws - lookback <= w < ws and v is not None]
        if hist and vol * len(hist) > factor * sum(hist):
            alerts[(sym, ws)] = (sum(hist) / len(hist), float(vol))
    return alerts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bar_laws(spark, seed):
    rows = _random_ticks(seed)
    ticks = spark.createDataFrame(rows, TICK)
    b = bars(ticks)
    total = b.agg(F.sum("total_volume")).first()[0]
    assert total == sum(v for _, _, v, _, t in rows if t is not None and v is not None)
    bad = b.where((F.col("low_price") > F.col("avg_price")) | (F.col("avg_price") > F.col("high_price")))
    assert bad.count() == 0
    assert {(r.symbol, r.window_start): r.total_volume for r in b.collect()} == _brute_bars(rows)
    other = bars(ticks.repartition(7, "price")).exceptAll(bars(ticks.coalesce(1)))
    assert other.count() == 0


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_volume_alerts_equal_brute_force(spark, seed):
    rows = _random_ticks(seed)
    got = {(r.symbol, r.window_start): (r.value_before, r.value_after)
           for r in al.volume_alerts(bars(spark.createDataFrame(rows, TICK))).collect()}
    want = _brute_volume_alerts(rows)
    assert got.keys() == want.keys()
    for k, (before, after) in want.items():
        assert got[k][0] == pytest.approx(before) and got[k][1] == after


@pytest.mark.parametrize("seed", [7, 8])
def test_anchored_equals_per_bar_on_a_one_window_batch(spark, seed):
    b = bars(spark.createDataFrame(_random_ticks(seed), TICK))
    for m in (5, 17, 33):
        ws = T0 + datetime.timedelta(minutes=m)
        batch = b.where(F.col("window_start") == F.lit(ws))
        anchored = al.anchored_volume_alerts(batch, b)
        per_bar = al.volume_alerts(b).where(F.col("window_start") == F.lit(ws))
        assert anchored.exceptAll(per_bar).count() == 0 and per_bar.exceptAll(anchored).count() == 0


@pytest.mark.parametrize("seed", [9])
def test_feed_is_the_union_of_both_kinds(spark, seed):
    b = bars(spark.createDataFrame(_random_ticks(seed), TICK))
    feed = al.alert_feed(b)
    union = al.price_jump_alerts(b).unionByName(al.volume_alerts(b))
    assert feed.exceptAll(union).count() == 0 and union.exceptAll(feed).count() == 0
    assert feed.where(F.col("alert_type") == "PRICE_JUMP").count() == al.price_jump_alerts(b).count()


@pytest.mark.parametrize("seed", [10])
def test_wider_bars_sum_the_minute_bars_they_cover(spark, seed):
    ticks = spark.createDataFrame(_random_ticks(seed), TICK)
    five = {(r.symbol, r.window_start): r.total_volume for r in bars(ticks, "5 minutes").collect()}
    sums = defaultdict(list)
    for r in bars(ticks).collect():
        start = r.window_start - datetime.timedelta(minutes=r.window_start.minute % 5)
        sums[(r.symbol, start)].append(r.total_volume)
    want = {k: (sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None)
            for k, vs in sums.items()}
    assert five == want
