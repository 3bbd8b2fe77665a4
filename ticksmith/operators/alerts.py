"""Alert detectors: PRICE_JUMP and HIGH_VOLUME.

PRICE_JUMP fires when a bar's range exceeds a share of its low. HIGH_VOLUME
fires when a bar's volume exceeds a multiple of the mean volume of the same
symbol's bars in a trailing lookback. Both thresholds are strict and are
tested before any rounding; a zero divisor never fires and never fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.numeric import exceeds_multiple, pct_change, ratio_above
from ticksmith.functions.timecols import as_instant, as_micros, as_timedelta
from ticksmith.schemas import BAR_COLUMNS, HIGH_VOLUME, PRICE_JUMP

DEFAULT_LOOKBACK = "5 minutes"
DEFAULT_FACTOR = 3
DEFAULT_THRESHOLD = 0.05

# Time span of one partition of the trailing-baseline window. Each partition
# holds one symbol's bars of one span plus the last ``lookback`` of the span
# before, so a symbol with a long history is spread over many tasks.
DEFAULT_BUCKET = "1 day"

_N = "_hist_n"
_SUM = "_hist_sum"


def _alert(kind: str, before: Column, after: Column, keep: Sequence[str]) -> list[Column]:
    return [
        F.col("window_start"),
        F.col("symbol"),
        F.lit(kind).alias("alert_type"),
        before.cast("double").alias("value_before"),
        after.cast("double").alias("value_after"),
        pct_change(before.cast("double"), after.cast("double")).alias("change_percentage"),
        *[F.col(k) for k in keep],
    ]


def price_jump_alerts(bars: DataFrame, threshold: float = DEFAULT_THRESHOLD, keep: Sequence[str] = ()) -> DataFrame:
    """PRICE_JUMP alerts: bars with ``(high - low) / low > threshold``.

    Range, not direction, counts. ``value_before`` is the low,
    ``value_after`` the high. Stateless, so it runs on bar streams as is.
    ``keep`` names extra bar columns to carry into the alert rows.
    """
    fires = ratio_above(F.col("high_price"), F.col("low_price"), threshold)
    return bars.where(fires).select(*_alert(PRICE_JUMP, F.col("low_price"), F.col("high_price"), keep))


def with_trailing_stats(
    bars: DataFrame, lookback=DEFAULT_LOOKBACK, bucket=DEFAULT_BUCKET, null_symbols: bool = False
) -> DataFrame:
    """Bars with a non-null symbol (all bars with ``null_symbols``, the null
    symbol forming its own series), plus ``_hist_n`` and ``_hist_sum``: the
    count and sum of ``total_volume`` over the same symbol's bars with
    ``window_start`` in ``[window_start - lookback, window_start)`` and a
    non-null volume. The range is time, not rows; gaps are not zeros.

    Runs as one range-framed window partitioned by symbol and time bucket.
    A bar near the start of a bucket needs history from the previous one, so
    each bar within ``lookback`` of its bucket's end is also sent, as history
    only, to the next bucket. The result is exact for any bucket at least as
    long as the lookback.
    """
    span = as_micros(lookback)
    width = max(as_micros(bucket), span, 1)
    t = F.unix_micros("window_start")
    home = F.floor(t / F.lit(width)).cast("long")
    # Times count from the start of the bucket, so that none overflows.
    since = F.pmod(t, F.lit(width))
    buckets = F.when(since >= width - span, F.array(home, home + 1)).otherwise(F.array(home))
    source = bars if null_symbols else bars.where(F.col("symbol").isNotNull())
    spread = (
        source.withColumn("_home", home)
        .withColumn("_bucket", F.explode(buckets))
        .withColumn("_t", F.when(F.col("_bucket") == F.col("_home"), since).otherwise(since - width))
    )
    w = Window.partitionBy("symbol", "_bucket").orderBy("_t").rangeBetween(-span, -1)
    return (
        spread.withColumn(_N, F.count("total_volume").over(w))
        .withColumn(_SUM, F.sum("total_volume").over(w))
        .where(F.col("_bucket") == F.col("_home"))
        .drop("_t", "_home", "_bucket")
    )


def trailing_volume_baseline(bars: DataFrame, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """For every bar with a symbol: ``symbol, window_start, total_volume,
    avg_volume, n_bars``, the mean and count of the same symbol's bar volumes
    in the lookback before it (null mean and 0 when there are none)."""
    s = with_trailing_stats(bars, lookback)
    return s.select(
        "symbol",
        "window_start",
        "total_volume",
        F.try_divide(F.col(_SUM).cast("double"), F.col(_N)).alias("avg_volume"),
        F.col(_N).alias("n_bars"),
    )


def volume_fires(factor: float = DEFAULT_FACTOR) -> Column:
    """Whether a bar with trailing statistics raises HIGH_VOLUME (or null)."""
    return (
        F.col("symbol").isNotNull()
        & F.col("total_volume").isNotNull()
        & (F.col(_N) >= 1)
        & exceeds_multiple(F.col("total_volume"), F.col(_N), F.col(_SUM), factor)
    )


def volume_rule(df: DataFrame, factor: float, keep: Sequence[str]) -> DataFrame:
    mean = F.col(_SUM).cast("double") / F.col(_N)
    return df.where(volume_fires(factor)).select(*_alert(HIGH_VOLUME, mean, F.col("total_volume"), keep))


def volume_alerts(
    bars: DataFrame,
    lookback=DEFAULT_LOOKBACK,
    factor: float = DEFAULT_FACTOR,
    keep: Sequence[str] = (),
    only: str | None = None,
) -> DataFrame:
    """HIGH_VOLUME alerts per bar: ``total_volume * n > factor * sum`` over
    the bar's own trailing history, compared exactly so a tie never fires.

    Bars without history, with a null symbol or a null volume never fire; a
    zero baseline with positive volume fires with a null percentage. With
    ``only``, the name of a boolean column, all bars count as history but
    only rows where it is true can raise alerts.
    """
    stats = with_trailing_stats(bars, lookback)
    if only is not None:
        stats = stats.where(F.col(only))
    return volume_rule(stats, factor, keep)


def alert_rows(
    stats: DataFrame,
    factor: float = DEFAULT_FACTOR,
    threshold: float = DEFAULT_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Both alert kinds from bars carrying trailing statistics, in one pass:
    each bar yields zero, one or two alert rows (one per kind it raises)."""
    price_fires = ratio_above(F.col("high_price"), F.col("low_price"), threshold)
    mean = F.col(_SUM).cast("double") / F.col(_N)
    price = F.struct(*_alert(PRICE_JUMP, F.col("low_price"), F.col("high_price"), keep))
    volume = F.struct(*_alert(HIGH_VOLUME, mean, F.col("total_volume"), keep))
    raised = F.filter(F.array(F.when(price_fires, price), F.when(volume_fires(factor), volume)), lambda a: a.isNotNull())
    return stats.select(F.inline(raised))


def alert_feed(
    bars: DataFrame,
    lookback=DEFAULT_LOOKBACK,
    factor: float = DEFAULT_FACTOR,
    threshold: float = DEFAULT_THRESHOLD,
    keep: Sequence[str] = (),
    only: str | None = None,
) -> DataFrame:
    """Both alert kinds in one table, one row per (bar, alert type).

    Equal to ``price_jump_alerts`` union ``volume_alerts``, but computed in a
    single pass: one aggregation of the bars, one trailing window, then a
    generator that emits each bar's alerts. With ``only``, all bars count as
    history but only rows where that boolean column is true raise alerts.
    """
    stats = with_trailing_stats(bars, lookback, null_symbols=True)
    if only is not None:
        stats = stats.where(F.col(only))
    return alert_rows(stats, factor, threshold, keep)


def _anchor_range(history: DataFrame, anchor: Column, lookback) -> DataFrame:
    lo = anchor - F.lit(as_timedelta(lookback))
    return history.where(
        (F.col("window_start") >= lo) & (F.col("window_start") < anchor) & F.col("total_volume").isNotNull()
    )


def volume_baseline(bars: DataFrame, anchor=None, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """``symbol, avg_volume``: mean bar volume per symbol over ``[anchor -
    lookback, anchor)``. ``anchor`` defaults to the newest bar start; a null
    symbol is a group of its own; bars at the anchor are excluded."""
    t = _anchor_column(bars, anchor)
    return _anchor_range(bars, t, lookback).groupBy("symbol").agg(F.avg("total_volume").alias("avg_volume"))


def _anchor_column(bars: DataFrame, anchor) -> Column:
    if anchor is None:
        return bars.agg(F.max("window_start")).scalar()
    if isinstance(anchor, Column):
        return anchor
    return as_instant(anchor)


def _anchored_baseline(batch: DataFrame, history: DataFrame, lookback) -> DataFrame:
    t = batch.agg(F.max("window_start")).scalar()
    return (
        _anchor_range(history, t, lookback)
        .groupBy("symbol")
        .agg(F.count("total_volume").alias(_N), F.sum("total_volume").alias(_SUM))
    )


def bars_with_baseline(batch: DataFrame, history: DataFrame, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Batch bars joined to the per-symbol baseline taken from ``history``
    over the lookback before the batch's newest window; bars of symbols
    without history (and null symbols) drop out. Adds ``avg_volume``."""
    joined = batch.select(*BAR_COLUMNS).join(_anchored_baseline(batch, history, lookback), "symbol", "inner")
    return joined.select(*BAR_COLUMNS, (F.col(_SUM).cast("double") / F.col(_N)).alias("avg_volume"))


def anchored_volume_alerts(
    batch: DataFrame, history: DataFrame, lookback=DEFAULT_LOOKBACK, factor: float = DEFAULT_FACTOR
) -> DataFrame:
    """Batch-anchored HIGH_VOLUME alerts: every bar of ``batch`` is compared
    with one baseline per symbol, taken from ``history`` over the lookback
    before the batch's newest window. ``history`` should already hold the
    batch, so older bars of a multi-window batch can see themselves and
    later bars in their baseline.

    The baseline has one row per symbol; the join lets adaptive execution
    broadcast it once its measured size is small enough, and shuffle
    otherwise.
    """
    joined = batch.join(_anchored_baseline(batch, history, lookback), "symbol", "inner")
    return volume_rule(joined, factor, ())
