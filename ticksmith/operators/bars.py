"""Per-symbol event-time bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.numeric import pct_change
from ticksmith.functions.timecols import as_micros, spark_duration


def bar_measures(when: Column | None = None, prefix: str = "") -> list[Column]:
    """The aggregates of a bar, over the ticks for which ``when`` holds."""
    price, volume = (F.col(c) if when is None else F.when(when, F.col(c)) for c in ("price", "volume"))
    # A mean of doubles can miss the range of its values by a rounding step.
    mean = F.least(F.greatest(F.avg(price), F.min(price)), F.max(price))
    return [
        mean.alias(f"{prefix}avg_price"),
        F.sum(volume).alias(f"{prefix}total_volume"),
        F.max(price).alias(f"{prefix}high_price"),
        F.min(price).alias(f"{prefix}low_price"),
    ]


def has_window(time_col: str, width) -> Column:
    """Whether a timestamp can hold both ends of the window around a time. The
    first and last window of all time cannot, and computing them fails."""
    edge = (1 << 63) - 1 - 2 * as_micros(width)
    return F.unix_micros(time_col).between(-edge, edge)


def bar_aggregate(ticks: DataFrame, width="1 minute", time_col: str = "event_time", keys=("symbol",), extra=()) -> DataFrame:
    """Bars with the window kept as a ``window`` struct (start, end).

    One row per (window, symbol) with at least one tick whose time is not
    null; a null symbol is its own group and every aggregate skips nulls.
    Windows are tumbling, ``[start, start + width)``, aligned to the epoch.
    ``extra`` names further aggregates. Ticks so far from 1970 that their window
    is no timestamp belong to no bar.

    Spark aggregates partially in each task before the shuffle, so a symbol
    carrying a large share of all ticks still ships only one partial row per
    window and task.
    """
    window = F.window(time_col, spark_duration(width)).alias("window")
    return ticks.where(has_window(time_col, width)).groupBy(window, *keys).agg(*bar_measures(), *extra)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != "window"]
    front = [c for c in rest if c in ("symbol", "avg_price", "total_volume", "high_price", "low_price")]
    tail = [c for c in rest if c not in front]
    return df.select(
        *front,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *tail,
    )


def nest_window(df: DataFrame) -> DataFrame:
    """Replace ``window_start``/``window_end`` with a ``window`` struct."""
    rest = [c for c in df.columns if c not in ("window_start", "window_end")]
    window = F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"))
    return df.select(window.alias("window"), *rest)


def bars(ticks: DataFrame, width="1 minute", time_col: str = "event_time", watermark=None) -> DataFrame:
    """Flat bars: ``symbol, avg_price, total_volume, high_price, low_price,
    window_start, window_end``.

    With ``watermark`` (a delay such as ``"1 minute"``) the ticks are
    watermarked first, so on a stream in append mode each bar is emitted once,
    when the watermark passes its end, and ticks arriving after that are
    dropped.
    """
    if watermark is not None:
        ticks = ticks.withWatermark(time_col, spark_duration(watermark))
    return flatten_window(bar_aggregate(ticks, width, time_col))


def ticks_with_last_bar(ticks: DataFrame, bars_df: DataFrame, width="1 minute") -> DataFrame:
    """``ticks`` plus ``bar_start, bar_avg_price, bar_total_volume`` of the last
    bar of the same symbol that had closed by then, and
    ``change_percentage``, how far the price is from that bar's average.

    ``bars_df`` are the bars of these ticks, of the given width. All ticks of
    one bar have the same last bar, so it is found among the bars, of which a
    symbol has one a minute at most, and reaches the ticks by an equality of
    symbol and window. Ticks without a symbol, an event time or an earlier bar
    keep their row, with nulls. Repeated ticks stay.
    """
    before = Window.partitionBy("symbol").orderBy("window_start")
    last = F.lag(F.struct("window_start", "avg_price", "total_volume")).over(before)
    known = bars_df.where("symbol IS NOT NULL").select(
        F.col("symbol").alias("_symbol"), F.unix_micros("window_start").alias("_start"), last.alias("_last")
    )
    time = F.unix_micros("event_time")
    start = F.when(has_window("event_time", width), time - F.pmod(time, F.lit(as_micros(width))))
    joined = ticks.join(known, (F.col("symbol") == F.col("_symbol")) & (start == F.col("_start")), "left")
    return joined.select(
        *[ticks[c] for c in ticks.columns],
        F.col("_last.window_start").alias("bar_start"),
        F.col("_last.avg_price").alias("bar_avg_price"),
        F.col("_last.total_volume").alias("bar_total_volume"),
        pct_change(F.col("_last.avg_price"), F.col("price")).alias("change_percentage"),
    )


def latest_window(bars_df: DataFrame) -> DataFrame:
    """One row, ``latest_window_start``: the newest bar start of all symbols."""
    return bars_df.agg(F.max("window_start").alias("latest_window_start"))
