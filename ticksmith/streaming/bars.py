"""Watermarked bar streams and the alerts computed on them.

A bar is emitted once, in append mode, when the watermark (the newest event
time seen, across all symbols, minus the delay) passes its end. A tick whose
window had already closed when its micro-batch started is dropped: Spark
filters each batch's input against the previous batch's watermark. Window
state and source offsets live in the checkpoint, so a resumed query
continues open windows where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.codec import record_digest
from ticksmith.functions.timecols import as_micros, as_timedelta, spark_duration
from ticksmith.operators import alerts as al
from ticksmith.operators.bars import bar_aggregate, bar_measures, flatten_window, has_window
from ticksmith.operators.decode import decode_ticks
from ticksmith.schemas import HIGH_VOLUME, PRICE_JUMP

DEFAULT_WIDTH = "1 minute"
DEFAULT_DELAY = "1 minute"


def bar_stream(ticks: DataFrame, width=DEFAULT_WIDTH, watermark=DEFAULT_DELAY) -> DataFrame:
    """Bars with a ``window`` struct, emitted once when they close."""
    marked = ticks.withWatermark("event_time", spark_duration(watermark))
    return bar_aggregate(marked, width)


def flat_bar_stream(ticks: DataFrame, width=DEFAULT_WIDTH, watermark=DEFAULT_DELAY) -> DataFrame:
    """Closed bars with flat ``window_start``/``window_end`` columns."""
    return flatten_window(bar_stream(ticks, width, watermark))


def record_bar_stream(records: DataFrame, width=DEFAULT_WIDTH, watermark=DEFAULT_DELAY) -> DataFrame:
    """Closed flat bars of a stream of bus records."""
    return flat_bar_stream(decode_ticks(records), width, watermark)


def deduplicated_bar_stream(records: DataFrame, width=DEFAULT_WIDTH, watermark=DEFAULT_DELAY) -> DataFrame:
    """Closed flat bars in which records with the same key and value count as
    one tick, whatever their partition, offset or micro-batch.

    The stream remembers a digest of every tick until the tick's bar has
    closed; a copy that comes later is too late for the bar anyway. Ticks are
    compared across all tasks by their digest, so a busy symbol is spread.
    """
    sent = records.select("value", record_digest().alias("sent"))
    ticks = decode_ticks(sent, keep=("sent",)).withWatermark("event_time", spark_duration(watermark))
    window = F.window("event_time", spark_duration(width)).alias("window")
    placed = ticks.where(has_window("event_time", width)).select(window, "symbol", "price", "volume", "sent")
    once = placed.dropDuplicates(["window", "sent"])
    return flatten_window(once.groupBy("window", "symbol").agg(*bar_measures()))


def price_jump_stream(bars: DataFrame, threshold: float = al.DEFAULT_THRESHOLD) -> DataFrame:
    """PRICE_JUMP alerts of a flat bar stream; stateless, so each alert is
    emitted with its bar."""
    return al.price_jump_alerts(bars, threshold)


def _chained_stats(window_bars: DataFrame, width, lookback, null_symbols: bool) -> DataFrame:
    """Closed bars with their trailing statistics, from a second, chained
    event-time aggregation over the bar stream.

    Window functions are not available on streams. Instead every bar is
    placed in the sliding windows of length ``lookback + width`` (step
    ``width``) that contain it; the window that ends where a bar ends holds
    exactly that bar and its history. Plain sums and counts, minus the bar's
    own volume, give the baseline; nothing is collected into lists. Each
    window is emitted once, when the watermark passes its end, i.e. as soon
    as its newest bar has closed. Only the stream's own bars count.
    """
    span = f"{as_micros(lookback) + as_micros(width)} microseconds"
    step = spark_duration(width)
    source = window_bars if null_symbols else window_bars.where(F.col("symbol").isNotNull())
    bars = source.select(
        "symbol",
        "total_volume",
        "high_price",
        "low_price",
        F.col("window.start").alias("bar_start"),
        F.col("window.end").alias("bar_end"),
        F.window_time("window").alias("bar_time"),
    )
    grouped = bars.groupBy(F.window("bar_time", span, step).alias("span"), "symbol").agg(
        F.max("bar_end").alias("_newest_end"),
        F.max("bar_start").alias("window_start"),
        F.max_by("total_volume", "bar_end").alias("total_volume"),
        F.max_by("high_price", "bar_end").alias("high_price"),
        F.max_by("low_price", "bar_end").alias("low_price"),
        F.count("total_volume").alias("_all_n"),
        F.sum("total_volume").alias("_all_sum"),
    )
    # Each bar is emitted once, so a window ending where its newest bar ends
    # holds that bar plus its history; take the bar out of the totals.
    own = F.col("total_volume").isNotNull()
    return grouped.where(F.col("_newest_end") == F.col("span.end")).select(
        "window_start",
        "symbol",
        "total_volume",
        "high_price",
        "low_price",
        (F.col("_all_n") - F.when(own, 1).otherwise(0)).alias("_hist_n"),
        (F.coalesce(F.col("_all_sum"), F.lit(0)) - F.coalesce(F.col("total_volume"), F.lit(0))).alias("_hist_sum"),
    )


def volume_alert_stream(
    window_bars: DataFrame,
    width=DEFAULT_WIDTH,
    lookback=al.DEFAULT_LOOKBACK,
    factor: float = al.DEFAULT_FACTOR,
) -> DataFrame:
    """Per-bar HIGH_VOLUME alerts on a bar stream (with ``window`` struct),
    with the stream's own trailing baseline (see ``_chained_stats``)."""
    return al.volume_rule(_chained_stats(window_bars, width, lookback, False), factor, ())


def alert_stream(records: DataFrame, width=DEFAULT_WIDTH, watermark=DEFAULT_DELAY,
                 lookback=al.DEFAULT_LOOKBACK, factor: float = al.DEFAULT_FACTOR,
                 threshold: float = al.DEFAULT_THRESHOLD) -> DataFrame:
    """Price-jump and per-bar volume alerts of closed bars, in one stream.

    One source read, one bar aggregation and one chained aggregation; each
    bar's alerts are generated from its row, so no union re-reads the source.
    """
    window_bars = bar_stream(decode_ticks(records), width, watermark)
    stats = _chained_stats(window_bars, width, lookback, True)
    return al.alert_rows(stats, factor, threshold)


def confirmed_jumps(alerts: DataFrame, within=al.DEFAULT_LOOKBACK, delay="10 minutes") -> DataFrame:
    """Price jumps with the high volumes of the same symbol that start up to
    ``within`` later, as pairs: ``symbol, jump_start, volume_start, low_price,
    high_price, avg_volume, total_volume``.

    On a stream of alerts a pair is emitted as soon as both alerts are there.
    An alert is forgotten once no partner can follow, which assumes that alerts
    come at most ``delay`` after later ones. A null symbol pairs with nothing.
    """
    # A condition on the event time: each side's watermark sees all alerts, so
    # that a rare kind does not hold it back.
    kind = F.when(F.col("window_start").isNotNull(), F.col("alert_type"))
    marked = alerts.withWatermark("window_start", spark_duration(delay))
    jumps = marked.where(kind == PRICE_JUMP).select(
        F.col("symbol").alias("jump_symbol"), F.col("window_start").alias("jump_start"),
        F.col("value_before").alias("low_price"), F.col("value_after").alias("high_price"),
    )
    volumes = marked.where(kind == HIGH_VOLUME).select(
        "symbol", F.col("window_start").alias("volume_start"),
        F.col("value_before").alias("avg_volume"), F.col("value_after").alias("total_volume"),
    )
    latest = F.col("jump_start") + F.lit(as_timedelta(within))
    near = (F.col("volume_start") >= F.col("jump_start")) & (F.col("volume_start") <= latest)
    return jumps.join(volumes, (F.col("jump_symbol") == F.col("symbol")) & near).select(
        "symbol", "jump_start", "volume_start", "low_price", "high_price", "avg_volume", "total_volume"
    )


def batch_watermarks(ticks: DataFrame, watermark=DEFAULT_DELAY) -> DataFrame:
    """``(batch_id, watermark)``: the watermark in force while each micro-batch
    ran, and the one after the last (null before the first event time).

    It follows from the ticks: the newest event time of all earlier batches
    minus the delay. ``ticks`` carries ``batch_id``. The window runs over one
    row per batch.
    """
    newest = ticks.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("newest"))
    after = newest.select((F.col("batch_id") + 1).alias("batch_id"), "newest")
    steps = after.union(newest.agg(F.min("batch_id").alias("batch_id")).select("batch_id", F.lit(None).cast("long")))
    mark = F.max("newest").over(Window.orderBy("batch_id")) - F.lit(as_micros(watermark))
    return steps.select("batch_id", F.timestamp_micros(F.greatest(mark, F.when(mark.isNotNull(), 0))).alias("watermark"))


def dropped_as_late(ticks: DataFrame, watermarks: DataFrame, width=DEFAULT_WIDTH) -> DataFrame:
    """Ticks the watermarked bar stream dropped: those whose window had
    already closed when the micro-batch that delivered them started.

    A micro-batch emits the windows its own watermark closes, but filters its
    input against the watermark of the batch before: a window is closed for
    batch ``i`` when its end is at or before the watermark of batch
    ``i - 1``. ``ticks`` carries ``batch_id``; the tick archive, which has
    no watermark, keeps them all.
    """
    w = F.lit(as_micros(width))
    end = F.timestamp_micros((F.floor(F.unix_micros("event_time") / w) + 1).cast("long") * w)
    closed_before = watermarks.select((F.col("batch_id") + 1).alias("batch_id"), F.col("watermark"))
    marked = ticks.join(closed_before, "batch_id", "inner")
    return marked.where(F.col("watermark").isNotNull() & (end <= F.col("watermark"))).select(*ticks.columns)
