"""Batch jobs: decoding, bars, alerts, sessions, archives and the bar store."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.timecols import as_instant, as_micros, floor_micros, utc_date
from ticksmith.operators import alerts as al
from ticksmith.operators import bars as br
from ticksmith.operators import daily
from ticksmith.operators import decode as dc
from ticksmith.operators import delivery
from ticksmith.operators import encode as en
from ticksmith.operators import history as hi
from ticksmith.operators import sessions as se
from ticksmith.schemas import BAR_COLUMNS
from ticksmith.session import work_path
from ticksmith.sources import archive as ar
from ticksmith.sources import barstore as bs
from ticksmith.sources.tables import read_table, spread

# Default batch of the anchored volume check: the afternoon session
# (13:00-15:00 at UTC+7) of the last weekday with a bar, as UTC hours.
BATCH_START_HOUR = 6
BATCH_END_HOUR = 8


def _empty(df: DataFrame) -> DataFrame:
    """A frame with ``df``'s columns and no rows (the result when a job has
    no anchor to work from)."""
    return df.sparkSession.createDataFrame([], df.schema)


# ---- decoding --------------------------------------------------------------


def ticks(spark: SparkSession, base_dir: str, quotes: bool = False) -> DataFrame:
    """Decoded ticks of every bus record in ``tick_records``."""
    return dc.decode_ticks(spread(read_table(spark, base_dir, "tick_records").select("value")), quotes=quotes)


def decode_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bus record decoded to ``symbol, price, volume, timestamp,
    event_time``; bad payloads stay as nulls."""
    return ticks(spark, base_dir)


def decode_ticks_with_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``decode_ticks``, keeping the producer's ``bid`` and ``ask``."""
    return ticks(spark, base_dir, quotes=True)


def malformed_tick_records(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records that do not decode to a complete tick, written to a quarantine
    table and read back: ``partition, offset, payload, missing, bad_json``."""
    path = quarantine or work_path(spark, "quarantine")
    records = spread(read_table(spark, base_dir, "tick_records").select("partition", "offset", "value"))
    dc.malformed_records(records).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def line_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded ticks of the landing lines in ``tick_lines``."""
    return dc.decode_lines(spread(read_table(spark, base_dir, "tick_lines").select("value")))


def decode_tick_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing-file lines decoded to ticks; blank lines give no row."""
    return line_ticks(spark, base_dir)


def encode_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded ticks turned back into symbol-keyed six-field JSON records."""
    return en.encode_ticks(ticks(spark, base_dir, quotes=True))


# ---- bars and alerts -------------------------------------------------------


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars per symbol over all decoded ticks."""
    return br.bars(ticks(spark, base_dir))


def five_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute bars per symbol over all decoded ticks."""
    return br.bars(ticks(spark, base_dir), width="5 minutes")


def latest_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest one-minute bar start over all symbols."""
    newest = F.unix_micros(F.max("event_time"))
    return ticks(spark, base_dir).where(br.has_window("event_time", "1 minute")).agg(F.timestamp_micros(newest - F.pmod(newest, F.lit(as_micros("1 minute")))).alias("latest_window_start"))


def price_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """PRICE_JUMP alerts of the one-minute bars."""
    return al.price_jump_alerts(minute_bars(spark, base_dir))


def trailing_volume_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bar's trailing five-minute volume baseline."""
    return al.trailing_volume_baseline(minute_bars(spark, base_dir))


def volume_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bar HIGH_VOLUME alerts of the one-minute bars."""
    return al.volume_alerts(minute_bars(spark, base_dir))


def volume_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bar volume per symbol in the five minutes before the newest bar.

    The bars are read twice (for the anchor, then for the range), so they
    are written once to the checkpoint folder instead of parsing the ticks
    twice.
    """
    return al.volume_baseline(_checkpointed_minute_bars(spark, base_dir))


def alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-jump and per-bar volume alerts in one table."""
    return al.alert_feed(minute_bars(spark, base_dir))


# ---- trading sessions ------------------------------------------------------


def trading_session_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded ticks with their trading session (null outside sessions)."""
    return se.with_session(ticks(spark, base_dir))


def trading_session_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the decoded ticks inside a trading session, labelled."""
    return se.in_session(ticks(spark, base_dir))


def session_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars of in-session ticks, with their session label."""
    in_session = se.in_session(ticks(spark, base_dir))
    return br.flatten_window(br.bar_aggregate(in_session, "1 minute", keys=("symbol", "session")))


def session_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars of in-session ticks, labelled with their session.

    Session bounds fall on whole minutes, so grouping by session as well
    splits no bar.
    """
    return session_bars(spark, base_dir)


def session_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert feed over in-session bars only, with the bar's session."""
    return al.alert_feed(session_bars(spark, base_dir), keep=("session",))


def daily_symbol_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's trading day over all ticks: open, close, high, low, volume,
    alert counts and the change from its previous day."""
    return daily.daily_summary(ticks(spark, base_dir).unionByName(line_ticks(spark, base_dir)))


def daily_top_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten symbols of each day whose close changed most from their previous
    day, up or down."""
    return daily.top_movers(daily_symbol_summary(spark, base_dir))


def market_volume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume in trading sessions by day, session and symbol over all ticks,
    with subtotals and a total."""
    return daily.volume_report(ticks(spark, base_dir).unionByName(line_ticks(spark, base_dir)))


def daily_price_percentiles(spark: SparkSession, base_dir: str, sketches: str | None = None) -> DataFrame:
    """The 5th, 50th and 95th percentile of each symbol's prices per trading
    day. A sketch of every minute is stored in the table ``sketches``, by date,
    and the days are built from these."""
    path = sketches or work_path(spark, "price-sketches")
    ar.write_archive(daily.minute_price_sketches(ticks(spark, base_dir)), path)
    stored = spark.read.schema("symbol string, minute timestamp, n_prices long, sketch binary, date date").parquet(path)
    return daily.price_percentiles(stored).withColumnRenamed("date", "trade_date")


def ticks_with_last_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tick with the last closed bar of its symbol and the change of the
    price against that bar's average. The ticks are parsed once."""
    parsed = ticks(spark, base_dir).checkpoint()
    return br.ticks_with_last_bar(parsed, br.bars(parsed))


# ---- the feed itself -------------------------------------------------------


def bus_delivery_audit(spark: SparkSession, base_dir: str, gaps: str | None = None) -> DataFrame:
    """Records missing, read twice or sent twice, per bus partition. The missing
    offset ranges are written to the table ``gaps``."""
    records = read_table(spark, base_dir, "tick_records")
    delivery.missing_offsets(records).write.parquet(gaps or work_path(spark, "missing-offsets"))
    return delivery.delivery_audit(records)


# ---- stored bars -----------------------------------------------------------


def stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct rows of the stored bar table ``bar_history``."""
    return hi.dedup_bars(read_table(spark, base_dir, "bar_history"))


def bar_history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bar table with identical appended rows collapsed."""
    return stored_bars(spark, base_dir)


def bar_history_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both alert kinds recomputed over the de-duplicated stored bars."""
    return al.alert_feed(stored_bars(spark, base_dir))


def stored_lookback_bars(
    spark: SparkSession, base_dir: str, anchor: int | datetime.datetime | None = None, lookback="5 minutes"
) -> DataFrame:
    """Stored bars of the lookback range before ``anchor`` (default: the
    newest stored ``window_end``), read with the range pushed to the scan."""
    store = read_table(spark, base_dir, "bar_history")
    if anchor is None:
        anchor = hi.latest_end(store)
    if anchor is None:
        return _empty(hi.dedup_bars(store))
    return hi.lookback_bars(store, anchor, lookback)


def stored_volume_baseline(spark: SparkSession, base_dir: str, lookback="5 minutes") -> DataFrame:
    """The baseline the live job reads at start: mean stored volume per
    symbol in the lookback before the first new one-minute window (the
    earliest tick bar at or after the store's newest ``window_end``)."""
    store = read_table(spark, base_dir, "bar_history")
    stored_end = hi.latest_end(store)
    first_tick = None
    if stored_end is not None:
        # Stored bars end on whole minutes, so the first new tick's minute is
        # the first new bar.
        new_ticks = ticks(spark, base_dir).where(F.col("event_time") >= as_instant(stored_end))
        first_tick = new_ticks.agg(F.unix_micros(F.min("event_time"))).first()[0]
    if first_tick is None:
        return _empty(store.select("symbol", F.lit(None).cast("double").alias("avg_volume")))
    first_new = floor_micros(first_tick, "1 minute")
    history = hi.lookback_bars(store, first_new, lookback)
    return al.volume_baseline(history, anchor=first_new, lookback=lookback)


def _checkpointed_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute bars written once to the shared checkpoint folder, for jobs
    that read them several times."""
    return minute_bars(spark, base_dir).checkpoint(eager=True)


def last_weekday_batch(bars_df: DataFrame) -> tuple[int, int] | None:
    """``[B0, B1)`` in microseconds since 1970 UTC: the default batch of the anchored check, 06:00-08:00 UTC
    of the last Monday-to-Friday UTC date with a bar."""
    d = utc_date(F.col("window_start"))
    day = bars_df.where(F.weekday(d) < 5).agg(F.unix_date(F.max(d))).first()[0]
    if day is None:
        return None
    midnight, hour = day * as_micros("1 day"), as_micros("1 hour")
    return midnight + BATCH_START_HOUR * hour, midnight + BATCH_END_HOUR * hour


def _batch_and_history(spark: SparkSession, base_dir: str, lookback=al.DEFAULT_LOOKBACK):
    """The default batch and the history its anchored baseline can use: the
    stored and new bars of the lookback before the batch's newest window,
    read as a range so the store scan is pruned to it."""
    new_bars = _checkpointed_minute_bars(spark, base_dir)
    bounds = last_weekday_batch(new_bars)
    if bounds is None:
        empty = _empty(new_bars)
        return empty, empty
    b0, b1 = bounds
    batch = new_bars.where(hi.in_range(new_bars, b0, b1))
    anchor = batch.agg(F.unix_micros(F.max("window_start"))).first()[0]
    if anchor is None:
        return batch, _empty(new_bars)
    start = hi.before(anchor, lookback)
    in_range = hi.in_range(new_bars, start, anchor)
    stored = hi.range_bars(read_table(spark, base_dir, "bar_history"), start, anchor)
    history = stored.unionByName(new_bars.where(in_range).select(*BAR_COLUMNS))
    return batch, history


def anchored_volume_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch-anchored HIGH_VOLUME alerts of the default batch, with stored
    and new bars as history."""
    batch, history = _batch_and_history(spark, base_dir)
    return al.anchored_volume_alerts(batch, history)


def batch_bars_with_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default batch's bars joined to their anchored volume baseline."""
    batch, history = _batch_and_history(spark, base_dir)
    return al.bars_with_baseline(batch, history)


def alerts_with_history(spark: SparkSession, base_dir: str, lookback=al.DEFAULT_LOOKBACK) -> DataFrame:
    """Replay of the live job's alerts: alerts of the new bars, with volume
    baselines that also see the stored bars before them.

    Only stored bars of the hours that hold new bars, and of the lookback
    before those hours, can be history; the others are not joined in.
    """
    built = _checkpointed_minute_bars(spark, base_dir)
    first, last = built.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))).first()
    new_bars = built.withColumn("_new", F.lit(True))
    if first is None:
        return al.alert_feed(new_bars, lookback, only="_new")
    store = read_table(spark, base_dir, "bar_history")
    hour, span = F.lit(as_micros("1 hour")), as_micros(lookback)
    in_hour = F.floor(F.unix_micros("window_start") / hour)
    reach = -(-span // as_micros("1 hour"))
    hours = built.select(F.explode(F.sequence(in_hour - reach, in_hour)).alias("_hour")).distinct()
    near = store.where(hi.in_range(store, first - span, last)).withColumn("_hour", in_hour).join(hours, "_hour", "left_semi")
    stored = hi.dedup_bars(near).withColumn("_new", F.lit(False))
    return al.alert_feed(new_bars.unionByName(stored), lookback, only="_new")


# ---- backfill from the landing folder ---------------------------------------


def backfill_bars(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Rebuild one-minute bars from landing lines and put them into the bar
    store at ``store``; rerunning leaves one copy of each bar. All windows of
    a landing folder are complete, so none is held back."""
    return bs.put_bars(spark, store, br.bars(dc.decode_lines(lines)))


def backfill_bars_from_lines(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Bars rebuilt from ``tick_lines``, also put into the bar store."""
    store = store or work_path(spark, "bar-store")
    return backfill_bars(spark, spread(read_table(spark, base_dir, "tick_lines").select("value")), store)


def backfill_alerts_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert feed over the bars rebuilt from ``tick_lines``."""
    return al.alert_feed(br.bars(line_ticks(spark, base_dir)))


# ---- archives --------------------------------------------------------------


def tick_archive(spark: SparkSession, base_dir: str, path: str | None = None, mode: str = ar.EVENT_DATE) -> DataFrame:
    """Every decoded tick archived to Parquet by date, read back."""
    path = path or work_path(spark, "tick-archive")
    ar.write_archive(ar.tick_archive_rows(ticks(spark, base_dir), mode), path)
    return ar.read_archive(spark, path, ar.TICK_ARCHIVE_SCHEMA)


def bar_archive(spark: SparkSession, base_dir: str, path: str | None = None, mode: str = ar.EVENT_DATE) -> DataFrame:
    """One-minute bars archived to Parquet by date with a window struct."""
    path = path or work_path(spark, "bar-archive")
    ar.write_archive(ar.bar_archive_rows(minute_bars(spark, base_dir), mode), path)
    return ar.read_archive(spark, path, ar.BAR_ARCHIVE_SCHEMA)


def line_tick_archive(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Landing ticks archived by event date; a rerun replaces the
    partitions it writes."""
    path = path or work_path(spark, "tick-archive")
    ar.write_archive(ar.tick_archive_rows(line_ticks(spark, base_dir)), path)
    return ar.read_archive(spark, path, ar.TICK_ARCHIVE_SCHEMA)
