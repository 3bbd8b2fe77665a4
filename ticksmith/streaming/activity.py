"""Runs of ticks: trading bursts, and symbols that fall silent.

Both are windows that grow with every tick that comes soon enough after the
last one. The state is one row per open run. With the setting
``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition`` each
task joins its own ticks first, so a busy symbol sends few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timecols import EXCHANGE_TIME_ZONE, TRADING_SESSIONS, as_micros, as_timedelta, session_label
from ticksmith.functions.timecols import session_time_left, spark_duration
from ticksmith.operators.bars import has_window
from ticksmith.streaming.bars import DEFAULT_DELAY


def _run(pause) -> Column:
    """Ticks less than ``pause`` apart. The window function also joins times
    that are exactly its gap apart, so its gap is a microsecond shorter."""
    return F.session_window("event_time", f"{as_micros(pause) - 1} microseconds").alias("run")


def _since_1970(pause) -> Column:
    """Times that a stream can wait for: its watermark starts at 1970."""
    return (F.unix_micros("event_time") > 0) & has_window("event_time", pause)


def trading_bursts(ticks: DataFrame, pause="30 seconds", watermark=DEFAULT_DELAY) -> DataFrame:
    """``symbol, burst_start, burst_end, n_ticks, total_volume, high_price,
    low_price``: the longest runs of a symbol's ticks in which each comes less
    than ``pause`` after the one before.

    On a stream a burst is emitted once, when no further tick can join it. Null
    symbols form one group. Ticks without an event time or from before 1970
    belong to no burst.
    """
    marked = ticks.withWatermark("event_time", spark_duration(watermark)).where(_since_1970(pause))
    runs = marked.groupBy(_run(pause), "symbol").agg(
        F.min("event_time").alias("burst_start"),
        F.max("event_time").alias("burst_end"),
        F.count("*").alias("n_ticks"),
        F.sum("volume").alias("total_volume"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
    )
    return runs.drop("run")


def silence_alerts(ticks: DataFrame, silence="5 minutes", watermark=DEFAULT_DELAY, tz: str = EXCHANGE_TIME_ZONE,
                   sessions=TRADING_SESSIONS) -> DataFrame:
    """``symbol, last_event_time, alert_time, session`` of every symbol that
    has traded in a session and then has no tick for ``silence``.

    On a stream the alert comes when the watermark passes ``alert_time``, not
    with the symbol's next tick, and once per silence. A silence that the end
    of the session cuts short raises none. Null symbols are left out.
    """
    # One condition on the event time: the watermark must see all other ticks.
    session = F.when(F.col("symbol").isNotNull() & _since_1970(silence), session_label(F.col("event_time"), tz, sessions))
    marked = ticks.withWatermark("event_time", spark_duration(watermark))
    trading = marked.select("symbol", "event_time", session.alias("session")).where(F.col("session").isNotNull())
    last = trading.groupBy(_run(silence), "symbol", "session").agg(F.max("event_time").alias("last_event_time"))
    in_time = session_time_left(F.col("last_event_time"), tz, sessions) >= as_micros(silence)
    return last.where(in_time).select(
        "symbol", "last_event_time", (F.col("last_event_time") + F.lit(as_timedelta(silence))).alias("alert_time"), "session"
    )
