"""Trading-session labels and the in-session gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timecols import EXCHANGE_TIME_ZONE, session_label


def with_session(df: DataFrame, time_col: str = "event_time", tz: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """Add ``session``: 'morning' for Monday to Friday [09:00, 11:30),
    'afternoon' for [13:00, 15:00) exchange-local time, else null."""
    return df.withColumn("session", session_label(F.col(time_col), tz))


def in_session(df: DataFrame, time_col: str = "event_time", tz: str = EXCHANGE_TIME_ZONE) -> DataFrame:
    """Rows inside a trading session, labelled. Stateless, so it works on
    streams without a watermark."""
    return with_session(df, time_col, tz).where(F.col("session").isNotNull())
