"""Time helpers: event time from epoch milliseconds, UTC dates, sessions."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch milliseconds whose microsecond value still fits
# in a signed 64-bit integer (Long.MAX_VALUE // 1000).
MAX_EPOCH_MILLIS = 9223372036854775

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000

# Trading sessions in exchange-local wall-clock time, Monday to Friday:
# label, start (inclusive) and end (exclusive) as minutes after midnight.
TRADING_SESSIONS = (
    ("morning", 9 * 60, 11 * 60 + 30),
    ("afternoon", 13 * 60, 15 * 60),
)
EXCHANGE_TIME_ZONE = "Asia/Ho_Chi_Minh"


def event_time_from_millis(millis: Column) -> Column:
    """Timestamp ``millis`` after the epoch; null when the value is null or
    would overflow a microsecond timestamp (``timestamp_millis`` raises)."""
    in_range = millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(in_range, F.timestamp_millis(millis))


def as_instant(time: int | datetime.datetime) -> Column:
    """A literal instant from microseconds since 1970 UTC, or a datetime.

    Times that were read from a table are carried as microseconds: a datetime
    fetched into Python is local and without a zone, and ends at year 9999.
    """
    return F.timestamp_micros(F.lit(time)) if isinstance(time, int) else F.lit(time)


def floor_micros(time: int, width) -> int:
    """The start of the epoch-aligned window that holds a time, both in
    microseconds."""
    return time - time % as_micros(width)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_weekday(local_micros: Column) -> Column:
    """Weekday (0 = Monday ... 6 = Sunday) of a wall-clock time given as
    microseconds since 1970-01-01 00:00, independent of the session time
    zone. 1970-01-01 was a Thursday."""
    days = F.floor(local_micros / F.lit(_MICROS_PER_DAY))
    return F.pmod(days + F.lit(3), F.lit(7))


def _by_session(ts: Column, tz: str, sessions, value: Callable[[str, Column], Column]) -> Column:
    """``value`` of the session's label and the time left in it, in
    microseconds, or null outside every session."""
    local = F.unix_micros(F.from_utc_timestamp(ts, tz))
    micros_of_day = F.pmod(local, F.lit(_MICROS_PER_DAY))
    weekday = local_weekday(local)
    found = F.lit(None)
    for name, start_min, end_min in reversed(sessions):
        inside = (micros_of_day >= start_min * _MICROS_PER_MINUTE) & (
            micros_of_day < end_min * _MICROS_PER_MINUTE
        )
        found = F.when(inside, value(name, F.lit(end_min * _MICROS_PER_MINUTE) - micros_of_day)).otherwise(found)
    return F.when(weekday < 5, found)


def session_label(
    ts: Column, tz: str = EXCHANGE_TIME_ZONE, sessions=TRADING_SESSIONS
) -> Column:
    """Trading session label of an instant, or null outside every session.

    The instant is converted to the exchange's wall clock; a session holds on
    Monday to Friday between its bounds, start included, end excluded, to the
    microsecond. Nothing depends on the session time zone.
    """
    return _by_session(ts, tz, sessions, lambda name, left: F.lit(name)).cast("string")


def session_time_left(
    ts: Column, tz: str = EXCHANGE_TIME_ZONE, sessions=TRADING_SESSIONS
) -> Column:
    """Microseconds from an instant to the end of its trading session, or null
    outside every session."""
    return _by_session(ts, tz, sessions, lambda name, left: left).cast("long")


def as_timedelta(span) -> datetime.timedelta:
    """A duration given as ``timedelta`` or text such as ``"5 minutes"``."""
    import re

    if isinstance(span, datetime.timedelta):
        return span
    m = re.fullmatch(r"\s*(\d+)\s*(microsecond|millisecond|second|minute|hour|day|week)s?\s*", str(span).lower())
    if not m:
        raise ValueError(f"unsupported duration: {span!r}")
    n, unit = int(m.group(1)), m.group(2)
    return datetime.timedelta(**{unit + "s": n})


def as_micros(span) -> int:
    """A duration in whole microseconds."""
    return as_timedelta(span) // datetime.timedelta(microseconds=1)


def spark_duration(span) -> str:
    """A duration as Spark's window and watermark functions accept it."""
    return f"{as_micros(span)} microseconds"
