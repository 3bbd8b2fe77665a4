"""Reading and merging the stored bar table.

The store is append-only and at-least-once: a retried batch appends the same
bars again, and a restart can re-emit a bar with other values. Rows equal in
all columns are copies; rows that share a key but differ are all kept,
because nothing tells which one is right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timecols import as_instant, as_micros, as_timedelta, utc_date
from ticksmith.schemas import BAR_COLUMNS


def dedup_bars(store: DataFrame) -> DataFrame:
    """Each distinct stored bar once (nulls compare equal).

    ``distinct`` aggregates partially in every task before the shuffle, so a
    row appended many times is collapsed where it is read.
    """
    return store.select(*BAR_COLUMNS).distinct()


def in_range(store: DataFrame, start, end) -> Column:
    """``window_start`` in ``[start, end)``. The bounds, microseconds since
    1970 UTC or datetimes, are values, so they reach the Parquet scan (and
    prune ``date`` partitions when the store has them)."""
    low, high = as_instant(start), as_instant(end)
    cond = (F.col("window_start") >= low) & (F.col("window_start") < high)
    if "date" in store.columns:
        cond = cond & (F.col("date") >= utc_date(low)) & (F.col("date") <= utc_date(high))
    return cond


def range_bars(store: DataFrame, start, end) -> DataFrame:
    """Distinct stored bars with ``window_start`` in ``[start, end)``."""
    return dedup_bars(store.where(in_range(store, start, end)))


def lookback_bars(store: DataFrame, anchor, lookback="5 minutes") -> DataFrame:
    """Distinct stored bars with ``window_start`` in ``[anchor - lookback,
    anchor)``."""
    return range_bars(store, before(anchor, lookback), anchor)


def before(anchor, lookback):
    """``anchor`` minus ``lookback``, in the anchor's own form."""
    return anchor - (as_micros(lookback) if isinstance(anchor, int) else as_timedelta(lookback))


def merge_bars(store: DataFrame, new_bars: DataFrame) -> DataFrame:
    """The store after merging ``new_bars`` by ``(symbol, window_start)``.

    Every new bar appears once with its values; stored rows whose key
    matches a new bar are dropped; other stored rows stay, copies collapsed.
    A null symbol matches only a null symbol.
    """
    new = new_bars.select(*BAR_COLUMNS)
    keys = new.select(F.col("symbol").alias("_k_symbol"), F.col("window_start").alias("_k_start"))
    kept = dedup_bars(store).join(
        keys,
        on=[F.col("symbol").eqNullSafe(F.col("_k_symbol")), F.col("window_start") == F.col("_k_start")],
        how="left_anti",
    )
    return kept.unionByName(new)


def latest_end(store: DataFrame) -> int | None:
    """The newest ``window_end`` of a stored bar table, in microseconds since
    1970 UTC (None when empty).

    On a store partitioned by ``date`` only the newest date partitions are
    scanned: the newest date comes from the partition values, then the
    newest bar end from the rows of that date and the day before.
    """
    newest_end = F.unix_micros(F.max("window_end"))
    if "date" not in store.columns:
        return store.agg(newest_end).first()[0]
    newest = store.agg(F.unix_date(F.max("date"))).first()[0]
    if newest is None:
        return None
    recent = store.where(F.col("date") >= F.date_from_unix_date(F.lit(newest - 1)))
    return recent.agg(newest_end).first()[0]
