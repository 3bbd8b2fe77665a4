"""The bar store: flat one-minute bars in a Parquet folder partitioned by
the UTC ``date`` and ``hour`` of ``window_start``.

Appends are at-least-once, so readers collapse identical rows. Merges by
``(symbol, window_start)`` rewrite only the hour partitions the new bars
touch: the merged rows are staged in the shared work folder first, then
replace those partitions through Spark's dynamic partition overwrite. A
lookback read prunes partitions and pushes the range to the Parquet scan.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.timecols import utc_date
from ticksmith.operators.history import before, dedup_bars, merge_bars, range_bars
from ticksmith.schemas import BAR_COLUMNS, BAR_SCHEMA
from ticksmith.session import remove_own_folder, work_path

PARTITION_COLUMNS = ("date", "hour")


def _with_partitions(bars: DataFrame) -> DataFrame:
    ws = F.col("window_start")
    hour = F.floor(F.pmod(F.unix_micros(ws), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return bars.select(*BAR_COLUMNS).withColumn("date", utc_date(ws)).withColumn("hour", hour)


def _writer(df: DataFrame, mode: str):
    return (
        _with_partitions(df)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
    )


def append_bars(bars: DataFrame, path: str) -> None:
    """Append bars to the store (creating it when absent)."""
    _writer(bars, "append").parquet(path)


def replace_partitions(bars: DataFrame, path: str) -> None:
    """Write bars, replacing the store's hour partitions they fall in and
    leaving every other partition as it is. Rerunning with the same input
    leaves one copy."""
    _writer(bars, "overwrite").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, with ``date`` and ``hour`` for partition pruning.

    A store that does not exist yet reads as empty.
    """
    try:
        return spark.read.schema(_store_schema()).parquet(path)
    except Exception as exc:  # absent folder
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], _store_schema())


def _store_schema():
    from pyspark.sql import types as T

    return T.StructType(list(BAR_SCHEMA.fields) + [T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())])


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Distinct stored bars, flat bar columns only."""
    return dedup_bars(read_store(spark, path))


def read_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Distinct stored bars with ``window_start`` in ``[start, end)``; only
    the partitions of that range are listed and read."""
    return range_bars(read_store(spark, path), start, end)


def read_lookback(spark: SparkSession, path: str, anchor, lookback="5 minutes") -> DataFrame:
    """Distinct stored bars of ``[anchor - lookback, anchor)``."""
    return read_range(spark, path, before(anchor, lookback), anchor)


def _rewrite(spark: SparkSession, path: str, new_bars: DataFrame, by_key: bool) -> DataFrame:
    # The new bars are read several times below.
    new = _with_partitions(new_bars if by_key else dedup_bars(new_bars)).checkpoint()
    first, last = new.agg(F.unix_date(F.min("date")), F.unix_date(F.max("date"))).first()
    if first is None:
        return new.select(*BAR_COLUMNS)
    hours = list(PARTITION_COLUMNS)
    touched = new.select(*hours).distinct()
    # The date range prunes partitions statically; the semi-join then keeps
    # only the hours the new bars fall in.
    in_range = read_store(spark, path).where(F.col("date").between(*(F.date_from_unix_date(F.lit(d)) for d in (first, last))))
    stored = in_range.join(touched, hours, "left_semi")
    held = stored.select(*hours).distinct().checkpoint()
    if held.isEmpty():
        replace_partitions(new, path)
        return new.select(*BAR_COLUMNS)
    both = new.join(held, hours, "left_semi")
    merged = merge_bars(stored, both) if by_key else dedup_bars(stored).unionByName(both.select(*BAR_COLUMNS)).distinct()
    staging = work_path(spark, "bar-store-staging")
    _with_partitions(merged).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(staging)
    # Bars of hours that the store does not have need no staged copy. One
    # dynamic overwrite replaces all hours together.
    other = new.join(held, hours, "left_anti").select(*BAR_COLUMNS)
    replace_partitions(spark.read.parquet(staging).select(*BAR_COLUMNS).unionByName(other), path)
    remove_own_folder(spark, staging)
    return new.select(*BAR_COLUMNS)


def upsert_bars(spark: SparkSession, path: str, new_bars: DataFrame) -> None:
    """Merge ``new_bars`` into the store by ``(symbol, window_start)``.

    Only the hour partitions the new bars fall in are read and rewritten;
    inside them, stored rows with a new bar's key are dropped, copies are
    collapsed, and the new bars are added. Merging the same bars again
    changes nothing.
    """
    _rewrite(spark, path, new_bars, by_key=True)


def put_bars(spark: SparkSession, path: str, new_bars: DataFrame) -> DataFrame:
    """Append ``new_bars`` so that putting the same bars again adds no copy.
    Returns the distinct new bars, computed once into the checkpoint folder.

    Stored rows equal to a new bar in every column are replaced by it; rows
    that share a key but differ stay, as with a plain append. Only the hour
    partitions of the new bars are rewritten.
    """
    return _rewrite(spark, path, new_bars, by_key=False)


# ---- the live log ---------------------------------------------------------
#
# The live job appends each micro-batch's bars to a log partitioned by UTC
# ``date`` and ``batch_id``. Writing a batch replaces only its own partition,
# so a retried batch id leaves one copy and no other data is rewritten; the
# bar store and its log together are the bars a history read sees.

def _log_schema():
    from pyspark.sql import types as T

    return T.StructType(
        list(BAR_SCHEMA.fields) + [T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType())]
    )


def write_batch(bars: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's bars to the log at ``path``; a retry of the
    same ``batch_id`` replaces the earlier attempt."""
    (
        bars.select(*BAR_COLUMNS)
        .withColumn("date", utc_date(F.col("window_start")))
        .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "batch_id")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's rows (empty when nothing was written yet)."""
    try:
        return spark.read.schema(_log_schema()).parquet(path)
    except Exception as exc:  # absent folder
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], _log_schema())


def read_log_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Distinct logged bars with ``window_start`` in ``[start, end)``."""
    return range_bars(read_log(spark, path), start, end)


def compact_log(spark: SparkSession, store: str, log_path: str, before: datetime.date) -> None:
    """Put every logged bar of the dates before ``before`` into the store.

    Idempotent: putting the same bars again adds no copy, and history reads
    collapse a bar found in both the store and the log. The compacted log
    partitions can then be dropped by whoever manages the storage.
    """
    logged = read_log(spark, log_path).where(F.col("date") < F.lit(before)).select(*BAR_COLUMNS)
    put_bars(spark, store, logged)
