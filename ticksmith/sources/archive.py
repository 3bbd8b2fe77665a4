"""Date-partitioned Parquet archives of ticks and bars.

``date`` is by default the UTC date of the event (event time for ticks,
window start for bars), so a backfill lands where its data belongs; the
processing-date mode stamps the run's current date instead, as a live
archive does. Writes replace only the date partitions they touch, so a rerun
of the same input leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions.timecols import utc_date
from ticksmith.operators.bars import nest_window
from ticksmith.schemas import BAR_SCHEMA, TICK_SCHEMA

EVENT_DATE = "event"
PROCESSING_DATE = "processing"


def with_partition_date(df: DataFrame, from_col: str | None, mode: str = EVENT_DATE) -> DataFrame:
    """Add ``date``: the UTC date of ``from_col``, or the current date in the
    session time zone when ``mode`` is ``"processing"``."""
    if mode == PROCESSING_DATE or from_col is None:
        return df.withColumn("date", F.current_date())
    if mode != EVENT_DATE:
        raise ValueError(f"unknown date mode {mode!r}")
    return df.withColumn("date", utc_date(F.col(from_col)))


def tick_archive_rows(ticks: DataFrame, mode: str = EVENT_DATE) -> DataFrame:
    """Archive rows of decoded ticks: the five tick columns plus ``date``."""
    cols = [f.name for f in TICK_SCHEMA.fields]
    return with_partition_date(ticks.select(*cols), "event_time", mode)


def bar_archive_rows(bars: DataFrame, mode: str = EVENT_DATE) -> DataFrame:
    """Archive rows of flat bars: ``window`` struct, bar measures, ``date``."""
    dated = with_partition_date(bars, "window_start", mode)
    return nest_window(dated).select(
        "window", "symbol", "avg_price", "total_volume", "high_price", "low_price", "date"
    )


TICK_ARCHIVE_SCHEMA = T.StructType([*TICK_SCHEMA.fields, T.StructField("date", T.DateType())])
_WINDOW = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])
BAR_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("window", _WINDOW), *[f for f in BAR_SCHEMA.fields if not f.name.startswith("window_")],
     T.StructField("date", T.DateType())]
)


def write_archive(rows: DataFrame, path: str) -> None:
    """Write archive rows partitioned by ``date``, replacing the partitions
    they touch (dynamic overwrite).

    Rows are first gathered by date, so that the number of files follows the
    amount of data; large dates are split over several tasks.
    """
    (
        rows.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An archive's rows with the given schema, which also holds for an
    archive without rows."""
    return spark.read.schema(schema).parquet(path)


#: Size of the files of a settled archive.
FILE_BYTES = 128 << 20


def settle_tick_archive(spark: SparkSession, live: str, settled: str, file_bytes: int = FILE_BYTES) -> None:
    """Copy the ticks of a live archive, which holds many small files by
    processing date, to an archive with few large files by event date.

    Only files that the live archive's commit log lists are read, and nothing
    there is changed. Each date is written aside and then put in place as a
    whole, so a failed run leaves no part of a date, and another run gives the
    same archive. A date has one file for every ``file_bytes`` of its data.
    """
    rows = read_archive(spark, live, TICK_ARCHIVE_SCHEMA)
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    size, total = files.agg(F.sum("file_size")).first()[0] or 0, rows.count()
    per_file = max(file_bytes * total // max(size, 1), 1)
    # Every row's place in its file tells equal ticks apart, also when a task is
    # run again.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    dated = with_partition_date(rows.drop("date").select("*", place), "event_time")
    sizes = dated.groupBy(F.col("date").alias("_date")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_date", "_rows", F.ceil(F.col("_rows") / per_file).alias("_files"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    dealt = dated.join(sizes, F.col("date").eqNullSafe(F.col("_date")))
    # A task writes the files that start in its quarter of a file's rows, so it
    # gets one large file or several small ones, however many dates there are.
    start = F.col("_before") + F.pmod("_place", "_files") * F.col("_rows") / F.col("_files")
    (
        dealt.repartitionById(4 * total // per_file + 1, F.floor(start * 4 / per_file).cast("int"))
        .drop("_date", "_rows", "_files", "_before", "_place")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(settled)
    )


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``date, row_count, total_volume, n_files`` of a tick archive."""
    rows = read_archive(spark, path, TICK_ARCHIVE_SCHEMA)
    return rows.groupBy("date").agg(
        F.count("*").alias("row_count"), F.sum("volume").alias("total_volume"),
        F.count_distinct("_metadata.file_path").alias("n_files"),
    )
