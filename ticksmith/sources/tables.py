"""The feed's Parquet tables, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``: tick_records, tick_lines or bar_history."""
    return spark.read.parquet(table_path(base_dir, name))


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """The folder that a stream of a table's files reads, and the glob of their
    names. A table is one file, or a folder of part files."""
    path = table_path(base_dir, name)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*") if fs.getFileStatus(hpath).isDirectory() else (base_dir, f"{name}.parquet")


def spread(df: DataFrame, partitions: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """``df`` split over at least ``partitions`` tasks (default: the
    cluster's parallelism).

    A table stored as a few large, unsplittable row groups scans in a few
    tasks, and everything up to the first shuffle (here the JSON parse, the
    costliest step) would run in those alone. A round-robin repartition of
    the raw column spreads it; a table with enough splits is left as is.
    A stream does not know its splits: give the table that it reads in one
    micro-batch as ``stored``, or it is always repartitioned.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    table = df if stored is None else stored
    if not table.isStreaming and table.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
