"""File sources: record dumps and JSON-lines landing folders, as tables or
streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.schemas import RECORD_SCHEMA
from ticksmith.sources.tables import read_table, spread, table_files


def record_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet dumps of bus records in ``folder`` as a stream with the bus
    schema; each new file is picked up once, oldest first."""
    r = spark.readStream.schema(RECORD_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return r.parquet(folder)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the JSON-lines files below ``folder`` (column ``value``).

    Decode them with ``decode_lines``, which applies the fixed tick schema.
    """
    return spark.read.option("recursiveFileLookup", "true").text(folder)


def landing_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of JSON-lines files arriving in ``folder``, as a stream."""
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return r.text(folder)


def line_table_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of landing lines (``value`` and its source) read as a
    stream of files."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("value", T.StringType()),
            T.StructField("file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
        ]
    )
    r = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return r.parquet(folder)


def table_record_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``tick_records`` of ``base_dir`` replayed as a stream of bus records.
    A table with few splits is spread over the cluster's parallelism (a bus
    source would use its ``minPartitions`` option instead)."""
    records = record_stream(spark, *table_files(spark, base_dir, "tick_records"), max_files_per_trigger)
    return spread(records, stored=None if max_files_per_trigger else read_table(spark, base_dir, "tick_records"))


def table_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``tick_lines`` of ``base_dir`` replayed as a stream of landing lines."""
    lines = line_table_stream(spark, *table_files(spark, base_dir, "tick_lines"))
    return spread(lines, stored=read_table(spark, base_dir, "tick_lines"))
