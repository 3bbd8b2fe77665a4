"""File sinks with a checkpoint, and the rule that a checkpoint and its
output share one lifetime.

Spark's file sink skips batch ids already in its ``_spark_metadata`` log.
Starting a fresh checkpoint on an output that has such a log would silently
drop the new data (its batch ids restart at 0), so it is refused before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ONE_MINUTE = {"processingTime": "1 minute"}
AVAILABLE_NOW = {"availableNow": True}


class CheckpointMismatch(RuntimeError):
    """A new checkpoint was pointed at an output written under another one."""


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder on any file system; none when it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def _batch_ids(names: list[str]) -> list[int]:
    out = []
    for n in names:
        head = n.split(".")[0]
        if head.isdigit():
            out.append(int(head))
    return out


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a query has planned or committed a batch under a checkpoint."""
    return any(_batch_ids(list_names(spark, f"{checkpoint.rstrip('/')}/{log}")) for log in ("commits", "offsets"))


def check_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Raise ``CheckpointMismatch`` when ``output`` holds a sink log but
    ``checkpoint`` has never committed a batch."""
    sink_log = _batch_ids(list_names(spark, f"{output.rstrip('/')}/_spark_metadata"))
    if not sink_log:
        return
    if not has_started(spark, checkpoint):
        raise CheckpointMismatch(
            f"{output} already holds batches up to {max(sink_log)} written under another checkpoint; "
            f"starting the new checkpoint {checkpoint} would skip them. Use the original checkpoint "
            "or a new output."
        )


def start_parquet_sink(
    df: DataFrame,
    output: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start an append-mode Parquet sink after checking the checkpoint."""
    check_checkpoint(df.sparkSession, output, checkpoint)
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or ONE_MINUTE))
    return w.start(output)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and raise its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
