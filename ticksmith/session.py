"""Session helpers: the shared work folder and a session for command-line use."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream sinks and staging tables below it, so it
    must be on storage every executor and the driver can reach.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    return f"{shared_root(spark)}/ticksmith/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made with ``work_path`` in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a setting of the session. A stream keeps those it was started with."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def adaptive_execution(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Plan queries with adaptive execution, also in the session of a stream
    with state, where Spark turns it off. What a micro-batch writes then takes
    as many tasks and files as its size asks for, not one per state partition.

    Use it in a ``foreachBatch`` handler once the micro-batch is computed."""
    return setting(spark, "spark.sql.adaptive.enabled", "true")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app: str = "ticksmith", master: str | None = None, checkpoint_dir: str | None = None,
                  rocksdb_state: bool = True) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time, adaptive
    execution with skew handling, and the Spark UI off.

    With ``rocksdb_state`` the streaming window state lives in RocksDB on
    the executors' disks with changelog checkpoints, so state for many
    symbols does not have to fit in memory and each micro-batch uploads
    only its changes. ``checkpoint_dir`` is applied only when the cluster
    has not named one.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Runs of ticks are joined in each task before the shuffle.
        .config("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
        # The live job checkpoints each micro-batch; drop those files once
        # the batch's DataFrames are gone.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if rocksdb_state:
        b = b.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER).config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"
        )
    if master:
        b = b.master(master)
    spark = b.getOrCreate()
    if checkpoint_dir and not (
        spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
