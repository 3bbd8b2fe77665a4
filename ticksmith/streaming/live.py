"""The live job: per micro-batch, store the closed bars, read the stored
history back, detect both alert kinds and store the alerts; plus the
fan-out that runs it next to the two archives on one tick source.
"""

from __future__ import annotations

import contextlib
import logging
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksmith.functions.timecols import as_micros
from ticksmith.operators import alerts as al
from ticksmith.operators.bars import flatten_window
from ticksmith.operators.decode import decode_ticks
from ticksmith.operators.sessions import in_session
from ticksmith.schemas import ALERT_COLUMNS, BAR_COLUMNS
from ticksmith.session import adaptive_execution
from ticksmith.sources import archive as ar
from ticksmith.operators.history import range_bars
from ticksmith.sources import barstore as bs
from ticksmith.sources import jdbc
from ticksmith.streaming import bars as sb
from ticksmith.streaming.sinks import ONE_MINUTE, CheckpointMismatch, check_checkpoint, has_started, list_names, start_parquet_sink

log = logging.getLogger(__name__)

PER_BAR = "per_bar"
ANCHORED = "anchored"


def write_alert_batch(alerts: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's alerts to the alert table (partitioned by
    ``batch_id``); a retried batch replaces its own partition only."""
    (
        alerts.select(*ALERT_COLUMNS)
        .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alert table; empty when no batch has written alerts yet."""
    from pyspark.sql import types as T

    from ticksmith.schemas import ALERT_SCHEMA

    schema = T.StructType(list(ALERT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path).select(*ALERT_COLUMNS)
    except Exception as exc:  # absent folder
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], ALERT_SCHEMA)


class Tables(Protocol):
    """Where the live job keeps bars and alerts."""

    def holds_batches(self, spark: SparkSession) -> bool: ...

    def put_bars(self, bars: DataFrame, batch_id: int) -> None: ...

    def read_range(self, spark: SparkSession, start, end) -> DataFrame: ...

    def put_alerts(self, alerts: DataFrame, batch_id: int) -> None: ...

    def read_alerts(self, spark: SparkSession) -> DataFrame: ...


class ParquetTables:
    """Bar store, live log and alert table as Parquet folders.

    Each micro-batch's bars go to the live log (``<store>-live`` unless
    given), partitioned by date and batch id; its alerts go to the alert
    table's ``batch_id`` partition. A retried batch id replaces its own
    partitions, so it adds no copy, and no other data is rewritten. History
    reads see the store and the log together.
    """

    def __init__(self, store: str, alerts: str, live_log: str | None = None):
        self.store, self.alerts = store, alerts
        self.live_log = live_log or f"{store.rstrip('/')}-live"

    def holds_batches(self, spark: SparkSession) -> bool:
        """Whether batches were stored under their ids. A new checkpoint counts
        from 0 again and would replace them."""
        return any("=" in name for path in (self.live_log, self.alerts) for name in list_names(spark, path))

    def put_bars(self, bars: DataFrame, batch_id: int) -> None:
        bs.write_batch(bars, self.live_log, batch_id)

    def read_range(self, spark: SparkSession, start, end) -> DataFrame:
        stored = bs.read_range(spark, self.store, start, end)
        logged = bs.read_log_range(spark, self.live_log, start, end)
        return stored.unionByName(logged).distinct()

    def read_bars(self, spark: SparkSession) -> DataFrame:
        """Every distinct bar of the store and the log."""
        logged = bs.read_log(spark, self.live_log).select(*BAR_COLUMNS)
        return bs.read_bars(spark, self.store).unionByName(logged).distinct()

    def put_alerts(self, alerts: DataFrame, batch_id: int) -> None:
        write_alert_batch(alerts, self.alerts, batch_id)

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        return read_alerts(spark, self.alerts)


class JdbcTables:
    """Bar and alert tables in a database, with connection settings passed
    in. A retried micro-batch is stored once (see ``jdbc.put_batch``), under
    the id that its streaming query keeps in the checkpoint. History reads
    collapse identical rows and send the range predicate to the database."""

    def __init__(self, url: str, properties: dict[str, str], bar_table: str = jdbc.BAR_TABLE,
                 alert_table: str = jdbc.ALERT_TABLE):
        self.url, self.properties = url, properties
        self.bar_table, self.alert_table = bar_table, alert_table

    def holds_batches(self, spark: SparkSession) -> bool:
        """False: a new checkpoint makes a new query, whose batches are stored
        next to those of the earlier one."""
        return False

    def _put(self, rows: DataFrame, table: str, batch_id: int) -> None:
        query = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        jdbc.put_batch(rows, self.url, table, self.properties, query or "batches", batch_id)

    def put_bars(self, bars: DataFrame, batch_id: int) -> None:
        self._put(bars.select(*BAR_COLUMNS), self.bar_table, batch_id)

    def read_range(self, spark: SparkSession, start, end) -> DataFrame:
        rows = jdbc.read_rows(spark, self.url, self.bar_table, self.properties)
        return range_bars(rows, start, end)

    def put_alerts(self, alerts: DataFrame, batch_id: int) -> None:
        self._put(alerts.select(*ALERT_COLUMNS), self.alert_table, batch_id)

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        return jdbc.read_rows(spark, self.url, self.alert_table, self.properties).select(*ALERT_COLUMNS)


class StoreAndAlert:
    """``foreachBatch`` handler of the bar stream.

    For each non-empty micro-batch of closed bars: put the bars into the bar
    store, read the stored bars from the batch's earliest window minus the
    lookback, and write the batch's alerts: PRICE_JUMP of its bars, and
    HIGH_VOLUME of its bars against every stored bar of the same symbol in
    the lookback before each (``mode="per_bar"``), or against one baseline
    anchored at the batch's newest window (``mode="anchored"``, which is what
    a single database round trip per batch computes).

    The micro-batch is checkpointed once to the shared folder, so the
    streaming aggregation is not re-run by the several reads that follow.
    """

    def __init__(self, tables: Tables, lookback=al.DEFAULT_LOOKBACK, factor: float = al.DEFAULT_FACTOR,
                 threshold: float = al.DEFAULT_THRESHOLD, mode: str = PER_BAR, preview: bool = False):
        if mode not in (PER_BAR, ANCHORED):
            raise ValueError(f"unknown mode {mode!r}")
        self.tables = tables
        self.lookback, self.factor, self.threshold = lookback, factor, threshold
        self.mode, self.preview = mode, preview

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        stored = self.store_batch(batch_df, batch_id)
        if stored is not None:
            self.write_alerts(*stored, batch_id)

    def store_batch(self, batch_df: DataFrame, batch_id: int):
        """Put the batch's bars and read back their history; returns
        ``(bars, history)``, or None for an empty batch."""
        spark = batch_df.sparkSession
        bars = flatten_window(batch_df).select(*BAR_COLUMNS).checkpoint(eager=True)
        first, last = bars.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_start"))).first()
        if first is None:
            return None
        if self.preview:
            bars.show(truncate=False)
        with adaptive_execution(spark):
            self.tables.put_bars(bars, batch_id)
            history = self.tables.read_range(spark, first - as_micros(self.lookback), last + 1)
        return bars, history

    def write_alerts(self, bars: DataFrame, history: DataFrame, batch_id: int) -> None:
        """Detect the batch's alerts and write them under its batch id."""
        with adaptive_execution(bars.sparkSession):
            alerts = self.detect(bars, history)
            if self.preview or log.isEnabledFor(logging.INFO):
                n = alerts.count()
                log.info("batch %s: %d alerts", batch_id, n)
                if n and self.preview:
                    alerts.show(truncate=False)
            self.tables.put_alerts(alerts, batch_id)

    def detect(self, bars: DataFrame, history: DataFrame) -> DataFrame:
        """The batch's alerts; ``history`` already holds the batch's bars."""
        if self.mode == ANCHORED:
            price = al.price_jump_alerts(bars, self.threshold)
            return price.unionByName(al.anchored_volume_alerts(bars, history, self.lookback, self.factor))
        # Stored rows identical to a new bar count once, as that new bar.
        marked = history.withColumn("_new", F.lit(False)).unionByName(bars.withColumn("_new", F.lit(True)))
        frame = marked.groupBy(*BAR_COLUMNS).agg(F.max("_new").alias("_new"))
        return al.alert_feed(frame, self.lookback, self.factor, self.threshold, only="_new")


def live_ticks(records: DataFrame, sessions_only: bool = False) -> DataFrame:
    """Decoded ticks of a record stream; with ``sessions_only``, only the
    ticks inside a trading session (stateless, so nothing is held back)."""
    ticks = decode_ticks(records)
    if sessions_only:
        ticks = in_session(ticks).drop("session")
    return ticks


def check_tables(spark: SparkSession, tables: Tables, checkpoint: str) -> None:
    """Raise ``CheckpointMismatch`` when the tables hold batches but
    ``checkpoint`` has never started one."""
    if tables.holds_batches(spark) and not has_started(spark, checkpoint):
        raise CheckpointMismatch(
            f"the live tables hold batches written under another checkpoint, which the new checkpoint {checkpoint} "
            "would replace. Use the original checkpoint or new tables."
        )


def start_store_and_alert(records: DataFrame, tables: Tables, checkpoint: str,
                          trigger: dict | None = None, width=sb.DEFAULT_WIDTH, watermark=sb.DEFAULT_DELAY,
                          sessions_only: bool = False, **kwargs) -> StreamingQuery:
    """Start the store-and-alert query on a stream of bus records, writing
    to ``tables`` (``ParquetTables`` or ``JdbcTables``). With
    ``sessions_only`` the bars and alerts cover in-session ticks only.

    A new checkpoint is refused on tables that hold batches of another one."""
    check_tables(records.sparkSession, tables, checkpoint)
    handler = StoreAndAlert(tables, **kwargs)
    window_bars = sb.bar_stream(live_ticks(records, sessions_only), width, watermark)
    return (
        window_bars.writeStream.foreachBatch(handler)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName("store_and_alert")
        .trigger(**(trigger or ONE_MINUTE))
        .start()
    )


def start_tick_archive(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream every decoded tick (no watermark: late and bad rows are kept)
    to Parquet partitioned by processing date."""
    rows = ar.tick_archive_rows(decode_ticks(records), ar.PROCESSING_DATE)
    return start_parquet_sink(rows, output, checkpoint, ("date",), trigger, "tick_archive")


def start_bar_archive(records: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                      width=sb.DEFAULT_WIDTH, watermark=sb.DEFAULT_DELAY, sessions_only: bool = False) -> StreamingQuery:
    """Stream closed bars, with their window struct, to Parquet partitioned
    by processing date."""
    window_bars = sb.bar_stream(live_ticks(records, sessions_only), width, watermark)
    rows = window_bars.withColumn("date", F.current_date()).select(
        "window", "symbol", "avg_price", "total_volume", "high_price", "low_price", "date"
    )
    return start_parquet_sink(rows, output, checkpoint, ("date",), trigger, "bar_archive")


def start_live_job(records: DataFrame, tables: Tables, tick_archive: str, bar_archive: str,
                   checkpoint_root: str, trigger: dict | None = None, sessions_only: bool = False,
                   **kwargs) -> list[StreamingQuery]:
    """Start the three queries of the live job on one record source: store
    and alert, tick archive, bar archive. Each has its own checkpoint below
    ``checkpoint_root``; both archive checkpoints are checked against their
    outputs before anything starts. ``sessions_only`` gates bars and alerts
    to trading hours; the tick archive always keeps every tick."""
    root = checkpoint_root.rstrip("/")
    spark = records.sparkSession
    check_tables(spark, tables, f"{root}/store_and_alert")
    check_checkpoint(spark, tick_archive, f"{root}/tick_archive")
    check_checkpoint(spark, bar_archive, f"{root}/bar_archive")
    return [
        start_store_and_alert(records, tables, f"{root}/store_and_alert", trigger, sessions_only=sessions_only,
                              **kwargs),
        start_tick_archive(records, tick_archive, f"{root}/tick_archive", trigger),
        start_bar_archive(records, bar_archive, f"{root}/bar_archive", trigger, sessions_only=sessions_only),
    ]


def await_any_then_stop(spark: SparkSession, queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Block until one query ends or fails (or ``timeout`` seconds pass), then
    stop the others; raise the first error."""
    waiting = True
    while waiting:
        # Forget queries that ended before; one of ours among them is not active.
        spark.streams.resetTerminated()
        if not all(q.isActive for q in queries):
            break
        with contextlib.suppress(StreamingQueryException):  # raised below, once the others are stopped
            ended = spark.streams.awaitAnyTermination(timeout)
            waiting = timeout is None or ended
    errors = [q.exception() for q in queries if q.exception() is not None]
    for q in queries:
        if q.isActive:
            q.stop()
    spark.streams.resetTerminated()
    if errors:
        raise RuntimeError(str(errors[0]))


def run_all_to_end(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for every query of an ``availableNow`` run to finish."""
    for q in queries:
        q.awaitTermination()
    spark.streams.resetTerminated()
    errors = [q.exception() for q in queries if q.exception() is not None]
    if errors:
        raise RuntimeError(str(errors[0]))
