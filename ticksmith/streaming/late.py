"""Late ticks of the bar stream: which they are, a report that a stream
writes about them, and the bars that they left incomplete.

A tick is late when its bar had closed before the micro-batch with the tick
was read. Bars close by the watermark, the newest event time so far minus a
delay, which starts at 1970. All bars it passes are closed between two
micro-batches, as happens when the stream is idle or stops in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticksmith.functions.timecols import as_micros, floor_micros, spark_duration
from ticksmith.operators.bars import bar_measures, has_window
from ticksmith.operators.decode import decode_ticks
from ticksmith.schemas import BAR_COLUMNS, TICK_SCHEMA
from ticksmith.sources import barstore as bs
from ticksmith.streaming.bars import DEFAULT_DELAY, DEFAULT_WIDTH
from ticksmith.streaming.sinks import ONE_MINUTE, CheckpointMismatch, has_started, list_names

_REPORT_SCHEMA = (
    "trigger_time timestamp, watermark timestamp, n_records long, n_late long, late_volume long, "
    "oldest_event_time timestamp, newest_so_far long"
)


def with_late_mark(ticks: DataFrame, batch_col: str, width=DEFAULT_WIDTH, delay=DEFAULT_DELAY) -> DataFrame:
    """``ticks`` plus ``late``, given the micro-batch of each tick in
    ``batch_col``. The watermarks come from one row per micro-batch."""
    newest = ticks.groupBy(F.col(batch_col).alias("_batch")).agg(F.max(F.unix_micros("event_time")).alias("newest"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.greatest(F.greatest(F.max("newest").over(earlier), F.lit(0)) - as_micros(delay), F.lit(0))
    marks = newest.select("_batch", (mark - mark % as_micros(width)).alias("_closed"))
    late = F.coalesce(F.unix_micros("event_time") < F.col("_closed"), F.lit(False))
    return ticks.join(marks, F.col(batch_col) == F.col("_batch")).select(*ticks.columns, late.alias("late"))


def incomplete_bars(ticks: DataFrame, width=DEFAULT_WIDTH) -> DataFrame:
    """The bars that late ticks belong to, complete and as the stream built
    them (``live_`` columns, null where it built none), with the number of
    late ticks. ``ticks`` carries ``late``."""
    window = F.window("event_time", spark_duration(width)).alias("window")
    both = ticks.where(has_window("event_time", width)).groupBy(window, "symbol").agg(
        *bar_measures(), *bar_measures(~F.col("late"), "live_"), F.count_if("late").alias("late_ticks")
    )
    measures = ("avg_price", "total_volume", "high_price", "low_price")
    return both.where("late_ticks > 0").select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *measures,
        *[f"live_{m}" for m in measures],
        "late_ticks",
    )


def repair_bars(spark: SparkSession, store: str, incomplete: DataFrame) -> None:
    """Put the complete bars of ``incomplete_bars`` into the bar store in
    place of the live ones. Running it again changes nothing."""
    bs.upsert_bars(spark, store, incomplete.select(*BAR_COLUMNS))


class LateTicks:
    """``foreachBatch`` handler: writes the late ticks of every micro-batch and
    one report row about it.

    Both go to a folder of the micro-batch, which a retry replaces. The newest
    event time so far is part of the report, so a restarted stream goes on from
    the row of the micro-batch before. ``trigger_time`` is an expression over
    ``appended``, the bus time of the records; by default it is the time at
    which the micro-batch is handled. The report's figures are observed while
    the late ticks are written, so the micro-batch is read once.
    """

    def __init__(self, late: str, report: str, trigger_time: Column | None = None, width=DEFAULT_WIDTH, delay=DEFAULT_DELAY):
        self.late, self.report = late.rstrip("/"), report.rstrip("/")
        self.trigger_time, self.width, self.delay = trigger_time, width, delay

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        newest = None
        if batch_id:
            before = spark.read.schema(_REPORT_SCHEMA).parquet(f"{self.report}/batch_id={batch_id - 1}")
            newest = before.first().newest_so_far
        mark = max((newest or 0) - as_micros(self.delay), 0)
        late = F.coalesce(F.unix_micros("event_time") < floor_micros(mark, self.width), F.lit(False))
        trigger = F.current_timestamp() if self.trigger_time is None else self.trigger_time
        seen = Observation()
        observed = ticks.withColumn("late", late).observe(
            seen,
            F.unix_micros(F.max(trigger)).alias("trigger_time"),
            F.count(F.lit(1)).alias("n_records"),
            F.count_if("late").alias("n_late"),
            F.sum(F.when(F.col("late"), F.col("volume"))).alias("late_volume"),
            F.min(F.when(F.col("late"), F.unix_micros("event_time"))).alias("oldest"),
            F.max(F.unix_micros("event_time")).alias("newest"),
        )
        observed.where("late").drop("late", "appended").write.mode("overwrite").parquet(f"{self.late}/batch_id={batch_id}")
        found = seen.get
        times = [t for t in (newest, found["newest"]) if t is not None]

        def instant(micros: int | None) -> Column:
            return F.timestamp_micros(F.lit(micros).cast("long"))

        spark.range(1).select(
            instant(found["trigger_time"]).alias("trigger_time"),
            instant(mark).alias("watermark"),
            F.lit(found["n_records"]).cast("long").alias("n_records"),
            F.lit(found["n_late"]).cast("long").alias("n_late"),
            F.lit(found["late_volume"] or 0).cast("long").alias("late_volume"),
            instant(found["oldest"]).alias("oldest_event_time"),
            F.lit(max(times, default=None)).cast("long").alias("newest_so_far"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.report}/batch_id={batch_id}")


def start_late_tick_report(records: DataFrame, late: str, report: str, checkpoint: str, trigger: dict | None = None,
                           **kwargs) -> StreamingQuery:
    """Start the report on a stream of bus records. A new checkpoint is refused
    on tables written under another one."""
    spark = records.sparkSession
    if list_names(spark, report) and not has_started(spark, checkpoint):
        raise CheckpointMismatch(f"{report} was written under another checkpoint than {checkpoint}, which would replace it")
    ticks = decode_ticks(records.withColumn("appended", F.col("timestamp")), keep=("appended",))
    return (
        ticks.writeStream.foreachBatch(LateTicks(late, report, **kwargs))
        .option("checkpointLocation", checkpoint)
        .queryName("late_ticks")
        .trigger(**(trigger or ONE_MINUTE))
        .start()
    )


def read_late_ticks(spark: SparkSession, late: str) -> DataFrame:
    """The late ticks, with the ``batch_id`` of their micro-batch."""
    return spark.read.schema(T.StructType([*TICK_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).parquet(late)


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """The report: one row per micro-batch that had a record."""
    rows = spark.read.schema(f"{_REPORT_SCHEMA}, batch_id long").parquet(report)
    return rows.where("n_records > 0").drop("newest_so_far", "batch_id")
