"""The message bus (Kafka): reading tick records and publishing them.

The Kafka connector is a separate Spark package; these functions only build
the reader or writer, so they fail at ``load``/``start``/``save`` when the
package is not on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TOPIC = "stock-ticks"


def bus_source_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic.

    ``fail_on_data_loss=False`` tolerates offsets that expired from the
    topic; ``max_offsets_per_trigger`` caps a micro-batch so a backlog after
    a restart is worked off in bounded batches; ``min_partitions`` splits the
    offset ranges of a topic with few partitions over more tasks.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions is not None:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def read_bus_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, **kwargs) -> DataFrame:
    """Records of ``topic`` as a stream: key, value, topic, partition,
    offset, timestamp, timestampType."""
    return spark.readStream.format("kafka").options(**bus_source_options(servers, topic, **kwargs)).load()


def read_bus(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "earliest",
             ending_offsets: str = "latest") -> DataFrame:
    """Records of ``topic`` between two offsets, as a batch table."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )


def bus_sink_options(servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def publish(records: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Send ``(key, value)`` records to ``topic`` as a batch job.

    The producer partitions by key, so one symbol lands in one partition. A
    failed send fails the job; nothing is skipped.
    """
    records.select("key", "value").write.format("kafka").options(**bus_sink_options(servers, topic)).save()


def start_publishing(records: DataFrame, servers: str, checkpoint: str, topic: str = DEFAULT_TOPIC,
                     trigger: dict | None = None):
    """Stream ``(key, value)`` records to ``topic`` with a checkpoint; a
    restart from it resumes where the last committed batch ended."""
    w = (
        records.select("key", "value")
        .writeStream.format("kafka")
        .options(**bus_sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
