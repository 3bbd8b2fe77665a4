"""Completeness of the bus feed: lost, repeated and resent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.codec import record_digest

# Offsets that one window partition covers at most, so that a bus partition
# with most of the records is still checked by many tasks.
OFFSET_BLOCK = 1_000_000


def missing_offsets(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """``partition, first, last`` of every range of offsets that lies between
    two records of a bus partition and that no record has.

    Gaps inside a block of offsets are found within the block, those between
    blocks from one row per block.
    """
    offsets = records.select("partition", "offset").distinct()
    number = F.floor(F.col("offset") / F.lit(block)).alias("block")
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    steps = offsets.select("partition", "offset", number).withColumn("before", F.lag("offset").over(inside))
    blocks = offsets.groupBy("partition", number).agg(F.min("offset").alias("offset"), F.max("offset").alias("end"))
    between = blocks.withColumn("before", F.lag("end").over(Window.partitionBy("partition").orderBy("offset")))
    pairs = steps.select("partition", "before", "offset").union(between.select("partition", "before", "offset"))
    return pairs.where(F.col("offset") > F.col("before") + 1).select(
        "partition", (F.col("before") + 1).alias("first"), (F.col("offset") - 1).alias("last")
    )


def delivery_audit(records: DataFrame) -> DataFrame:
    """One row per bus partition: ``partition, first_offset, last_offset,
    n_records, n_repeated, n_missing, n_resent``.

    Rows of one offset are copies of one record: ``n_records`` counts offsets,
    ``n_repeated`` the further copies, ``n_missing`` the offsets in between
    that no row has. ``n_resent`` counts records whose key and value equal,
    byte for byte, those of a record at a lower offset; records without a
    value are never resent ones. Payloads are not decoded, and only a digest of
    each leaves the task that reads it.
    """
    sent = F.when(F.octet_length("value") > 0, record_digest())
    once = records.select("partition", "offset", sent.alias("sent")).groupBy("partition", "offset").agg(
        F.count("*").alias("copies"), F.min("sent").alias("sent")
    )
    # Equal records are combined before they meet, also those without a value.
    contents = once.groupBy("partition", "sent").agg(
        F.count("*").alias("n"),
        F.sum("copies").alias("rows"),
        F.min("offset").alias("low"),
        F.max("offset").alias("high"),
    )
    again = F.when(F.col("sent").isNotNull(), F.col("n") - 1).otherwise(0)
    totals = contents.groupBy("partition").agg(
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        F.sum("n").alias("n_records"),
        F.sum("rows").alias("n_rows"),
        F.sum(again).alias("n_resent"),
    )
    span = F.col("last_offset") - F.col("first_offset") + 1
    return totals.select(
        "partition",
        "first_offset",
        "last_offset",
        "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_repeated"),
        (span - F.col("n_records")).alias("n_missing"),
        "n_resent",
    )
