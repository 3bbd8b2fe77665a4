"""Encoding ticks back into symbol-keyed bus records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.codec import tick_json
from ticksmith.schemas import WIRE_FIELDS


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """``(key, value)`` records: key is the symbol as UTF-8 bytes (null for a
    null symbol), value the JSON object of the six wire fields, each present
    only when not null. Missing ``bid``/``ask`` columns are treated as null.

    Keying by symbol keeps one symbol in one bus partition.
    """
    cols = [F.col(f) if f in ticks.columns else F.lit(None).cast("double").alias(f) for f in WIRE_FIELDS]
    shaped = ticks.select(*cols)
    return shaped.select(
        F.col("symbol").cast("binary").alias("key"),
        tick_json(list(WIRE_FIELDS)).cast("binary").alias("value"),
    )
