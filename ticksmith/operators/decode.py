"""Decoding bus records and landing-file lines into ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.codec import parse_payload, payload_text
from ticksmith.schemas import TICK_FIELDS

# A byte-order mark and white space around a line are not part of the record.
_LINE_EDGES = "^[\\uFEFF\\s]+|\\s+$"


def decode_ticks(records: DataFrame, quotes: bool = False, value_col: str = "value", keep=()) -> DataFrame:
    """One tick per record: ``symbol, price, volume, timestamp, event_time``
    (plus ``bid, ask`` with ``quotes``), decoded from the JSON payload with
    the fixed schema. Repeated records stay; bad payloads give nulls.

    Only ``value`` (and the ``keep`` columns, appended) is read, so a Parquet
    or bus source prunes every other column.
    """
    return parse_payload(records, payload_text(value_col), quotes, keep)


def decode_lines(lines: DataFrame, value_col: str = "value", quotes: bool = False) -> DataFrame:
    """Ticks from JSON lines of landing files.

    A leading byte-order mark and surrounding white space (including a
    trailing carriage return) are removed; a line that is then empty gives no
    row, every other line exactly one row decoded as ``decode_ticks`` does.
    """
    text = F.regexp_replace(F.col(value_col), _LINE_EDGES, "")
    trimmed = lines.select(text.alias("_line")).where(F.col("_line") != F.lit(""))
    return parse_payload(trimmed, F.col("_line"), quotes)


def malformed_records(records: DataFrame) -> DataFrame:
    """Records whose payload does not decode to a complete tick.

    One row per distinct ``(partition, offset)`` with ``payload`` (the value
    as text), ``missing`` (the names of the fields among symbol, price,
    volume and timestamp that decoded to null, in that order) and
    ``bad_json`` (the payload is null or not a JSON object at all).

    Copies of a record share ``(partition, offset)`` and collapse to one row;
    the de-duplication runs only over the (few) incomplete records and
    collapses copies in each task before the shuffle.
    """
    text = records.select("partition", "offset", payload_text("value").alias("payload"))
    decoded = parse_payload(text, F.col("payload"), keep=("partition", "offset", "payload"), is_object="is_object")
    missing = F.array_compact(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in TICK_FIELDS])
    )
    bad = decoded.where(" OR ".join(f"`{f}` IS NULL" for f in TICK_FIELDS))
    return (
        bad.select(
            "partition",
            "offset",
            "payload",
            missing.alias("missing"),
            (~F.col("is_object")).alias("bad_json"),
        )
        .dropDuplicates(["partition", "offset"])
    )
