"""Training sequences without padding, by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one piece for every set bit of what is
left. Each piece is a sequence of its own, so no sequence crosses documents,
and a training batch takes sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.encoders import load_encoder
from ticksmith.llm.token_counts import encode_long

SEQUENCE_TOKENS = 2048
END_ID = 1


def piece_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that sum to ``n``, none above ``longest``, longest first."""
    rest = n % longest
    bits = [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]
    return [longest] * (n // longest) + bits


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every token of every document in exactly one sequence.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``tokens`` (the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0: a
    piece fills its sequence). ``longest`` must be a power of two. Each
    document ends with ``end_id``, so a null or empty text gives one piece of
    one token. Repeated rows are packed each.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for part in slices(batches):
            row, start, length, total, tokens = [], [], [], [], []
            for i, text in enumerate(part.column(1).to_pylist()):
                ids = np.append(encode_long(encoder, text), np.uint32(end_id)).astype("<u4")
                at = 0
                for n in piece_lengths(len(ids), longest):
                    row.append(i)
                    start.append(at)
                    length.append(n)
                    total.append(len(ids))
                    tokens.append(ids[at : at + n].tobytes())
                    at += n
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, total)),
                 pa.array(tokens, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "tokens"],
            )

    rows = id_and_text(docs, id_col, text_col)
    pieces = rows.mapInArrow(pack, schema_with_id(rows, "start long, length long, doc_tokens long, tokens binary"))
    return pieces.select(
        "doc_id", "start", "length", "tokens", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write sequences to a new folder ``path``, in one bucket per length, from
    which training batches are drawn."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def read_by_length(spark: SparkSession, path: str, length: int | None = None, id_type: str = "long") -> DataFrame:
    """The sequences of all buckets, or of the one with a length; the others
    are not read. ``id_type`` is the type of the document ids."""
    columns = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, bucket long"
    rows = spark.read.schema(f"doc_id {id_type}, {columns}").parquet(path)
    return (rows if length is None else rows.where(F.col("bucket") == length)).drop("bucket")
