"""Token ids of a corpus as ORC files, in the order of the document ids.

Documents are first dealt out by ranges of their ids and sorted, then encoded,
so each file holds the ids of one range in order. A document's ids are an
integer column, which ORC stores with run-length encoding, cut into stripes
that separate tasks can read. Row indexes and Bloom filters on the document
id let a reader that looks for single documents skip stripes and row groups.

A file does not know how many ids lie before it. It numbers them from its own
start, and a small table, ``parts``, holds the start of every file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.encoders import load_encoder
from ticksmith.llm.token_counts import encode_long

END_ID = 2

#: Documents that one entry of the row index and one Bloom filter cover.
INDEX_ROWS = 1000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": str(INDEX_ROWS),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Write the token ids of every document to a new folder ``path``.

    Each document ends with ``end_id``, so a null or empty text has one id.
    A null id comes first. Rows that repeat an id are all kept, in the order of
    a hash of their texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = load_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [np.append(encode_long(encoder, text), np.uint32(end_id)) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([len(x) for x in ids])
            offsets = np.concatenate([[0], ends])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + offsets[:-1]),
                 pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))],
                ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
            )
            before += int(ends[-1])

    rows = id_and_text(docs, id_col, text_col).orderBy("doc_id", F.xxhash64("text"))
    columns = "part int, start_in_part long, n_tokens long, tokens array<int>"
    rows.mapInArrow(encode, schema_with_id(rows, columns)).write.options(**ORC_OPTIONS).orc(f"{path}/tokens")
    written = docs.sparkSession.read.orc(f"{path}/tokens")
    parts = written.groupBy("part").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("documents"),
        F.sum("n_tokens").alias("part_tokens"),
    )
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start")
    parts.select("*", start).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every document: ``start`` is the
    number of ids of all documents before it.

    A condition on ``doc_id`` reaches the files' indexes, and columns that are
    not used are not read.
    """
    parts = spark.read.orc(f"{path}/parts").select("part", "part_start")
    rows = spark.read.orc(f"{path}/tokens").join(parts, "part")
    return rows.select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def token_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents from
    ``read_token_files``: the CRC-32 of the ids as little-endian unsigned
    32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ends = tokens.offsets.to_numpy()
            ids = tokens.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return documents.mapInArrow(check, schema_with_id(documents, "start long, n_tokens long, ids_crc32 long"))
