"""Text columns between Spark and Python tasks.

Tasks receive Arrow batches and work on slices of bounded size, so a task's
memory follows its longest document and not the batch length Spark chose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.session import work_path

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


def read_documents(spark, base_dir: str, name: str = "documents") -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written as a table below the shared work folder and read again.
    Unlike a checkpoint the table has its true size, which repeated joins would
    otherwise overestimate more and more."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the text (as ``text``, null as empty),
    so that other columns of the input never clash with those of a result."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))


def schema_with_id(docs: DataFrame, fields: str) -> T.StructType:
    """``doc_id`` with its type in ``docs``, then the fields of a DDL text."""
    return T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T.StructType.fromDDL(fields).fields])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them,
    without copying the text."""
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
    raw = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.empty(0, np.uint8)
    return raw, offsets - first


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = SLICE_BYTES,
           max_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text at most;
    a longer document has a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffers(batch.column(batch.schema.get_field_index(text)))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), start + max_rows, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
