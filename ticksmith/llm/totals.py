"""Sums of fixed-size arrays over all documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticksmith.llm.columns import slices

_SEGMENTS = 64


def sum_arrays(rows: DataFrame, length: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum of one integer array of ``length`` (a multiple of 64) entries
    per task. ``add`` updates a task's array with a slice of ``rows``.

    Tasks send their arrays in segments, which other tasks add up, so the
    caller receives one array of the fixed length at any number of rows.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for part in slices(batches):
            add(total, part)
        for i, segment in enumerate(total.reshape(_SEGMENTS, -1)):
            yield _batch(i, segment)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(values, np.int64)
        for i, segment in sums.items():
            yield _batch(i, segment)

    schema = "segment int, sums binary"
    total = np.zeros((_SEGMENTS, length // _SEGMENTS), np.int64)
    for part in rows.mapInArrow(gather, schema).repartition(_SEGMENTS, "segment").mapInArrow(merge, schema).collect():
        total[part.segment] += np.frombuffer(part.sums, np.int64)
    return total.reshape(-1)


def _batch(segment: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([sums.tobytes()])], ["segment", "sums"])
