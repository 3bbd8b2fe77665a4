"""Bounded samples of labelled documents, and what classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % F.lit(folds)


def bounded_sample(rows: DataFrame, id_col: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows (of each value of ``by``), or all if there are
    fewer. A hash of the id decides, so the choice is the same in every run."""
    share = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    if by is None:
        total = rows.count()
        return rows.where(share * F.lit(total) < most) if total > most else rows
    counts = rows.groupBy(by).agg(F.count("*").alias("_of")).withColumnRenamed(by, "_by")
    # A model has an output for each value of ``by``, so there are few of them.
    joined = rows.join(F.broadcast(counts), F.col(by) == F.col("_by"))
    return joined.where(share * F.col("_of") < most).drop("_of", "_by")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
