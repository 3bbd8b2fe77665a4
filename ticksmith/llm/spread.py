"""Joins in which very many rows share a key.

The rows of a large key are dealt into pieces, and the one row they join with
is copied for each piece, so that no task gets all of them. A key is large when
it has more than one in ``PIECES`` of all rows, so there are fewer than
``PIECES`` large keys, and their table is small enough to send to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = 1024

#: Keys with so few rows are never dealt out.
MIN_ROWS = 64


def large_keys(counted: DataFrame, on: list[str], size: str, total: int | None = None) -> DataFrame:
    """The large keys of a table with one row per key and, in ``size``, the
    number of rows that share it; ``_pieces`` says into how many they are dealt.
    ``total`` is the number of all rows, or more, if the caller knows it."""
    if total is None:
        total = counted.agg(F.sum(size)).first()[0] or 0
    most = max(total / PIECES, float(MIN_ROWS))
    return counted.where(F.col(size) > most).select(*on, F.ceil(F.col(size) / F.lit(most)).alias("_pieces"))


def spread_join(many: DataFrame, one: DataFrame, on: list[str], large: DataFrame, how: str = "inner") -> DataFrame:
    """The inner or left join of ``many`` with ``one``, which has one row per key.
    ``large`` comes from ``large_keys`` over the keys of ``many``."""
    pieces = F.coalesce("_pieces", F.lit(1))
    few = F.broadcast(large)
    dealt = many.join(few, on, "left").withColumn("_piece", F.pmod(F.xxhash64(*many.columns), pieces)).drop("_pieces")
    copied = one.join(few, on, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return dealt.join(copied.drop("_pieces"), [*on, "_piece"], how).drop("_piece")
