"""Exact duplicates: documents with the same text apart from white space.

Groups are combined in three steps, each of which compares the whole text:
every task first collapses its own copies, then copies of one salt meet, then
the winners of the salts. A text with very many copies thus reaches a task as
one row per earlier task, never as all of its copies. The result goes back to
the copies in a join that deals large groups to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text
from ticksmith.llm.spread import large_keys, spread_join

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SALTS = 16

# What the job returns, stated over the table ``documents``.
EXACT_GROUPS_SQL = r"""
WITH keyed AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
  FROM documents
),
ranked AS (
  SELECT doc_id, content,
         first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM keyed
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM ranked
"""


def _content(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = id_and_text(docs, id_col, text_col)
    content = rows.select(
        "doc_id",
        F.char_length("text").alias("chars"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("content"),
    )
    return content.select(
        "doc_id", "chars", "content", F.sha2("content", 256).alias("digest"), F.xxhash64("content").alias("second")
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id. A null text counts as empty, and empty texts are equal.
    A repeated row counts as one more copy. ``text_sha256`` is the digest of
    the text without white space. An empty table gives no rows.
    """
    rows = _content(docs, id_col, text_col)
    # The smallest (-characters, id) is the row that stays.
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").alias("id"))
    same = ["digest", "second", "content"]
    salted = rows.withColumn("salt", F.spark_partition_id() % F.lit(salts))
    by_salt = salted.groupBy("salt", *same).agg(F.min(rank).alias("best"), F.count("*").alias("n"))
    winners = by_salt.groupBy(*same).agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    # Two hashes, 320 bits together, stand for the compared content here.
    chosen = winners.select("digest", "second", F.col("best.id").alias("keep_id"), "group_size").checkpoint()
    members, key = rows.select("doc_id", "digest", "second"), ["digest", "second"]
    return spread_join(members, chosen, key, large_keys(chosen, key, "group_size")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies that ``exact_groups`` drops. Of rows that
    repeat both the id and the text, one stays."""
    dropped = exact_groups(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti").dropDuplicates([id_col, text_col])
