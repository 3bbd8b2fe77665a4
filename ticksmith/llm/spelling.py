"""Spelling variants: words of a corpus that one edit turns into a much more
frequent word.

One inserted, deleted or replaced letter leaves the letters before and after it
as they are. Two words are therefore compared only when they agree in all but a
third of the longer one. Words that do so are compared in tiles: their code
points stand in two padded matrices, one aligned at the start and one at the
end, and a pair is one edit apart when the common beginning and the common end
together reach the length of the longer word less one.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LETTERS, MIN_COUNT = 6, 5

#: How many times as frequent as a word its correct form is at least.
RATIO = 5

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"

#: Parts of a word, one of which may differ.
PARTS = 3

#: Letters of the words that are compared with each other at once, letters that
#: a task gets at a time, and letters of word pairs that it holds in matrices.
TILE_LETTERS, TASK_LETTERS, PAIR_LETTERS = 1 << 14, 1 << 21, 1 << 21


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts, with A to Z in
    lower case, that have enough letters and occur often enough."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once for each part that may differ, as the longer and as the
    shorter one of a pair: ``word, n, longest, part, same, i, j, own``.

    ``same`` stands for the letters that have to agree. Where very many words
    agree, they are cut into blocks, and ``i, j`` names two blocks that meet.
    """
    length = F.char_length("word")
    longest = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"))
    each = longest.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    begin, end = (F.floor(F.col("longest") * (F.col("part") + k) / PARTS).cast("int") for k in (0, 1))
    head = F.substring("word", F.lit(1), begin)
    tail = F.substring("word", F.char_length("word") - F.col("longest") + end + 1, F.col("longest") - end)
    keyed = each.withColumn("same", F.xxhash64("longest", "part", head, F.when(end < F.col("longest"), tail)))
    blocks = F.least(F.count("*"), F.ceil(F.count("*") * F.max("longest") / TILE_LETTERS))
    groups = keyed.groupBy("same").agg(F.count("*").alias("_n"), blocks.alias("_blocks")).where("_n > 1")
    own = F.pmod(F.xxhash64("word"), F.col("_blocks"))
    met = keyed.join(groups, "same").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    )
    return met.select("word", "n", "longest", "part", "same", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j"), "own")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many leading columns the rows of two matrices agree."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def single_edits(words: list[str], longest: np.ndarray, part: np.ndarray, tile: np.ndarray,
                 side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of words, as indexes, that one edit turns into each other.

    Rows are sorted by ``longest`` and then by ``tile``; the words of a tile
    meet. ``longest`` and ``part``, equal within a tile, say how long the
    longer word of a pair is and in which part the two differ, so that a pair
    is found in one tile only. Words with the same ``side`` above 0 are not
    compared.
    """
    size = np.array([len(w) for w in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = (np.cumsum(size) - size)[:, None]
    end = np.searchsorted(tile, tile, "right")
    pairs = np.cumsum(end - np.arange(len(tile)) - 1)
    found, at = [(np.zeros(0, np.int64),) * 2], 0
    while at < (pairs[-1] if len(pairs) else 0):
        first = np.searchsorted(pairs, at, "right")
        # Much longer words get matrices of their own.
        alike = np.searchsorted(longest, 2 * longest[first], "right") - 1
        number = np.arange(at, min(at + max(PAIR_LETTERS // longest[first], 1), pairs[alike]))
        at += len(number)
        a = np.searchsorted(pairs, number, "right")
        b = end[a] - (pairs[a] - number)
        meet = ((side[a] == 0) | (side[a] != side[b])) & (np.maximum(size[a], size[b]) == longest[a])
        a, b = a[meet], b[meet]
        if not len(a):
            continue
        low, high = a.min(), b.max() + 1
        own, column = slice(low, high), np.arange(size[low:high].max())
        inside = column < size[own, None]
        front = np.where(inside, points[np.where(inside, starts[own] + column, 0)], 0)
        back = np.where(inside, points[np.where(inside, starts[own] + size[own, None] - 1 - column, 0)], 0)
        begins, ends = (_common(x[a - low], x[b - low]) for x in (front, back))
        here = (longest[a] * part[a] // PARTS <= begins) & (begins < longest[a] * (part[a] + 1) // PARTS)
        near = here & (begins + ends >= longest[a] - 1)
        found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words that one edit turns into each
    other, in both directions. ``words`` has ``word`` and ``n``."""
    dealt = _dealt(words).checkpoint()
    letters = dealt.agg(F.sum("longest")).first()[0] or 0
    tasks = max(-(-letters // TASK_LETTERS), dealt.sparkSession.sparkContext.defaultParallelism)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by([(c, "ascending") for c in ("longest", "part", "same", "i", "j")])
        longest, part, same, i, j, own = (rows.column(c).to_numpy().astype(np.int64) for c in ("longest", "part", "same", "i", "j", "own"))
        new = np.ones(len(same), bool)
        new[1:] = (same[1:] != same[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        words, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
        a, b = single_edits(words.to_pylist(), longest, part, np.cumsum(new), np.where(i == j, 0, own + 1))
        a, b = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        return pa.table({"word": words.take(a), "near": words.take(b), "near_n": n.take(b)})

    cell = F.pmod(F.xxhash64("same", "i", "j"), F.lit(tasks)).alias("cell")
    return dealt.groupBy(cell).applyInArrow(compare, "word string, near string, near_n long")


def _last_forms(forms: DataFrame, largest: int, ratio: int) -> DataFrame:
    """``word, root`` for the words that have a form: the end of the chain of
    forms. Each round doubles the steps that every word has followed. A form is
    ``ratio`` times as frequent as its word, which bounds a chain's length."""
    ends = forms.select("word", F.col("form").alias("root")).checkpoint()
    longest = math.log(max(largest, 1), ratio) + 1
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return ends


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that
    ``word_counts`` finds.

    ``n_near`` words are one edit away. The most frequent of these, or the
    first in code-point order, is the word's ``form`` if it occurs at least
    ``ratio`` times as often; otherwise ``form`` and ``form_n`` are null.
    ``root`` follows forms to the last and is the word itself where there is
    none. Null texts have no words, repeated rows count each, and without words
    there are no rows. ``ratio`` must be at least 2.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = word_counts(docs, text_col, min_letters, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    fits = -F.col("best.less") >= F.col("n") * ratio
    known = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.form")).alias("form"),
                          F.when(fits, -F.col("best.less")).alias("form_n")).checkpoint()
    largest = known.agg(F.max("n")).first()[0] or 0
    roots = _last_forms(known.where("form IS NOT NULL"), largest, ratio)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
