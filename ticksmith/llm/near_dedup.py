"""Near duplicates: weighted MinHash over the TF-IDF of five-word shingles.

Improved consistent weighted sampling draws, for each of many hash functions,
one shingle of a document with a chance that follows its weight, so that two
documents draw the same with a probability equal to their weighted Jaccard
similarity. Draws are grouped into bands; documents that agree in a whole band
are compared by their full weighted shingle sets.

Texts with the same shingles are one class from the start. Within a band
bucket, members are first compared with the bucket's smallest id alone, which
joins large groups of copies without listing their pairs. Where that leaves
several groups among documents that buckets connect, these are compared in
blocks whose size is bounded, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.components import connected_components
from ticksmith.llm.totals import sum_arrays
from ticksmith.llm.words import Words, mix

SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 5

#: Documents with a shingle are counted per bucket. A bucket also holds the
#: noise of the shingles that share it, a fixed share of all documents, so the
#: weights tell apart shingles in more than about 0.2 % of the documents, at
#: any number of documents.
COUNT_BUCKETS = 1 << 18

#: Documents that a task compares with each other at once, times two.
BLOCK_DOCUMENTS = 256

_TABLE_ROWS = 4096
_draws: dict[int, tuple[np.ndarray, ...]] = {}


def _random_tables(k: int) -> tuple[np.ndarray, ...]:
    """Gamma(2, 1) steps, their inverses, uniform shifts, and logarithms of
    Gamma(2, 1) values, for ``k`` hash functions. A shingle takes a row of
    each by different bits of its hash."""
    if k not in _draws:
        rng = np.random.default_rng(20240607)
        step = rng.gamma(2.0, 1.0, (_TABLE_ROWS, k)).clip(1e-3)
        shift = rng.random((_TABLE_ROWS, k))
        level = np.log(rng.gamma(2.0, 1.0, (_TABLE_ROWS, k)))
        _draws[k] = tuple(x.astype(np.float32) for x in (step, 1 / step, shift, level))
    return _draws[k]


def _weighted_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, shingle, count)`` of the distinct shingles of each row, sorted
    by row and shingle. Shingles keep 50 bits, the row takes the others."""
    row, _, shingle = Words(column).shingles()
    keys = np.sort((row.astype(np.uint64) << np.uint64(50)) | (shingle >> np.uint64(14)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(50)).astype(np.int64), keys & np.uint64((1 << 50) - 1), count


def shingle_weights(rows: DataFrame) -> np.ndarray:
    """The inverse document frequency of each count bucket, over all
    documents. Its size is fixed."""

    def add(total: np.ndarray, part: pa.RecordBatch) -> None:
        _, shingle, _ = _weighted_sets(part.column(1))
        total[:COUNT_BUCKETS] += np.bincount(shingle & np.uint64(COUNT_BUCKETS - 1), minlength=COUNT_BUCKETS)
        total[COUNT_BUCKETS] += part.num_rows

    total = sum_arrays(rows, COUNT_BUCKETS + 64, add)
    counts, documents = total[:COUNT_BUCKETS], total[COUNT_BUCKETS]
    return np.log((documents + 1) / (np.minimum(counts, documents) + 0.5)).clip(0.1).astype(np.float32)


def _draw(shingles: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The smallest level that any shingle of one document reaches, for each
    of ``k`` hash functions. A level belongs to one shingle and one weight
    step, so equal levels mean equal draws."""
    step, inverse, shift, level = _random_tables(k)
    least = np.full(k, np.inf, np.float32)
    log_weight = np.log(weights)[:, None]
    for at in range(0, len(shingles), 2048):
        h = shingles[at : at + 2048].astype(np.int64)
        a, b, c = (h >> 14) & 4095, (h >> 26) & 4095, (h >> 38) & 4095
        moved = shift[b]
        t = np.floor(log_weight[at : at + 2048] * inverse[a] + moved)
        least = np.minimum(least, (level[c] - step[a] * (t - moved + 1)).min(axis=0))
    return least


def signatures(rows: DataFrame, weights, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id, same_1, same_2, draws, bands``: two hashes of the weighted
    shingle set, the draws, and a hash of each band of them. Documents without
    a word have no row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights.value
        for part in slices(batches):
            row, shingle, count = _weighted_sets(part.column(1))
            weight = count * idf[shingle & np.uint64(COUNT_BUCKETS - 1)]
            filled, begin = np.unique(row, return_index=True)
            edges = np.append(begin, len(row))
            drawn = np.empty((len(filled), bands * band_rows), np.float32)
            for i in range(len(filled)):
                own = slice(edges[i], edges[i + 1])
                drawn[i] = _draw(shingle[own], weight[own].astype(np.float32), bands * band_rows)
            times = count.astype(np.uint64)
            same = [
                np.add.reduceat(mix(shingle + np.uint64(s)) * times, begin) if len(begin) else np.zeros(0, np.uint64)
                for s in (1, 2)
            ]
            bits = drawn.view(np.uint32).astype(np.uint64).reshape(len(filled), bands, band_rows)
            keys = np.zeros((len(filled), bands), np.uint64)
            for k in range(band_rows):
                keys = mix(keys * np.uint64(31) + bits[:, :, k] + np.uint64(k + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(filled)),
                    *(pa.array(s.view(np.int64)) for s in same),
                    pa.array([d.tobytes() for d in drawn], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(filled) + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).reshape(-1))
                    ),
                ],
                ["doc_id", "same_1", "same_2", "draws", "bands"],
            )

    return rows.mapInArrow(
        sign, schema_with_id(rows, "same_1 long, same_2 long, draws binary, bands array<long>")
    )


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Of two ``(sorted shingles, weights)``: the sum of the smaller weights
    over the sum of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    return common / (float(a[1].sum()) + float(b[1].sum()) - common)


def _promising(pairs: DataFrame, signs: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose draws agree about as often as a similar pair's would: four
    standard deviations below the threshold are let through."""
    n = BANDS * BAND_ROWS
    least = similarity - 4 * (similarity * (1 - similarity) / n) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.float32).reshape(batch.num_rows, -1)
                for i in (2, 3)
            )
            agree = (a == b).mean(axis=1) >= least if batch.num_rows else np.zeros(0, bool)
            yield batch.select([0, 1]).filter(pa.array(agree))

    draws = [signs.select(F.col("doc_id").alias(s), F.col("draws").alias(f"draws_{s}")) for s in ("a", "b")]
    both = pairs.join(draws[0], "a").join(draws[1], "b").select("a", "b", "draws_a", "draws_b")
    return both.mapInArrow(keep, pairs.select("a", "b").schema)


def _similar(pairs: DataFrame, rows: DataFrame, weights, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights.value
        for part in slices(batches, "text_a"):
            sets = []
            for column in (2, 3):
                row, shingle, count = _weighted_sets(part.column(column))
                edges = np.searchsorted(row, np.arange(part.num_rows + 1))
                sets.append((shingle, count * idf[shingle & np.uint64(COUNT_BUCKETS - 1)], edges))
            close = [
                weighted_jaccard(*((s[e[i] : e[i + 1]], w[e[i] : e[i + 1]]) for s, w, e in sets)) >= similarity
                for i in range(part.num_rows)
            ]
            yield part.select([0, 1]).filter(pa.array(close, pa.bool_()))

    texts = [rows.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in ("a", "b")]
    both = pairs.join(texts[0], "a").join(texts[1], "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, pairs.select("a", "b").schema)


def _links_between_groups(stars: DataFrame, groups: DataFrame, rows: DataFrame, weights, similarity: float) -> DataFrame:
    """Similar pairs that the comparison with the first of a bucket missed.

    Documents that buckets join, directly or through others, are a family. If
    a family still has several groups, all its documents are compared, in
    blocks: a task gets two blocks of bounded size and returns only links.
    """
    family = connected_components(stars).withColumnRenamed("component", "family")
    placed = family.join(groups, "id", "left").select("id", "family", F.coalesce("component", "id").alias("group_id"))
    mixed = placed.groupBy("family").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.ceil(F.count("*") / F.lit(BLOCK_DOCUMENTS)).alias("n")
    )
    blocks = placed.join(mixed.where("low != high").select("family", "n"), "family")
    own = F.pmod(F.xxhash64("id"), F.col("n"))
    dealt = blocks.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    dealt = dealt.select("id", "group_id", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        a, b = _similar_in_block(block.column("text").combine_chunks(), weights.value, similarity)
        ids, group = block.column("id").combine_chunks(), block.column("group_id").to_numpy()
        apart = group[a] != group[b]
        return pa.table({"a": ids.take(pa.array(a[apart])), "b": ids.take(pa.array(b[apart]))})

    texts = dealt.join(rows.withColumnRenamed("doc_id", "id"), "id")
    return texts.groupBy("family", "i", "j").applyInArrow(compare, f"a {id_type}, b {id_type}").distinct()


def _similar_in_block(column: pa.Array, idf: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of texts in a column whose weighted Jaccard similarity is high
    enough. The n-th occurrence of a shingle counts as a shingle of its own,
    so that common weight is a product of two 0-1 matrices."""
    row, shingle, count = _weighted_sets(column)
    row, shingle, first = np.repeat(row, count), np.repeat(shingle, count), np.repeat(np.cumsum(count) - count, count)
    weight = idf[shingle & np.uint64(COUNT_BUCKETS - 1)].astype(np.float64)
    total = np.bincount(row, weight, len(column))
    own = mix(shingle + mix((np.arange(len(row)) - first).astype(np.uint64)))
    _, place, feature, held = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    number = np.where(held > 1, np.cumsum(held > 1) - 1, -1)
    weight = np.sqrt(weight[place])
    common = np.zeros((len(column), len(column)))
    for at in range(0, int((held > 1).sum()), 4096):
        part = np.flatnonzero((number[feature] >= at) & (number[feature] < at + 4096))
        matrix = np.zeros((len(column), 4096), np.float32)
        matrix[row[part], number[feature[part]] - at] = weight[feature[part]]
        common += matrix @ matrix.T
    a, b = np.nonzero(np.triu(common >= (similarity - 1e-5) * (total[:, None] + total - common), 1) & (common > 0))
    return a, b


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id`` for every document: documents are in one group
    when a chain of pairs with a weighted Jaccard similarity of at least
    ``similarity`` joins them. ``group_id`` is the smallest id of the group.

    Null texts count as empty. Documents without a word are in a group of
    their own each. A document with fewer than five words has one shingle.
    Repeated rows of an id give a row each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    weights = spark.sparkContext.broadcast(shingle_weights(rows))
    signs = signatures(rows, weights).checkpoint()

    same = ["same_1", "same_2"]
    copies = signs.groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    members = signs.select("doc_id", *same).join(copies, same).select("doc_id", "class_id").checkpoint()
    lone = signs.join(copies.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    banded = lone.select(F.col("doc_id").alias("b"), F.posexplode("bands").alias("band", "key"))
    first = banded.groupBy("band", "key").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = banded.join(first.drop("n"), ["band", "key"]).checkpoint()

    stars = shared.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    links = _similar(_promising(stars, signs, similarity), rows, weights, similarity).checkpoint()
    groups = connected_components(links)

    more = _links_between_groups(stars, groups, rows, weights, similarity).checkpoint()
    groups = connected_components(links.unionByName(more))

    named = members.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        F.col("doc_id").alias("_member"), F.coalesce("component", "class_id").alias("group_id")
    ).distinct()
    return rows.select("doc_id").join(named, F.col("doc_id") == F.col("_member"), "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that are not the first of their group."""
    groups = near_duplicate_groups(docs, id_col, text_col, similarity)
    dropped = groups.where("doc_id != group_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
