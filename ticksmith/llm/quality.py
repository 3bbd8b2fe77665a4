"""Text quality: pooled random-indexing word vectors and a small network.

Every word, and every run of punctuation, has a fixed random sparse vector.
The vector of a word is the sum of those of its neighbours over all documents.
A document is described by the mean and the mean square of its words' vectors.
A two-layer network turns that into a probability, whose temperature is set on
rows that the network did not see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.labelled import bounded_sample, fold, sigmoid
from ticksmith.llm.totals import sum_arrays
from ticksmith.llm.words import WORD_AND_MARK_BYTES, Words, mix

WORD_BUCKETS, DIMENSIONS = 1 << 14, 64
THRESHOLD = 0.3

#: Labelled documents that the network is fitted on.
SAMPLE = 20_000
HIDDEN = 32
_REPEAT = 1  # the bucket of a word that equals the word before it


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word bucket of every token, and the first token of every row."""
    words = Words(column, lower=False, kinds=WORD_AND_MARK_BYTES)
    bucket = (words.hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
    again = np.zeros(len(bucket), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.first[:-1] < len(bucket)]] = False
    return np.where(again, _REPEAT, bucket), words.first


def word_vectors(rows: DataFrame) -> np.ndarray:
    """A vector of length 1 for each word bucket, from its neighbours in all
    documents."""
    drawn = mix(np.arange(WORD_BUCKETS, dtype=np.uint64) + np.uint64(7))
    plus, minus = ((drawn >> np.uint64(s)).astype(np.int64) % DIMENSIONS for s in (8, 32))

    def add(total: np.ndarray, part: pa.RecordBatch) -> None:
        bucket, first = _buckets(part.column(1))
        inner = np.ones(len(bucket), bool)
        inner[first[:-1][first[:-1] < len(bucket)]] = False
        right = np.flatnonzero(inner)
        a, b = bucket[right], bucket[right - 1]
        word, other = np.concatenate([a, b]) * DIMENSIONS, np.concatenate([b, a])
        total += np.bincount(word + plus[other], minlength=len(total))
        total -= np.bincount(word + minus[other], minlength=len(total))

    vectors = sum_arrays(rows, WORD_BUCKETS * DIMENSIONS, add).reshape(WORD_BUCKETS, DIMENSIONS).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean and the mean square of the word vectors of each text, zero for
    a text without words."""
    bucket, first = _buckets(column)
    result = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    for i in range(len(column)):
        n = first[i + 1] - first[i]
        for at in range(first[i], first[i + 1], 1 << 14):
            found = vectors[bucket[at : min(at + (1 << 14), first[i + 1])]]
            result[i, :DIMENSIONS] += found.sum(axis=0) / n
            result[i, DIMENSIONS:] += np.einsum("ij,ij->j", found, found) / n
    return result


class Network:
    """One hidden layer, then one output."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, rate: float = 3e-3):
        rng = np.random.default_rng(11)
        self.middle, self.spread = inputs.mean(axis=0), inputs.std(axis=0).clip(1e-4)
        x, y = (inputs - self.middle) / self.spread, labels.astype(np.float64)
        unseen = np.arange(len(y)) % 10 == 9
        train = np.flatnonzero(~unseen)
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers]
        step = 0
        for _ in range(epochs):
            rng.shuffle(train)
            for at in range(0, len(train), 128):
                rows = train[at : at + 128]
                hidden = np.tanh(x[rows] @ self.layers[0] + self.layers[1])
                wrong = (sigmoid(hidden @ self.layers[2] + self.layers[3]) - y[rows]) / len(rows)
                back = np.outer(wrong, self.layers[2]) * (1 - hidden**2)
                slopes = [x[rows].T @ back + 1e-4 * self.layers[0], back.sum(axis=0), hidden.T @ wrong, wrong.sum(keepdims=True)]
                step += 1
                for w, m, v, g in zip(self.layers, first, second, slopes):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if unseen.any():
            raw, truth = self._raw(inputs[unseen]), y[unseen]
            tried = np.geomspace(0.5, 8, 40)
            loss = [-np.log(np.where(truth > 0, sigmoid(raw / t), sigmoid(-raw / t)).clip(1e-9)).mean() for t in tried]
            self.temperature = float(tried[int(np.argmin(loss))])

    def _raw(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.tanh((inputs - self.middle) / self.spread @ self.layers[0] + self.layers[1])
        return hidden @ self.layers[2] + self.layers[3]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._raw(inputs) / self.temperature)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", folds: int = 5, held_out: int = 0, threshold: float = THRESHOLD,
                   sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the probability of label 1. The word vectors come from all
    documents, the network from about ``sample`` labelled ones outside the
    held-out fold. Null texts count as empty; empty texts are scored like any
    other. With no usable label, or only one kind, all scores are the share
    of label 1 (0.5 without labels). Repeated rows each give a row.
    """
    rows = id_and_text(docs, id_col, text_col)
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(rows))
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label_col).alias("label")).where("label is not null")
    chosen = bounded_sample(known.where(fold("_id", folds) != held_out), "_id", sample).dropDuplicates(["_id"])
    # The sample is bounded, so its ids are sent to every task.
    taught = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", F.col("label").cast("int"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [r.tobytes() for r in pooled(part.column(0), vectors.value)]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(found, pa.binary())], ["label", "pooled"])

    examples = sorted(taught.mapInArrow(describe, "label int, pooled binary").collect())
    truth = np.array([r.label for r in examples])
    network = None
    if len(set(truth)) > 1:
        order = np.random.default_rng(5).permutation(len(truth))
        inputs = np.frombuffer(b"".join(r.pooled for r in examples), np.float32).reshape(len(truth), -1)
        network = Network(inputs[order], truth[order])
    shared = docs.sparkSession.sparkContext.broadcast((network, float(truth.mean()) if len(truth) else 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, base = shared.value
        for part in slices(batches):
            found = model.score(pooled(part.column(1), vectors.value)) if model else np.full(part.num_rows, base)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.astype(np.float64))], ["doc_id", "score"])

    return rows.mapInArrow(score, schema_with_id(rows, "score double")).select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    low = quality_scores(docs, labels, id_col, text_col).where("predicted = 0").select(F.col("doc_id").alias("_low")).distinct()
    return docs.join(low, F.col(id_col) == F.col("_low"), "left_anti")
