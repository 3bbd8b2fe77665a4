"""Language identification with string kernels.

Two texts are as similar as the sets of byte runs (of one to four bytes, in
lower case) that occur in them. A kernel ridge regression, one language against
the rest, is fitted on the similarities to a few landmark documents (the
Nystroem method). Scoring a batch is two matrix products.

A very long text holds almost every byte run of any language. Texts are
therefore cut into blocks of about the same size, and a text's score is the mean
over all its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.columns import schema_with_id, slices, text_buffers
from ticksmith.llm.labelled import bounded_sample, fold

UNDETERMINED = "und"
RUN_BUCKETS = 1 << 14
LONGEST_RUN = 4

#: Bytes of text that are scored at once, and blocks that a task holds.
BLOCK_BYTES, BLOCKS = 1 << 14, 256

#: Documents that the model is fitted on, and landmarks, for each language.
SAMPLE, LANDMARKS = 400, 24
RIDGE = 1e-2


def blocks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case bytes of a text column, and ``(row, begin, end)`` of the
    blocks that cover each text. An empty text has one block."""
    raw, offsets = text_buffers(pc.utf8_lower(column))
    size = np.diff(offsets)
    count = np.maximum(-(-size // BLOCK_BYTES), 1)
    row = np.repeat(np.arange(len(column)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin, end = (offsets[row] + size[row] * (number + k) // count[row] for k in (0, 1))
    return raw, row, begin, end


def run_presence(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One row per block with a 1 for every bucket of byte runs that occur in
    it, divided so that its length is 1."""
    present = np.zeros((len(begin), RUN_BUCKETS), np.float32)
    for i, (first, last) in enumerate(zip(begin, end)):
        runs = own = raw[first:last].astype(np.uint32)
        for n in range(1, LONGEST_RUN + 1):
            if n > 1:
                runs = (runs[:-1] << np.uint32(8)) | own[n - 1 :]
            present[i, ((runs + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return present / np.sqrt(present.sum(axis=1, keepdims=True)).clip(1)


def fit(present: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(names, landmark rows, weights)`` of the one-against-rest model."""
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(truth == k)[:landmarks] for k in range(len(names))])
    marks = present[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(values.clip(1e-6))
    mapped = np.hstack([(present @ marks.T) @ root, np.ones((len(present), 1))])
    target = np.where(truth[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (1 / np.bincount(truth))[truth][:, None]
    solved = np.linalg.solve(mapped.T @ (mapped * balance) + RIDGE * np.eye(mapped.shape[1]) / len(names), mapped.T @ (target * balance))
    return names, marks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32)


def detect_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    folds: int = 4, held_out: int = 2, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    The model learns from the text and language of documents outside the
    held-out fold, about ``sample`` of each language and one block of each. All
    of every text is scored, however long it is. A null text and one
    without a letter give ``und`` and score 0, as does everything when no
    document has a language. Repeated rows each give a row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), text.rlike("\\p{L}").alias("letters"))
    labelled = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.col(lang_col).alias("lang"))
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}") & (fold("doc_id", folds) != held_out))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", max_rows=256):
            raw, row, begin, end = blocks(part.column(0))
            # One block of each text, taken from its middle.
            first = np.searchsorted(row, np.arange(part.num_rows))
            one = first + (np.bincount(row) // 2)
            runs = [np.packbits(r > 0).tobytes() for r in run_presence(raw, begin[one], end[one])]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(runs, pa.binary())], ["lang", "runs"])

    chosen = bounded_sample(usable, "doc_id", sample, "lang").orderBy(F.xxhash64("doc_id")).select("text", "lang")
    taught = chosen.mapInArrow(present, "lang string, runs binary").collect()
    model = None
    if taught:
        known = np.unpackbits(np.frombuffer(b"".join(r.runs for r in taught), np.uint8).reshape(len(taught), -1), axis=1)
        known = known / np.sqrt(known.sum(axis=1, keepdims=True)).clip(1)
        model = fit(known.astype(np.float32), [r.lang for r in taught])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, marks, weights = shared.value or ([UNDETERMINED], None, None)
        for part in slices(batches, max_rows=256):
            fit_for_use = part.column(2).to_numpy(zero_copy_only=False)
            best, points = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
            if marks is not None:
                raw, row, begin, end = blocks(part.column(1))
                values = np.zeros((part.num_rows, len(names)))
                for at in range(0, len(row), BLOCKS):
                    some = slice(at, at + BLOCKS)
                    found = (run_presence(raw, begin[some], end[some]) @ marks.T) @ weights[:-1] + weights[-1]
                    np.add.at(values, row[some], found)
                values /= np.bincount(row)[:, None]
                best, points = values.argmax(axis=1), ((values.max(axis=1) + 1) / 2).clip(0, 1)
            found = [names[k] if ok else UNDETERMINED for k, ok in zip(best, fit_for_use)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(found), pa.array(np.where(fit_for_use, points, 0.0).astype(np.float64))],
                ["doc_id", "lang_pred", "score"],
            )

    scored = rows.mapInArrow(score, schema_with_id(rows, "lang_pred string, score double"))
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score")
