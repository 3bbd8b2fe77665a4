"""Toxicity: terms of a learned lexicon, also misspelled, in their context.

The lexicon is a trie. Its intersection with the Levenshtein automata of all
terms is compiled into one table of transitions, which every word of a slice of
documents walks at the same time, one character a step. Each hit is weighed by
how toxic documents with it are, and counted as quoted when quotation marks or
a reporting word stand around it, or as aimed when a second-person word does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.labelled import bounded_sample, fold, sigmoid
from ticksmith.llm.words import Words

#: Labelled documents that the lexicon and the weights are learned from.
SAMPLE = 20_000

#: A term must be this much more likely in toxic documents than by chance
#: (log-likelihood ratio).
MIN_EVIDENCE = 20.0

#: Terms of fewer letters must be spelled exactly.
MIN_FUZZY_LETTERS = 5
WINDOW_BYTES = 60

# Words that report what somebody else said, and words that address a reader,
# in English, German, French and Spanish.
REPORTING = ("said", "says", "called", "wrote", "quote", "quoted", "sagte", "nannte", "schrieb", "dit", "écrit", "dijo", "llamó")
ADDRESSING = ("you", "your", "du", "dich", "dein", "tu", "toi", "vous", "tú", "usted", "eres")
_QUOTED = re.compile("[\"“”„«»]|\\b(" + "|".join(REPORTING) + ")\\b")
_MARKS = re.compile("[\"“”„«»]")
_AIMED = re.compile("\\b(" + "|".join(ADDRESSING) + ")\\b")


class TermAutomaton:
    """Finds words within one edit (a letter added, left out or replaced) of a
    term. ``found`` has, per state, twice the term's number for the exact
    spelling, one more for a misspelling, and -1 elsewhere."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends[node] = number
        letters = sorted({c for term in terms for c in term})
        self.kinds = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.int32)
        for k, letter in enumerate(letters):
            self.kinds[ord(letter)] = k + 1

        def step(state: frozenset, letter: str | None) -> frozenset:
            after = set()
            for node, edits in state:
                below = children[node]
                if letter in below:
                    after.add((below[letter], edits))
                if not edits:
                    after.add((node, 1))
                    for child in below.values():
                        after.add((child, 1))
                        if letter in children[child]:
                            after.add((children[child][letter], 1))
            return frozenset((n, e) for n, e in after if not (e and (n, 0) in after))

        start = frozenset([(0, 0)])
        numbers, queue, table = {frozenset(): 0, start: 1}, [start], [np.zeros(len(letters) + 1, np.int32)]
        found = [-1]
        for state in queue:
            hits = []
            for node, edits in state:
                near = [(node, edits)] + ([(c, 1) for c in children[node].values()] if not edits else [])
                hits += [2 * ends[n] + e for n, e in near
                         if n in ends and (not e or len(terms[ends[n]]) >= MIN_FUZZY_LETTERS)]
            found.append(min(hits, key=lambda h: (h & 1, h), default=-1))
            useful = {c for node, edits in state for c in children[node]}
            useful |= {c for node, edits in state if not edits for child in children[node].values() for c in children[child]}
            line = None
            for letter in [None, *sorted(useful)]:
                after = step(state, letter)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                if line is None:
                    line = np.full(len(letters) + 1, numbers[after], np.int32)
                else:
                    line[letters.index(letter) + 1] = numbers[after]
            table.append(line)
        self.table, self.found = np.array(table), np.array(found)

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words that match, and what ``found`` has for them."""
        leads = (words.raw & 0xC0) != 0x80
        text = words.raw.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass")
        kinds = self.kinds[np.frombuffer(text, np.uint32)]
        place = np.concatenate([[0], np.cumsum(leads)])
        begin, end = place[words.begin], place[words.end]
        state = np.ones(len(begin), np.int32)
        active, at = np.arange(len(begin)), 0
        while len(active):
            active = active[begin[active] + at < end[active]]
            state[active] = self.table[state[active], kinds[begin[active] + at]]
            active = active[state[active] > 0]
            at += 1
        found = self.found[state]
        which = np.flatnonzero(found >= 0)
        return which, found[which]


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def learn_terms(taught: DataFrame) -> list[str]:
    """The words that toxic documents (``label`` 1) hold far more often than
    others do, from rows of ``text`` and ``label``."""
    both = taught.groupBy("label").count().collect()
    toxic, clean = (next((r["count"] for r in both if r.label == k), 0) for k in (1, 0))
    if not toxic or not clean:
        return []
    found = taught.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), "[^\\p{L}\\p{N}]+"))).alias("word"))
    counts = found.where(F.length("word") > 2).groupBy("word").agg(
        F.sum("label").cast("double").alias("t"), F.sum(1 - F.col("label")).cast("double").alias("c")
    )
    n, share = F.col("t") + F.col("c"), toxic / (toxic + clean)
    evidence = 2 * (_surprise(F.col("t"), n * share) + _surprise(F.col("c"), n * (1 - share)))
    strong = counts.where((evidence >= MIN_EVIDENCE) & (F.col("t") / toxic > 10 * F.col("c") / clean))
    return sorted(r.word for r in strong.collect())


def _context(words: Words, word: int, row: int) -> int:
    """0 for a plain hit, 1 for a quoted one, 2 for one aimed at somebody."""
    begin, end = int(words.begin[word]), int(words.end[word])
    before = words.raw[max(begin - WINDOW_BYTES, int(words.offsets[row])) : begin].tobytes().decode("utf-8", "ignore")
    after = words.raw[end : min(end + WINDOW_BYTES, int(words.offsets[row + 1]))].tobytes().decode("utf-8", "ignore")
    if _QUOTED.search(before) and _MARKS.search(after):
        return 1
    return 2 if _AIMED.search(before) or _AIMED.search(after) else 0


def _features(column: pa.Array, automaton: TermAutomaton, weights: np.ndarray) -> np.ndarray:
    """Per text and context (plain, quoted, aimed): the largest weight of a
    hit, and the logarithm of the summed weights."""
    words = Words(column)
    which, found = automaton.hits(words)
    keep = weights[found] > 0
    which, found = which[keep], found[keep]
    rows = np.searchsorted(words.first, which, "right") - 1
    most, total = np.zeros((len(column), 3)), np.zeros((len(column), 3))
    for word, row, weight in zip(which.tolist(), rows.tolist(), weights[found].tolist()):
        kind = _context(words, word, row)
        most[row, kind] = max(most[row, kind], weight)
        total[row, kind] += weight
    return np.hstack([most, np.log1p(total)])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the last one for the constant.
    A hit never speaks against toxicity: inputs that would are left out."""
    x, used = np.hstack([x, np.ones((len(x), 1))]), np.ones(x.shape[1] + 1, bool)
    ridge = np.append(np.full(x.shape[1] - 1, 0.1), 1e-3)
    while True:
        a, r, w = x[:, used], ridge[used], np.zeros(int(used.sum()))

        def loss(w: np.ndarray) -> float:
            z = a @ w
            return float((np.logaddexp(0, z) - y * z).sum() + 0.5 * (r * w * w).sum())

        for _ in range(100):
            p = sigmoid(a @ w)
            move = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(r), a.T @ (p - y) + r * w)
            length = 1.0
            while length > 1e-6 and loss(w - length * move) > loss(w):
                length /= 2
            w = w - length * move
            if np.abs(length * move).max() < 1e-6:
                break
        against = np.flatnonzero(used)[:-1][w[:-1] < 0]
        if not len(against):
            full = np.zeros(x.shape[1])
            full[used] = w
            return full
        used[against] = False


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", folds: int = 5, held_out: int = 0, threshold: float = 0.5,
                    sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the probability of label 1. Terms and weights come from about
    ``sample`` labelled documents outside the held-out fold. Null texts count
    as empty and are scored like texts without a hit. Without labels of both
    kinds all scores are 0. Repeated rows each give a row.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    chosen = bounded_sample(known.where(fold("_id", folds) != held_out), "_id", sample).dropDuplicates(["_id"])
    # The sample is bounded, so its ids are sent to every task.
    taught = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label").checkpoint()
    terms = learn_terms(taught)
    if not terms:
        return rows.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"),
                           F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    automaton = spark.sparkContext.broadcast(TermAutomaton(terms))

    def spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column(0))
            which, found = automaton.value.hits(words)
            label = part.column(1).to_numpy()
            row = np.searchsorted(words.first, which, "right") - 1
            pairs = np.unique(np.stack([row, found], axis=1), axis=0).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(label[pairs[:, 0]])], ["spelling", "label"])

    seen = taught.mapInArrow(spellings, "spelling long, label int").groupBy("spelling", "label").count().collect()
    both = {r.label: r["count"] for r in taught.groupBy("label").count().collect()}
    held = np.zeros((2 * len(terms), 2))
    for r in seen:
        held[r.spelling, r.label] = r["count"]
    # Log-odds of a toxic document given the spelling, above the base rate;
    # spellings that clean documents hold as well get no weight.
    # A misspelling can also be a word of its own that few documents hold.
    doubt = np.where(np.arange(len(held)) % 2, 3.0, 0.5)
    odds = np.log((held[:, 1] + 0.5) / both[1]) - np.log((held[:, 0] + doubt) / both[0])
    # A misspelling that no taught document holds counts half of its term.
    unseen = held.sum(axis=1) == 0
    odds[unseen] = 0.5 * odds[np.flatnonzero(unseen) & ~1]
    weights = spark.sparkContext.broadcast(np.where(odds > 2, odds, 0.0))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [r.tobytes() for r in _features(part.column(0), automaton.value, weights.value)]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(found, pa.binary())], ["label", "found"])

    examples = taught.mapInArrow(describe, "label int, found binary").collect()
    inputs = np.frombuffer(b"".join(r.found for r in examples)).reshape(len(examples), -1)
    model = _logistic(inputs, np.array([r.label for r in examples], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = sigmoid(_features(part.column(1), automaton.value, weights.value) @ model[:-1] + model[-1])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["doc_id", "score"])

    return rows.mapInArrow(score, schema_with_id(rows, "score double")).select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
