"""Passages that documents share, also with small changes.

Every document gives seeds: the runs of words with the smallest hash in any
eight neighbouring ones, so that two documents with a common stretch of twelve
words share a seed of five. A seed links a document to the first document that
holds it (and that one to the last), never all holders to each other. The seeds
of one passage can have different first holders, none of which has the whole
passage. Seeds with other holders near by are therefore joined to pairs, and a
pair links documents in the same way. Few documents hold both seeds of a pair
unless they hold what lies between.

The texts of two linked documents are then compared: runs that they have in
common are chained in order with a cost for gaps, and the stretches between the
links of a chain are aligned word by word. A passage is reported once, however
many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.words import SHINGLE_WORDS, Words, mix

MIN_WORDS, MIN_IDENTITY = 50, 0.8
WINDOW = 8

#: What a word of a gap, on either side, takes from the score of a chain; a
#: link adds its five words.
GAP_COST = 1 / 12

#: Seeds further apart than this are not taken for parts of one passage.
NEAR_WORDS = 50

#: How many words lie between the beginnings of two paired seeds, and the seeds
#: that can lie between them.
PAIR_WORDS, PAIR_SEEDS = (10, 40), 24

#: Words of the runs that a text is covered with where no passage is the same in
#: both, longest first.
SHORT_RUNS = (10, SHINGLE_WORDS)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on."""
    if len(hashes) < size:
        return hashes[:0]
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix(hashes[:-step] + mix(hashes[step:] + np.uint64(step)))
        span += step
    return hashes


def seeds(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(row, hash, first place, last place)`` of the seeds of each text.
    Texts of fewer than ``size`` words have none."""
    hashes = run_hashes(words.hashes, size)
    row = words.rows()[: len(hashes)]
    at = np.flatnonzero(words.first[row + 1] - np.arange(len(hashes)) >= size)
    row, hashes = row[at], hashes[at]
    # Padding between texts keeps windows from reaching over their ends.
    place = np.arange(len(row)) + WINDOW * (row + 1)
    padded = np.full(len(row) + WINDOW * (len(words.first) + 1), np.iinfo(np.uint64).max)
    padded[place] = hashes
    least = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).min(axis=1)
    best = np.lib.stride_tricks.sliding_window_view(least, WINDOW).max(axis=1)
    chosen = np.flatnonzero(best[place - WINDOW + 1] == hashes)
    chosen = chosen[np.lexsort((hashes[chosen], row[chosen]))]
    row, hashes, at = row[chosen], hashes[chosen], at[chosen] - words.first[row[chosen]]
    new = np.ones(len(row) + 1, bool)
    new[1:-1] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return row[first], hashes[first], at[first], at[last]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _run_values(text: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """For each size, a number for the run of so many words from each word on.
    Sizes rise from five; five words of a byte each are their own number."""
    span, values, found = SHINGLE_WORDS, np.zeros(0, np.uint64), []
    if len(text) >= span:
        padded = np.concatenate([text, np.zeros(3, np.uint8)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, 8)
        values = np.ascontiguousarray(windows).view(np.uint64).reshape(-1) & np.uint64((1 << 40) - 1)
    for size in sizes:
        while span < size:
            step = min(span, size - span)
            values, span = _joined(values[:-step], values[step:]), span + step
        found.append(values)
    return found


def common_runs(a: bytes, b: bytes, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(word in a, word in b, words)`` of runs that two texts, given as one
    byte per word, have in common.

    Every run of ``min_words`` words of ``a`` that ``b`` holds lies in one of
    them, however often its parts occur. Other words are covered by runs of ten
    words where there are any, and then of five.
    """
    here, there = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    sizes = sorted({max(min_words, SHINGLE_WORDS), *(n for n in SHORT_RUNS if n < min_words)})
    covered, runs = np.zeros(len(a), bool), []
    for size, mine, other in reversed(list(zip(sizes, _run_values(here, sizes), _run_values(there, sizes)))):
        if not len(mine) or not len(other):
            continue
        open_words = np.flatnonzero(~covered[: len(mine)])
        values, first = np.unique(other, return_index=True)
        k = np.minimum(np.searchsorted(values, mine[open_words]), len(values) - 1)
        same = values[k] == mine[open_words]
        done = 0
        for p, q in zip(open_words[same].tolist(), first[k[same]].tolist()):
            if p < done:
                continue
            length = min(len(a) - p, len(b) - q)
            differs = here[p : p + length] != there[q : q + length]
            length = int(differs.argmax()) if differs.any() else length
            if length >= size:
                runs.append((p, q, length))
                covered[p : p + length - SHINGLE_WORDS + 1] = True
                done = p + length - size + 1
    return runs


class _PrefixMaximum:
    """A Fenwick tree: the largest ``(value, item)`` among positions up to a
    given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self.best):
            if entry > self.best[position]:
                self.best[position] = entry
            position += position & -position

    def upto(self, position: int) -> tuple[float, int]:
        found = (-1e300, -1)
        while position > 0:
            if self.best[position][1] >= 0:
                found = max(found, self.best[position])
            position -= position & -position
        return found


def chains(weights: dict[tuple[int, int], int]) -> list[list[tuple[int, int]]]:
    """Chains of ``(word here, word there)`` that go forward in both texts,
    given the words that each anchor stands for.

    An anchor joins the chain that gives it the best score, unless it does
    better alone. Every anchor is in one chain: where chains part, the better
    one keeps the common start.
    """
    anchors = sorted(weights)
    order = {b: i for i, b in enumerate(sorted({b for _, b in anchors}))}
    tree, score, previous, waiting = _PrefixMaximum(len(order)), [], [], []
    for i, (a, b) in enumerate(anchors):
        # Anchors at the same word here cannot follow each other.
        while waiting and anchors[waiting[0]][0] < a:
            k = waiting.pop(0)
            tree.put(order[anchors[k][1]], (score[k] + GAP_COST * sum(anchors[k]), k))
        value, before = tree.upto(order[b])
        gain = value - GAP_COST * (a + b)
        score.append(weights[anchors[i]] + max(gain, 0.0))
        previous.append(before if gain > 0 else -1)
        waiting.append(i)
    result, used = [], [False] * len(anchors)
    for i in sorted(range(len(anchors)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(anchors[i])
            i = previous[i]
        if chain:
            result.append(chain[::-1])
    return result


def common_words(a: bytes, b: bytes) -> int:
    """The length of the longest common subsequence, with one bit per word of
    ``a`` that turns to 0 where the length grows."""
    if a == b:
        return len(a)
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    line = full
    for y in b:
        met = line & places.get(y, 0)
        line = (line + met | line - met) & full
    return len(a) - line.bit_count()


def _reach(a: bytes, b: bytes) -> tuple[int, int]:
    """How far two texts go on alike from their starts, over single changed
    words, and how many words are equal there."""
    best, score, equal, kept = 0, 0, 0, 0
    for n, (x, y) in enumerate(zip(a, b), 1):
        score += 1 if x == y else -3
        equal += x == y
        if score > 0 and x == y:
            best, kept = n, equal
            score = min(score, 6)
        elif score < -3:
            break
    return best, kept


def _identity(block: list[int]) -> float:
    begin, end, start, stop, equal = block
    return equal / max(end - begin, stop - start, 1)


def align(a: bytes, b: bytes, chain: list[tuple[int, int]], min_words: int = MIN_WORDS,
          min_identity: float = MIN_IDENTITY) -> list[tuple[int, int, int, int, float]]:
    """``(start, end)`` in both texts and the share of equal words of every
    passage along a chain. Texts are given as one byte per word.

    The chain is cut wherever the texts between two links differ. Parts that
    are too short alone are joined again as long as the whole is alike enough.
    """
    p, r = chain[0]
    back, equal = _reach(a[:p][::-1], b[:r][::-1])
    blocks, between = [[p - back, p, r - back, r, equal]], []
    for (p, r), (q, s) in zip(chain, chain[1:]):
        here, there = a[p:q], b[r:s]
        same = common_words(here, there)
        if same < min_identity * max(len(here), len(there)):
            on, more = _reach(here, there)
            back, most = _reach(here[on:][::-1], there[on:][::-1])
            blocks[-1] = [blocks[-1][0], p + on, blocks[-1][2], r + on, blocks[-1][4] + more]
            between.append(max(same - more - most, 0))
            blocks.append([q - back, q, s - back, s, most])
        else:
            blocks[-1] = [blocks[-1][0], q, blocks[-1][2], s, blocks[-1][4] + same]
    (q, s), last = chain[-1], blocks[-1]
    on, more = _reach(a[q:], b[s:])
    blocks[-1] = [last[0], q + on, last[2], s + on, last[4] + more]

    def words(block: list[int]) -> int:
        return min(block[1] - block[0], block[3] - block[2])

    while len(blocks) > 1:
        joined = [[x[0], y[1], x[2], y[3], x[4] + same + y[4]] for x, y, same in zip(blocks, blocks[1:], between)]
        short = [k for k in range(len(joined)) if min(words(blocks[k]), words(blocks[k + 1])) < min_words]
        k = max(short, key=lambda k: _identity(joined[k]), default=None)
        if k is None or _identity(joined[k]) < min_identity:
            break
        blocks[k : k + 2] = [joined[k]]
        del between[k]
    return [(*x[:4], _identity(x)) for x in blocks if words(x) >= min_words and _identity(x) >= min_identity]


def passages_of(a: bytes, b: bytes, min_words: int = MIN_WORDS,
                min_identity: float = MIN_IDENTITY) -> list[tuple[int, int, int, int, float]]:
    """The passages of ``a`` that ``b`` holds as well, as in ``align``, none
    within another."""
    if a == b:
        return [(0, len(a), 0, len(b), 1.0)] if len(a) >= min_words else []
    runs, links, found = common_runs(a, b, min_words), {}, []
    # A run is linked at its beginning and, for its other words, at its end.
    for p, q, n in runs:
        links[p, q] = max(links.get((p, q), 0), min(n, SHINGLE_WORDS))
        end = p + n - SHINGLE_WORDS, q + n - SHINGLE_WORDS
        links[end] = max(links.get(end, 0), n - SHINGLE_WORDS)
    for chain in chains(links):
        # Changed words may keep a chain from the ends of its passage.
        if chain[-1][0] - chain[0][0] + SHINGLE_WORDS >= min_words - 2 * (WINDOW + SHINGLE_WORDS):
            found += align(a, b, chain, min_words, min_identity)
    # A chain may have left a long run for another one half way.
    for p, q, n in runs:
        if n >= min_words and not any(x[0] <= p and p + n <= x[1] for x in found):
            found += align(a, b, [(p, q), (p + n, q + n)], min_words, min_identity)
    kept, end = [], -1
    for x in sorted(found, key=lambda x: (x[0], -x[1])):
        if x[1] > end:
            kept.append(x)
            end = x[1]
    return kept


def _prints(rows: DataFrame) -> DataFrame:
    """Every text as one byte per word."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column(1))
            marks = (words.hashes & np.uint64(255)).astype(np.uint8).tobytes()
            found = [marks[i:j] for i, j in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["doc_id", "marks"])

    return rows.mapInArrow(prints, schema_with_id(rows, "marks binary"))


def _linked(held: DataFrame, key: str) -> DataFrame:
    """``held`` with the first other document (``other``) that has the same key,
    or for that document the last. ``ends`` is equal for keys with the same
    first and last documents."""
    spread = held.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return held.join(spread, key).select(*held.columns, other.alias("other"), F.xxhash64("low", "high").alias("ends"))


def _stretches(row: np.ndarray, group: np.ndarray, first: np.ndarray, last: np.ndarray,
               gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(one of its places, begin, end)`` of every stretch in which places of
    one row and group are at most ``gap`` words apart. A seed that occurs again
    may do so anywhere between its first and last place."""
    order = np.lexsort((first, group, row))
    row, group, first, last = row[order], group[order], first[order], last[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (group[1:] != group[:-1])
    shift = np.cumsum(new) << 32
    reach = np.maximum.accumulate(last + shift)
    new[1:] |= (first + shift)[1:] - reach[:-1] > gap
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(row))[: len(begin)] - 1
    return order[begin], first[begin], (reach - shift)[end]


def _seed_pairs(row: np.ndarray, first: np.ndarray, seed: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(a place of the row, pair)`` of every seed with one that follows it and
    that other documents hold. Of the seeds that lie at the right distance the
    one is taken that gives the smallest hash, so that copies of a text, also
    with changed words, mostly make the same pairs."""
    order = np.lexsort((first, row))
    row, first, seed, ends = row[order], first[order], seed[order].view(np.uint64), ends[order]
    best = np.full(len(row), np.iinfo(np.uint64).max)
    for k in range(1, min(PAIR_SEEDS, len(row) - 1) + 1):
        apart = first[k:] - first[:-k]
        fits = (row[k:] == row[:-k]) & (apart >= PAIR_WORDS[0]) & (apart <= PAIR_WORDS[1]) & (ends[k:] != ends[:-k])
        at = np.flatnonzero(fits)
        best[at] = np.minimum(best[at], mix(mix(seed[at]) + seed[at + k]))
    found = np.flatnonzero(best < np.iinfo(np.uint64).max)
    return order[found], best[found].view(np.int64)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                    min_identity: float = MIN_IDENTITY) -> DataFrame:
    """``doc_id, start_word, words, other_id, other_start_word, identity``:
    the passages of each document that another one holds as well.

    A passage has at least ``min_words`` words, of which at least the share
    ``min_identity`` are equal in order. The other document is the first that
    holds a seed or a pair of seeds of the passage, or for that one the last.
    Passages of a document do not lie within each other. Words are counted as
    in ``Words``. Null texts count as empty, and texts without a long enough
    passage have no row. Repeated rows count once.
    """
    rows = id_and_text(docs, id_col, text_col)

    def seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, hashes, first, last = seeds(Words(part.column(1)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(hashes.view(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["doc_id", "seed", "word", "last"],
            )

    seeded = rows.mapInArrow(seed_rows, schema_with_id(rows, "seed long, word int, last int"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    places = F.collect_list(F.struct("other", "word", "last", "ends", "seed")).alias("places")
    held = _linked(seeded, "seed").groupBy("doc_id").agg(places)
    least = min_words - 2 * (WINDOW + SHINGLE_WORDS)

    def near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents whose seeds lie close enough together for a passage,
        and the pairs of seeds with other holders."""
        for batch in batches:
            places = batch.column(1)
            row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            other, first, last, ends, seed = (places.flatten().field(k) for k in range(5))
            which = other.dictionary_encode().indices.to_numpy()
            first, last = first.to_numpy().astype(np.int64), last.to_numpy().astype(np.int64)
            at, begin, end = _stretches(row, which, first, last, NEAR_WORDS)
            at = at[end - begin + SHINGLE_WORDS >= least]
            near = at[np.unique(np.stack([row[at], which[at]]), axis=1, return_index=True)[1]]
            at, pair = _seed_pairs(row, first, seed.to_numpy(), ends.to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate([row[near], row[at]]))),
                 pa.concat_arrays([other.take(pa.array(near)), pa.nulls(len(at), other.type)]),
                 pa.concat_arrays([pa.nulls(len(near), pa.int64()), pa.array(pair)])],
                ["doc_id", "other", "pair"],
            )

    near = held.mapInArrow(near_rows, schema_with_id(rows, f"other {id_type}, pair long")).checkpoint()
    paired = _linked(near.where("other IS NULL").select("doc_id", "pair"), "pair")
    linked = near.where("other IS NOT NULL").select("doc_id", "other").union(paired.select("doc_id", "other")).distinct()
    marks = _prints(rows)
    both = linked.join(marks.withColumnRenamed("marks", "marks_here"), "doc_id").join(
        marks.select(F.col("doc_id").alias("other"), F.col("marks").alias("marks_there")), "other"
    )

    def passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, found = [], []
            for i, (a, b) in enumerate(zip(*(batch.column(k).to_pylist() for k in (2, 3)))):
                for begin, end, start, _, identity in passages_of(a, b, min_words, min_identity):
                    which.append(i)
                    found.append((begin, end - begin, start, identity))
            begin, size, start, identity = zip(*found) if found else ((), (), (), ())
            take = pa.array(which, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), pa.array(begin, pa.int32()), pa.array(size, pa.int32()),
                 batch.column(1).take(take), pa.array(start, pa.int32()), pa.array(identity, pa.float64())],
                ["doc_id", "start_word", "words", "other_id", "other_start_word", "identity"],
            )

    columns = f"start_word int, words int, other_id {id_type}, other_start_word int, identity double"
    found = both.select("doc_id", "other", "marks_here", "marks_there").mapInArrow(passage_rows, schema_with_id(rows, columns))
    order = [F.col("start_word"), F.col("words").desc(), F.col("identity").desc(), F.col("other_id"), F.col("other_start_word")]
    before = Window.partitionBy("doc_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start_word") + F.col("words")
    reached = found.withColumn("_reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    return reached.where(end > F.col("_reached")).drop("_reached")
