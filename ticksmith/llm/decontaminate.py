"""Benchmark leaks: training passages that hold a benchmark item.

The items form a BM25 index: for each word, the items that hold it and its
share of the item's full score. Items are kept in blocks with the largest
share of each word per block. Every passage of every document is a query. A
block is opened only when the words of the passage could lift an item in it to
the threshold, as in block-max WAND; all items that reach it are retrieved.
A retrieved item counts as leaked when the passage repeats the words of its
question and then of its answer in order, but for a few changed ones. A short
answer has to follow the question word for word, since its words may occur
anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.words import Words

MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
#: Parts of an item with so many words or fewer have to be repeated whole.
SHORT_WORDS = 3

K1, B = 1.2, 0.75
BLOCKS = 64

#: Bytes of item text that one index holds. A larger set of items is searched
#: in several passes, so that what is sent to the tasks stays bounded.
INDEX_BYTES = 16 << 20


def matched_words(words: list[int], text: list[int]) -> list[int]:
    """How many of ``words`` occur in order in each beginning of ``text``, from
    the empty one on."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(words)) - 1
    line, found = full, [0]
    for word in text:
        met = line & places.get(word, 0)
        line = (line + met | line - met) & full
        found.append(len(words) - line.bit_count())
    return found


def repeats(share: float, words: int, min_overlap: float) -> bool:
    """Whether enough of a part's words are found. One changed word is always
    allowed, but not in a short part."""
    return share == 1 or (words > SHORT_WORDS and (share >= min_overlap or round((1 - share) * words) <= 1))


def follows(question: list[int], answer: list[int], text: list[int], at: int) -> bool:
    """Whether the answer stands at ``at``, right after the last word of the
    question, or after a changed one."""
    if text[at : at + len(answer)] != answer:
        return False
    last = at > 0 and text[at - 1] == question[-1] if question else True
    return last or (len(question) > 1 and at > 1 and text[at - 2] == question[-2])


class ItemIndex:
    """Items as inverted lists with block maxima. ``counts`` gives the number
    of items with each word and ``average`` the words of an item, both over
    all items."""

    def __init__(self, texts: list[str], answer_from: list[int], counts: dict[int, int], items: int, average: float):
        words = Words(pa.array(texts, pa.string()))
        row, hashes = words.rows(), words.hashes
        lengths = np.diff(words.first)
        pair, tf = np.unique(np.rec.fromarrays([hashes, row]), return_counts=True)
        self.words, term = np.unique(pair.f0, return_inverse=True)
        found = np.array([counts[int(w)] for w in self.words.view(np.int64)], np.float64)
        idf = np.log1p((items - found + 0.5) / (found + 0.5))
        score = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[pair.f1] / average))
        full = np.bincount(pair.f1, score, len(texts))
        self.item, self.share = pair.f1.astype(np.int64), (score / full[pair.f1]).astype(np.float32)
        self.lists = np.searchsorted(term, np.arange(len(self.words) + 1))
        self.per_block = -(-len(texts) // BLOCKS)
        self.block_max = np.zeros((len(self.words) + 1, BLOCKS), np.float32)
        np.maximum.at(self.block_max, (term, self.item // self.per_block), self.share)
        # A passage is twice as long as the longest item and moves by half its
        # length, so that every occurrence lies within one passage.
        self.stride = max(int(lengths.max(initial=1)), 32)
        raw_at = words.begin - words.offsets[:-1][row]
        self.question, self.answer = [], []
        for i in range(len(texts)):
            own = slice(words.first[i], words.first[i + 1])
            asked = int((raw_at[own] < answer_from[i]).sum())
            self.question.append(hashes[own][:asked].tolist())
            self.answer.append(hashes[own][asked:].tolist())

    def candidates(self, words: Words, min_score: float) -> Iterator[tuple[int, int, int, float]]:
        """``(row, first word of the passage, item, score)`` of every passage
        and item that reaches the score."""
        term = np.searchsorted(self.words, words.hashes)
        known = np.flatnonzero(self.words[np.minimum(term, len(self.words) - 1)] == words.hashes)
        row = words.rows()[known]
        halves = np.concatenate([[0], np.cumsum(-(-np.diff(words.first) // self.stride))])
        half = halves[row] + (known - words.first[row]) // self.stride
        # A word lies in the passage that starts with its half and in the one before.
        before = half > halves[row]
        passage = np.concatenate([half, half[before] - 1])
        width = len(self.words) + 1
        pairs = np.unique(passage * width + np.concatenate([term[known], term[known][before]]))
        passage, term = pairs // width, pairs % width
        begin = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]])) if len(pairs) else []
        ends = np.append(begin, len(pairs)).astype(np.int64)
        for at in range(0, len(begin), 4096):
            some = ends[at : at + 4097]
            bound = np.add.reduceat(self.block_max[term[some[0] : some[-1]]], some[:-1] - some[0])
            for p, block in zip(*np.nonzero(bound >= min_score)):
                own = term[some[p] : some[p + 1]]
                place = int(passage[some[p]])
                document = int(np.searchsorted(halves, place, "right")) - 1
                start = int(words.first[document]) + (place - int(halves[document])) * self.stride
                for item, score in self._open(own, int(block)):
                    if score >= min_score:
                        yield document, start, item, score

    def _open(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """The score of every item of a block for the given words."""
        first = block * self.per_block
        scores = np.zeros(self.per_block)
        for t in terms[self.block_max[terms, block] > 0]:
            items = self.item[self.lists[t] : self.lists[t + 1]]
            i, j = np.searchsorted(items, (first, first + self.per_block))
            scores[items[i:j] - first] += self.share[self.lists[t] + i : self.lists[t] + j]
        for i in np.flatnonzero(scores):
            yield first + int(i), float(scores[i])

    def overlaps(self, words: Words, document: int, start: int, item: int, min_overlap: float) -> tuple[float, float] | None:
        """The shares of the item's question and answer words that a passage
        repeats in order, or nothing if they are too few."""
        question, answer = self.question[item], self.answer[item]
        text = words.hashes[start : min(start + 2 * self.stride, int(words.first[document + 1]))].tolist()
        if not repeats(matched_words(question, text)[-1] / max(len(question), 1), len(question), min_overlap) and question:
            return None
        size, best = len(question) + len(answer), None
        known = {*question, *answer}
        for at in (k for k, word in enumerate(text) if word in known):
            # Added words make a copy longer than the item.
            part = text[at : at + size + size // 5 + 1]
            asked, answered = matched_words(question, part), matched_words(answer[::-1], part[::-1])[::-1]
            cuts = range(len(part) + 1)
            if 0 < len(answer) <= SHORT_WORDS:
                cuts = [k for k in cuts if follows(question, answer, part, k)]
            cut = max(cuts, key=lambda k: asked[k] + answered[k], default=None)
            if cut is None:
                continue
            shares = tuple(n / len(x) if x else 1.0 for n, x in ((asked[cut], question), (answered[cut], answer)))
            if all(repeats(n, len(x), min_overlap) for n, x in zip(shares, (question, answer))):
                best = max(best or shares, shares, key=sum)
                if sum(best) == 2:
                    break
        return best


def split_answer(text: str) -> int:
    """Where the last sentence of an item starts, in UTF-8 bytes of the
    lower-cased text: the answer of an item that is given as one text."""
    body = text.lower().rstrip()
    cut = max(body.rfind(mark, 0, len(body) - 1) for mark in (". ", "? ", "! ", "\n"))
    return len(body[: cut + 1].encode("utf-8", "surrogatepass")) if cut >= 0 else len(body.encode("utf-8", "surrogatepass"))


def _item_words(items: DataFrame) -> DataFrame:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Words(part.column(1))
            pairs = np.unique(np.rec.fromarrays([found.rows(), found.hashes]))
            size = np.diff(found.first)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(pairs.f0)), pa.array(pairs.f1.view(np.int64)), pa.array(size[pairs.f0])],
                ["doc_id", "word", "size"],
            )

    return items.mapInArrow(words, schema_with_id(items, "word long, size long"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", min_score: float = MIN_SCORE,
                    min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every
    document that repeats a benchmark item.

    ``score`` is the BM25 score of the best passage as a share of the item's
    own. Null or empty documents and items, and items without a word, match
    nothing. Repeated items with one id count as one. Without items or without
    documents there are no rows.
    """
    rows = id_and_text(docs, id_col, text_col)
    known = id_and_text(items, item_id_col, item_text_col).where("text != ''").dropDuplicates(["doc_id"]).checkpoint()
    item_type = known.schema["doc_id"].dataType.simpleString()
    schema = schema_with_id(rows, f"item_id {item_type}, score double, question_overlap double, answer_overlap double")
    words = _item_words(known).checkpoint()
    totals = words.groupBy("doc_id").agg(F.first("size").alias("size")).agg(F.count("*"), F.avg("size")).first()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-int(size) // INDEX_BYTES)
    result = None
    for number in range(passes):
        mine = F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == number
        counts = words.groupBy("word").agg(F.count("*").alias("n")).join(
            words.where(mine).select("word").distinct(), "word").collect()
        chosen = known.where(mine).join(words.select("doc_id").distinct(), "doc_id").orderBy("doc_id").collect()
        if not chosen:
            continue
        texts = [r.text for r in chosen]
        index = ItemIndex(texts, [split_answer(t) for t in texts], {r.word: r.n for r in counts}, totals[0], totals[1])
        ids = pa.array([r.doc_id for r in chosen], to_arrow_type(known.schema["doc_id"].dataType))
        shared = docs.sparkSession.sparkContext.broadcast((index, ids))
        found = rows.mapInArrow(_search(shared, min_score, min_overlap), schema)
        result = found if result is None else result.union(found)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)


def _search(shared, min_score: float, min_overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids = shared.value
        for part in slices(batches):
            words, best = Words(part.column(1)), {}
            for document, start, item, score in index.candidates(words, min_score):
                shares = index.overlaps(words, document, start, item, min_overlap)
                if shares:
                    best[document, item] = max(best.get((document, item), (0.0,)), (score, *shares))
            found = list(best)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array([d for d, _ in found], pa.int64())),
                    ids.take(pa.array([i for _, i in found], pa.int64())),
                    *(pa.array([best[k][n] for k in found], pa.float64()) for n in range(3)),
                ],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return search


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    leaked = benchmark_leaks(docs, items, id_col, text_col).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col(id_col) == F.col("_leaked"), "left_anti")
