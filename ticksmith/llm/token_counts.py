"""Token counts of whole documents.

A huge document is encoded in overlapping chunks. Two neighbouring chunks are
joined at a place inside their overlap where both end a token and where the
split pattern always starts a new piece: between a visible character and
white space. Tokens never span such a place, so the joined ids equal those of
the whole text. Where the overlap has no such place, it is widened.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticksmith.llm.columns import id_and_text, schema_with_id, slices
from ticksmith.llm.encoders import RankEncoder, load_encoder

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256

_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STABLE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def _tokens_before(encoder: RankEncoder, ids: np.ndarray, text: str) -> int | None:
    """How many of ``ids`` make up ``text``, if a token ends where it ends."""
    ends, size = encoder.ends(ids), len(text.encode("utf-8", "surrogatepass"))
    k = int(np.searchsorted(ends, size))
    return k + 1 if k < len(ends) and ends[k] == size else None


def _splice(encoder: RankEncoder, text: str, start: int, cut: int, end: int, ids: np.ndarray) -> tuple[int, int] | None:
    """Where the chunk ``start:end`` (with ``ids``) and the one from ``cut``
    on can be joined, as the tokens of each before that place."""
    following = encoder.encode(text[cut:end])
    for place in _STABLE.finditer(text, cut + 1, end):
        left = _tokens_before(encoder, ids, text[start : place.start()])
        right = _tokens_before(encoder, following, text[cut : place.start()])
        if left is not None and right is not None:
            return left, right
    return None


def encode_long(encoder: RankEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The token ids of ``text``, equal to those of encoding it at once."""
    done, start, skip = [], 0, 0
    while True:
        cut, wide, common = start + chunk, overlap, None
        while common is None:
            end = min(cut + wide, len(text))
            ids = encoder.encode(text[start:end])
            if end == len(text):
                return np.concatenate([*done, ids[skip:]])
            common = _splice(encoder, text, start, cut, end, ids)
            wide *= 2
        done.append(ids[skip : common[0]])
        start, skip = cut, common[1]


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    Special strings inside a text count as one token, as the tokenizer's
    default has it; nothing is added, cut or padded. A null or empty text has
    0 bytes and 0 tokens. Repeated rows each give a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            tokens = [len(encode_long(encoder, t)) for t in texts]
            size = [len(t.encode("utf-8", "surrogatepass")) for t in texts]
            over = [n > limit for n in tokens]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size, pa.int64()), pa.array(tokens, pa.int64()), pa.array(over)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(count, schema_with_id(rows, "n_bytes long, n_tokens long, over_limit boolean"))
