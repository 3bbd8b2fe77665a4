"""Words and word shingles of a whole slice of documents at once.

A word is a run of ASCII letters and digits and of non-ASCII characters, in
lower case. Words are handled as 64-bit hashes computed with numpy over the
bytes of the slice, so no Python object is made per word. The hashes are the
same in every process.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticksmith.llm.columns import text_buffers

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: The kind of each byte: 0 separates words, others make words of one kind.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)]).astype(np.int8)
WORD_AND_MARK_BYTES = np.array([2 if 32 < b < 127 and not chr(b).isalnum() else k for b, k in enumerate(WORD_BYTES)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, b))]) for b in (_BASE, _BASE_INVERSE))


class Words:
    """The words of a text column: ``hashes``, their byte range ``begin`` and
    ``end`` in the lowered column, and ``first``, the index of each row's first
    word (with the total at the end)."""

    def __init__(self, column: pa.Array, lower: bool = True, kinds: np.ndarray = WORD_BYTES):
        raw, offsets = text_buffers(pc.utf8_lower(column) if lower else column)
        self.raw, self.offsets = raw, offsets
        kind = kinds[raw]
        goes_on = np.zeros(len(raw) + 1, bool)
        goes_on[1:-1] = kind[1:] == kind[:-1]
        goes_on[offsets] = False
        self.begin = np.flatnonzero((kind > 0) & ~goes_on[:-1])
        self.end = np.flatnonzero((kind > 0) & ~goes_on[1:]) + 1
        self.first = np.searchsorted(self.begin, offsets)
        size = 1 << max(20, int(len(raw)).bit_length())
        powers, inverse = _powers(size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * powers[: len(raw)])])
        self.hashes = mix((sums[self.end] - sums[self.begin]) * inverse[self.begin])

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, first word, hash)`` of every run of ``size`` words. A row
        with fewer words has one shingle of all its words."""
        n, rows = len(self.hashes), self.rows()
        counts = np.diff(self.first)
        total = np.zeros(n, np.uint64)
        reach = np.minimum(self.first[1:][rows] - np.arange(n), size) if n else np.zeros(0, np.int64)
        for k in range(size):
            there = np.flatnonzero(reach > k)
            total[there] += mix(self.hashes[there + k] + np.uint64(k + 1))
        whole = (reach == size) | ((counts[rows] < size) & (self.first[rows] == np.arange(n)))
        at = np.flatnonzero(whole)
        return rows[at], at, mix(total[at])
