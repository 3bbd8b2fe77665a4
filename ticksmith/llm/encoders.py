"""Subword tokenizers, loaded from a vocabulary file once per process."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np

#: How byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder`` or, without one, in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class RankEncoder:
    """A byte-level vocabulary as merge ranks (``.tiktoken``). The text of
    the end marker gives its own id, the one after the last rank."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._widths = np.zeros(len(ranks) + 1, np.int64)
        for piece, rank in ranks.items():
            self._widths[rank] = len(piece)
        self._widths[len(ranks)] = len(END_OF_TEXT)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each token ends."""
        return np.cumsum(self._widths[ids])


@functools.lru_cache(maxsize=4)
def load_encoder(path: str) -> RankEncoder:
    return RankEncoder(path)
