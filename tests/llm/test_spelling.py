"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ticksmith.llm import spelling
from ticksmith.llm.spelling import spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    """All pairs, one by one."""
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    best = {w: min(x, key=lambda x: (-n[x], x)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if n[x] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")


def _texts(seed, words):
    """Invented words of two letters, so that many are one edit apart, with
    very different counts."""
    rng = random.Random(seed)
    known = ["".join(rng.choice("abÀé"[: 2 + seed % 3]) for _ in range(rng.randint(5, 12))) for _ in range(words)]
    return [" ".join([w] * int(5 ** rng.uniform(0, 4))) + rng.choice([".", " 1", "!"]) + w.upper() for w in known]


@pytest.mark.parametrize("seed", range(3))
def test_variants_equal_those_of_all_pairs(spark, seed):
    texts = [*_texts(seed, 250), None, "", "short it is", "x" * 5000 + " "]
    texts += ["y" * 3000 + " " + "y" * 2999 + "z "] * 5
    got = {tuple(r) for r in spelling_variants(_docs(spark, texts)).collect()}
    assert got == _expected(texts) and len(got) > 100


def test_roots_follow_forms_to_the_last(spark):
    texts = [" ".join(["stream" + "abcdef"[:k]] * 6 ** (5 - k)) for k in range(4)]
    got = {r.word: (r.form, r.root) for r in spelling_variants(_docs(spark, [*texts, *texts])).collect()}
    assert got == {"stream": (None, "stream"), "streama": ("stream", "stream"), "streamab": ("streama", "stream"),
                   "streamabc": ("streamab", "stream")}


def test_words_that_mostly_agree_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE_LETTERS", 64)
    monkeypatch.setattr(spelling, "PAIR_LETTERS", 100)
    texts = _texts(1, 150)
    assert {tuple(r) for r in spelling_variants(_docs(spark, texts)).collect()} == _expected(texts)


def test_without_words_there_are_no_rows(spark):
    assert spelling_variants(_docs(spark, [None, "", "a b c"])).count() == 0
    assert spelling_variants(_docs(spark, ["a"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(_docs(spark, ["a"]), ratio=1)
