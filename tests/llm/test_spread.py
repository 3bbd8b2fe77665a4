"""Joins with very large keys, and groups of copies held against plain ways."""

import collections
import random

import duckdb
from pyspark.sql import functions as F

from ticksmith.llm import near_dedup
from ticksmith.llm.exact_dedup import EXACT_GROUPS_SQL, exact_groups
from ticksmith.llm.spread import large_keys, spread_join


def test_a_large_key_is_dealt_out(spark):
    many = spark.range(1000).select("id", F.when(F.col("id") < 700, 0).otherwise(F.col("id")).alias("k"))
    counted = many.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("last")).checkpoint()
    large = large_keys(counted, ["k"], "n")
    assert [tuple(r) for r in large.collect()] == [(0, 11)]
    got = spread_join(many, counted.drop("n"), ["k"], large)
    assert got.columns == ["k", "id", "last"]
    assert got.exceptAll(many.join(counted.drop("n"), "k")).count() == 0 and got.count() == 1000
    assert spread_join(many, counted.limit(0), ["k"], large_keys(counted.limit(0), ["k"], "n")).count() == 0


def test_exact_groups_equal_the_sql(spark):
    rng = random.Random(4)
    texts = [rng.choice([None, "", "a"]) if rng.random() < 0.3 else "".join(rng.choice("ab \t\n ") for _ in range(rng.randint(0, 7)))
             for _ in range(600)]
    texts += ["one common text"] * 300
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").toPandas()
    with duckdb.connect() as db:
        db.register("documents", documents)
        want = sorted(db.execute(EXACT_GROUPS_SQL).fetchall())
    got = exact_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == want


def _words(rng, n):
    """Invented words."""
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def _drifting(seed, length):
    """Copies of a text in which each has two more words changed than the one
    before, so that only near neighbours are similar."""
    rng = random.Random(seed)
    words, texts = _words(rng, 120), []
    for _ in range(length):
        texts.append(" ".join(words))
        for _ in range(2):
            words[rng.randrange(120)] = _words(rng, 1)[0]
    return texts


def _groups(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(docs).collect()}


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(8)
    texts = [t for seed in range(6) for t in _drifting(seed, 12)]
    for _ in range(15):
        words = _words(rng, 90)
        texts.append(" ".join(words))
        for _ in range(4):
            changed = list(words)
            for k in rng.sample(range(90), rng.randint(1, 6)):
                changed[k] = _words(rng, 1)[0]
            texts.append(" ".join(changed))
    sets = [collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    found_in = collections.Counter(s for own in sets for s in own)
    weight = {s: max(near_dedup.np.log((len(texts) + 1) / (n + 0.5)), 0.1) for s, n in found_in.items()}

    def similarity(a, b):
        common = sum(weight[s] * min(n, b[s]) for s, n in a.items() if s in b)
        return common / (sum(weight[s] * n for s, n in a.items()) + sum(weight[s] * n for s, n in b.items()) - common)

    scores = {(a, b): similarity(sets[a], sets[b]) for b in range(len(texts)) for a in range(b)}
    close = [pair for pair, score in scores.items() if score >= 0.8]
    groups = _groups(spark, texts)
    assert len(close) > 60
    assert sum(groups[a] == groups[b] for a, b in close) >= 0.98 * len(close)
    # No group is larger than the links allow. Shingles are counted in buckets,
    # which moves a similarity a little.
    root = list(range(len(texts)))
    for _ in texts:
        for (a, b), score in scores.items():
            if score >= 0.78:
                root[a] = root[b] = min(root[a], root[b])
    assert all(root[a] == root[g] for a, g in groups.items())

