"""The dataset manifest against a plain Merkle tree in Python."""

import hashlib

import pytest

from ticksmith.llm.manifest import verify_rows, write_manifest

SCHEMA = "doc_id long, lang string, text string, digest string, place int, `group` string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, columns):
    values = [None if row[c] is None else str(row[c]) for c in columns]
    return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(nodes):
    """The last digest, and the neighbours of each leaf on the way to it."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [slice(i, i + 8) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, of in enumerate(members[run]):
                for i in of:
                    steps[i].append(("".join(nodes[run][:k]), "".join(nodes[run][k + 1 :])))
        nodes, members = [_hash(*nodes[run]) for run in runs], [sum(members[run], []) for run in runs]
    return nodes[0], steps


def _expected(rows, columns):
    groups = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(r["lang"], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([_leaf(r, columns) for r in groups[g]]) for g in names]
    root, upper = _tree([t[0] for t in trees])
    return {
        r["doc_id"]: (_leaf(r, columns), subroot, root, _hash(*[x for s in own + up for x in s]))
        for g, (subroot, steps), up in zip(names, trees, upper) for r, own in zip(groups[g], steps)
    }


def _table(spark, rows):
    return spark.createDataFrame([(i, g, t, "x", 1, "y") for i, g, t in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("groups", [1, 3, 11])
def test_proofs_equal_those_of_a_plain_tree(spark, scratch, groups):
    names = [None, "", "de", "é", *(f"g{k}" for k in range(9))]
    # Ids far apart, negative ones, and one group with a single row.
    rows = [(i * i * 977 - 5000, names[i % groups], None if i % 7 == 0 else f"text {i}") for i in range(150)]
    rows += [(1 << 60, "alone", "x")] if groups > 1 else []
    docs, columns = _table(spark, rows), ("doc_id", "lang", "text")
    write_manifest(docs, f"{scratch}/m", columns, "doc_id", "lang")
    got = verify_rows(docs, f"{scratch}/m", columns, "doc_id", "lang").collect()
    want = _expected([r.asDict() for r in docs.collect()], columns)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want and len(got) == len(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_added_and_unnamed_rows_are_not_verified(spark, scratch):
    rows = [(i, "a", f"text {i}") for i in range(20)]
    columns = ("doc_id", "lang", "text")
    write_manifest(_table(spark, rows), f"{scratch}/m", columns, "doc_id", "lang")
    changed = [*rows[:5], (5, "a", "other"), (6, "b", "text 6"), *rows[7:], rows[7], (99, "a", "new"), (None, "a", "x")]
    got = verify_rows(_table(spark, changed), f"{scratch}/m", columns, "doc_id", "lang").collect()
    assert len(got) == len(changed)
    assert {r.doc_id for r in got if not r.verified} == {5, 6, 99, None}
    five, six = ([r for r in got if r.doc_id == i][0] for i in (5, 6))
    assert five.root and five.folded_root != five.root and six.root is None and six.folded_root is None


def test_rows_that_share_an_id_have_one_leaf(spark, scratch):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "p"), (2, "a", "q"), (None, "a", "z")]
    columns = ("doc_id", "lang", "text")
    write_manifest(_table(spark, rows), f"{scratch}/m", columns, "doc_id", "lang")
    got = verify_rows(_table(spark, rows), f"{scratch}/m", columns, "doc_id", "lang").collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, False), (1, True), (1, True), (2, False), (2, True)]


def test_an_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    write_manifest(none, f"{scratch}/m", ("text",), "doc_id", "lang")
    assert verify_rows(none, f"{scratch}/m", ("text",), "doc_id", "lang").count() == 0
    added = verify_rows(_table(spark, [(1, "a", "x")]), f"{scratch}/m", ("text",), "doc_id", "lang").collect()
    assert [r.verified for r in added] == [False]
