"""Completeness of the feed, on a few made-up records."""

from ticksmith.operators.delivery import delivery_audit, missing_offsets

RECORDS = [
    (0, 10, b"A", b"x"), (0, 10, b"A", b"x"), (0, 11, b"A", b"x"), (0, 14, None, b"x"), (0, 15, None, b"x"),
    (0, 29, b"A", b""), (0, 30, b"A", b""), (0, 31, b"A", None), (0, 32, b"A", None), (1, 7, b"A", b"x"),
]


def test_audit_and_gaps_across_blocks(spark):
    records = spark.createDataFrame(RECORDS, "partition int, offset long, key binary, value binary")
    assert sorted(map(tuple, delivery_audit(records).collect())) == [(0, 10, 32, 8, 1, 15, 2), (1, 7, 7, 1, 0, 0, 0)]
    for block in (1, 4, 1000):
        assert sorted(map(tuple, missing_offsets(records, block).collect())) == [(0, 12, 13), (0, 16, 28)]
    assert delivery_audit(records.limit(0)).count() == missing_offsets(records.limit(0)).count() == 0
