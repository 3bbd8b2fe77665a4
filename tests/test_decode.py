"""Decoding payloads: each bad field nulls only itself, bad text nulls the row."""

import datetime

from ticksmith.operators.decode import decode_lines, decode_ticks, malformed_records
from ticksmith.operators.encode import encode_ticks

B = 1776218400000  # 2026-04-15 02:00:00 UTC
BASE = '{"symbol":"AAA","price":100.0,"volume":10,"timestamp":1776218400123}'

# Payloads made up for the test; many are deliberately corrupted.
CASES = [
    ('{"symbol":"AAA","price":100.0,"volume":10,"bid":99.0,"ask":101.0,"timestamp":1776218400123}',
     ("AAA", 100.0, 10, B + 123)),
    ('{"symbol":"AAA","price":100,"timestamp":1776218400123}', ("AAA", 100.0, None, B + 123)),
    ('{"symbol":"AAA","price":100.0,"volume":"many","timestamp":1776218400123}', ("AAA", 100.0, None, B + 123)),
    ('{"symbol":"AAA","price":100.0,"volume":3000000000,"timestamp":1776218400123}', ("AAA", 100.0, None, B + 123)),
    ('{"symbol":"AAA","price":"100.5","volume":10,"timestamp":1776218400123}', ("AAA", None, 10, B + 123)),
    ('{"symbol":"AAA","price":100.0,"volume":10}', ("AAA", 100.0, 10, None)),
    ('{"Symbol":"AAA","price":100.0,"volume":10,"timestamp":1776218400123}', (None, 100.0, 10, B + 123)),
    ("not json", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
    ("[]", (None, None, None, None)),
    ('{"symbol":123,"price":"NaN","volume":1.5,"timestamp":2.5}', (None, None, None, None)),
    ('{"symbol":" aaa ","price":1,"volume":-4,"timestamp":-1000}', (" aaa ", 1.0, -4, -1000)),
    ('{"symbol":"AAA","price":1.0,"volume":1,"timestamp":9300000000000000000}', ("AAA", 1.0, 1, None)),
    ('{"symbol":"AAA","price":1.0,"volume":1,"timestamp":9223372036854776}', ("AAA", 1.0, 1, 9223372036854776)),
    ('{"symbol":"AAA","price":49270.0,"volume":4530,"bi', (None, None, None, None)),
    *[(f' \t{BASE}{end}', ("AAA", 100.0, 10, B + 123)) for end in ("\n", "\r", "\t", " ", "\r\n")],
    *[(BASE + end, (None, None, None, None)) for end in
      ("] {}", ",{}] {}", ',{"timestamp":1}] {}', "," + BASE, " {}", "]", "\x0b", "\xa0", "x")],
]


def _records(spark, values):
    return spark.createDataFrame([(None if v is None else v.encode("utf-8"),) for v in values], "value binary")


def test_each_case_gives_one_row_with_only_bad_fields_null(spark):
    got = decode_ticks(_records(spark, [c for c, _ in CASES])).collect()
    assert len(got) == len(CASES)
    for row, (_, want) in zip(got, CASES):
        assert (row.symbol, row.price, row.volume, row.timestamp) == want


def test_event_time_is_millis_after_epoch_and_null_on_overflow(spark):
    late = '{"symbol":"AAA","price":1.0,"volume":1,"timestamp":9223372036854776}'
    rows = decode_ticks(_records(spark, [BASE, late])).collect()
    assert rows[0].event_time == datetime.datetime(2026, 4, 15, 2, 0, 0, 123000)
    assert rows[1].timestamp == 9223372036854776 and rows[1].event_time is None


def test_quotes_are_optional_and_dropping_them_gives_plain_decode(spark):
    recs = _records(spark, [c for c, _ in CASES])
    quoted = decode_ticks(recs, quotes=True)
    assert quoted.columns == ["symbol", "price", "volume", "bid", "ask", "timestamp", "event_time"]
    assert quoted.first().bid == 99.0 and quoted.first().ask == 101.0
    assert quoted.drop("bid", "ask").collect() == decode_ticks(recs).collect()


def test_lines_strip_bom_and_white_space_and_skip_blank_lines(spark):
    # Made-up landing lines, one deliberately not JSON.
    lines = spark.createDataFrame(
        [("﻿" + BASE + "\r",), ("   ",), ("\r",), (BASE,), (BASE,), ("garbage",)], "value string"
    )
    got = decode_lines(lines).collect()
    assert len(got) == 4
    assert [r.symbol for r in got] == ["AAA", "AAA", "AAA", None]


def test_encoding_round_trips_and_omits_null_fields(spark):
    recs = _records(spark, [c for c, _ in CASES])
    ticks = decode_ticks(recs, quotes=True)
    encoded = encode_ticks(ticks)
    back = decode_ticks(encoded, quotes=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ticks.collect()), key=repr)
    values = [r.value.decode() for r in encoded.collect()]
    assert "{}" in values
    assert all("null" not in v for v in values)
    keys = [r.key for r in encoded.collect()]
    assert keys[0] == b"AAA" and keys[7] is None


def test_malformed_lists_each_incomplete_record_once(spark):
    # Made-up records with deliberately incomplete or corrupted payloads.
    rows = [
        (0, 1, BASE),
        (0, 2, '{"symbol":"AAA","price":100.0}'),
        (0, 2, '{"symbol":"AAA","price":100.0}'),  # the same record delivered twice
        (0, 3, '{"symbol":"AAA","price":100.0}'),  # re-sent at another offset
        (1, 1, "not json"),
        (1, 2, None),
        (1, 3, "{}"),
        (1, 4, '{"symbol":"AAA","price":1.0,"volume":1,"timestamp":9223372036854776}'),
    ]
    recs = spark.createDataFrame(
        [(p, o, None if v is None else v.encode()) for p, o, v in rows], "partition int, offset long, value binary"
    )
    got = {(r.partition, r.offset): (r.missing, r.bad_json) for r in malformed_records(recs).collect()}
    assert got == {
        (0, 2): (["volume", "timestamp"], False),
        (0, 3): (["volume", "timestamp"], False),
        (1, 1): (["symbol", "price", "volume", "timestamp"], True),
        (1, 2): (["symbol", "price", "volume", "timestamp"], True),
        (1, 3): (["symbol", "price", "volume", "timestamp"], False),
    }


def test_decode_reads_only_the_payload_column(spark, data_root, capsys):
    recs = spark.read.parquet(f"{data_root}/sf0.001/tick_records.parquet")
    decode_ticks(recs).explain()
    assert "ReadSchema: struct<value:binary>" in capsys.readouterr().out


def test_only_one_complete_json_object_is_a_tick(spark):
    # Made-up payloads, deliberately corrupted.
    bad = ["{'symbol':'A','price':1}", '{"symbol":"A","price":1} x', '{"symbol":"A"}{"symbol":"B"}',
           '{"symbol":"A"},{"symbol":"B"}', '{"symbol":"A"}]', '[{"symbol":"A"}]', "null", "", "5"]
    good = ['{"symbol":"A","price":1e999,"volume":2,"timestamp":3}', ' {"symbol":"A","price":1} ']
    rows = [(0, i, v.encode()) for i, v in enumerate(bad + good)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary")
    ticks = decode_ticks(records, keep=("offset",)).orderBy("offset").collect()
    assert all(t.symbol is None and t.price is None for t in ticks[: len(bad)])
    assert [(t.symbol, t.price) for t in ticks[len(bad) :]] == [("A", None), ("A", 1.0)]
    flags = {r.offset: r.bad_json for r in malformed_records(records).collect()}
    assert flags == {i: i < len(bad) for i in range(len(rows))}
