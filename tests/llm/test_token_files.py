"""Token files: what is read back equals the encoded texts, and reads of single
documents skip the rest."""

import os
import zlib

import numpy as np

from ticksmith.llm.encoders import vocabulary_path
from ticksmith.llm.token_files import read_token_files, token_checksums, write_token_files

VOCABULARY = "byte_bpe_50k.tiktoken"
SCHEMA = "doc_id long, text string, tokens string, part int, start int"


def _expected(rows):
    """``(id, start, ids, checksum)`` by the reference library for the vocabulary."""
    from tokenizers import Tokenizer

    whole, at, found = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")), 0, []
    for i, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        found.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    return found


def test_files_hold_every_document_in_order(spark, scratch):
    texts = ["one two", None, "", "é 日本 <|endoftext|>", "word " * 40_000, "one two", "x" * 3000]
    rows = [(7 * i % 11, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(5)
    write_token_files(docs, f"{scratch}/a", vocabulary_path(VOCABULARY))
    back = read_token_files(spark, f"{scratch}/a")
    assert back.columns == ["doc_id", "start", "n_tokens", "tokens"]
    assert sorted(tuple(r) for r in token_checksums(back).collect()) == _expected(sorted(rows))


def test_repeated_and_missing_ids_are_kept(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "", 0, 0), (1, "a", "", 0, 0), (None, "b c d", "", 0, 0), (1, "b", "", 0, 0)], SCHEMA)
    write_token_files(docs, f"{scratch}/a", vocabulary_path(VOCABULARY))
    got = sorted((r.start, r.n_tokens, r.doc_id) for r in read_token_files(spark, f"{scratch}/a").collect())
    assert got == [(0, 4, None), (4, 2, 1), (6, 2, 1), (8, 2, 1)]


def test_an_empty_table_gives_no_rows(spark, scratch):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/a", vocabulary_path(VOCABULARY))
    assert token_checksums(read_token_files(spark, f"{scratch}/a")).count() == 0


def test_indexes_and_bloom_filters_skip_rows(spark, scratch):
    docs = spark.range(0, 10_000, 2).selectExpr("id AS doc_id", "'text' AS text")
    write_token_files(docs.coalesce(1), f"{scratch}/a", vocabulary_path(VOCABULARY))
    assert any(name.endswith(".orc") for name in os.listdir(f"{scratch}/a/tokens"))

    def rows_scanned(doc_id):
        found = spark.read.orc(f"{scratch}/a/tokens").where(f"doc_id = {doc_id}").select("doc_id")
        count = len(found.collect())
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return count, scan.metrics().apply("numOutputRows").value()

    count, scanned = rows_scanned(4000)
    assert count == 1 and scanned <= 1000
    # Odd ids lie between the smallest and the largest, but in no filter.
    assert sum(rows_scanned(i)[1] for i in range(1001, 1021, 2)) <= 2000
