"""The pipeline's stages on small invented documents, with nulls, empty texts,
repeated texts and further columns."""

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, kept string, score double"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "se"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, _prose(i, 60)) for i in range(200)]
    # Made-up junk, labelled as poor.
    junk = [(i, _prose(i, 60).replace(" ", "### ")) for i in range(200, 300)]
    near = _prose(7, 60).split()
    more = [(300, _prose(5, 60).replace(" ", "  ")), (301, " ".join([*near[:59], "changed"])),
            (302, _prose(8, 40) + " " + _prose(900, 30) + ". " + _prose(901, 8) + "."), (303, None), (304, "")]
    rows = [(i, t, None, "x", 1, "y", None) for i, t in good + junk + more]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in junk] + [(303, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, _prose(900, 30) + ". " + _prose(901, 8) + "."), (2, None)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_keeps_the_columns(spark, tables):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{tables}/documents.parquet")

    def dropped(name):
        kept = stages[name](spark, docs, tables)
        assert kept.columns == docs.columns
        return {r.doc_id for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()}

    assert set(range(200, 300)) <= dropped("quality") <= {*range(200, 300), 303, 304}
    assert dropped("exact copies") == {5, 304}
    assert dropped("near copies") == {300, 301}
    assert dropped("benchmark items") == {302}
    assert {r.doc_id for r in stages["packing"](spark, docs, tables).select("doc_id").distinct().collect()} == {*range(305)}


def test_stages_take_an_empty_table(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_pipeline_packs_what_every_stage_kept(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").distinct().collect()}
    assert packed - {303, 304} == {*range(200), 300} - {5}
