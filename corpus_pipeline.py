"""The corpus pipeline: stages that each take the documents their predecessor
kept and hand on what they keep, as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksmith.llm.columns import read_documents
from ticksmith.llm.decontaminate import drop_leaks
from ticksmith.llm.encoders import vocabulary_path
from ticksmith.llm.exact_dedup import drop_exact_copies
from ticksmith.llm.jobs import VOCABULARY
from ticksmith.llm.near_dedup import keep_one_of_each_group
from ticksmith.llm.packing import pack_documents
from ticksmith.llm.quality import drop_low_quality
from ticksmith.session import work_path


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_documents(spark, base_dir, "labels"))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops all but one of the documents that are equal apart from white
    space."""
    return drop_exact_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops the documents that repeat an item of the benchmark."""
    return drop_leaks(docs, read_documents(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts every document into training sequences of token ids."""
    return pack_documents(docs, vocabulary_path(VOCABULARY))


STAGES = [
    ("quality", good_quality),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written below the
    shared work folder and read again for the next stage."""
    docs = read_documents(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
