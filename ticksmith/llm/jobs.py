"""Ready-made corpus jobs. Each takes a session and the folder of the tables
and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.columns import read_documents
from ticksmith.llm.decontaminate import benchmark_leaks
from ticksmith.llm.encoders import vocabulary_path
from ticksmith.llm.exact_dedup import exact_groups
from ticksmith.llm.language_id import detect_language
from ticksmith.llm.near_dedup import near_duplicate_groups
from ticksmith.llm.packing import pack_documents, read_by_length, write_by_length
from ticksmith.llm.passages import shared_passages
from ticksmith.llm.quality import quality_scores
from ticksmith.llm.token_counts import token_counts
from ticksmith.llm.token_files import read_token_files, token_checksums, write_token_files
from ticksmith.llm.toxicity import toxicity_scores
from ticksmith.llm.warc_archive import read_archive, write_archive
from ticksmith.session import work_path

#: The ranks of the byte-level vocabulary of 50 thousand entries.
VOCABULARY = "byte_bpe_50k.tiktoken"


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, with the one
    that stays."""
    return exact_groups(read_documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces that all documents are packed into, stored in buckets of equal
    length and read back, with a checksum of each piece's token ids in place of
    the ids."""
    path = work_path(spark, "sequences")
    write_by_length(pack_documents(read_documents(spark, base_dir), vocabulary_path(VOCABULARY)), path)
    return read_by_length(spark, path).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(read_documents(spark, base_dir), vocabulary_path(VOCABULARY))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every page to a new web archive and describes the records read
    back from it."""
    pages = read_documents(spark, base_dir, "pages")
    path = work_path(spark, "page-archive")
    write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    return read_archive(spark, path).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
        "intact",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from ``labels``."""
    return quality_scores(read_documents(spark, base_dir), read_documents(spark, base_dir, "labels"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from ``labels``."""
    return toxicity_scores(read_documents(spark, base_dir), read_documents(spark, base_dir, "labels"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the column ``lang``."""
    return detect_language(read_documents(spark, base_dir))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read_documents(spark, base_dir))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that repeat an item of ``benchmark``."""
    return benchmark_leaks(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The passages of each document that another document holds as well."""
    return shared_passages(read_documents(spark, base_dir))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the ids of every document lie in the written token files, with a
    checksum of them, read back from the files."""
    path = work_path(spark, "token-files")
    write_token_files(read_documents(spark, base_dir), path, vocabulary_path(VOCABULARY))
    return token_checksums(read_token_files(spark, path))
