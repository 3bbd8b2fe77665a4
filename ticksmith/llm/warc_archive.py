"""A content-addressed web archive.

An archive is a folder with two Parquet tables. ``payloads`` holds the bytes
of each distinct payload once, under their SHA-256, and the number of records
that have it, so that the records of a very common payload are dealt to
several tasks. ``records`` holds the exact WARC header block of every record and the digest of its payload. The
original records come back through a join of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.spread import large_keys, spread_join

MIN_REVISIT_BYTES = 100
RECORD_URN = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines) -> Column:
    return F.concat(*[F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in line], F.lit("\r\n")) for line in lines])


def _header_block(captured: str) -> Column:
    """The WARC header of a record and the HTTP header in front of its
    payload, as one text. A revisit has no payload of its own."""
    size = F.col("payload_bytes").cast("string")
    http = _lines(["HTTP/1.1 200 OK"], ["Content-Type: text/html; charset=utf-8"], ["Content-Length: ", size], [""])
    revisit = F.col("record_type") == "revisit"
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("about:blank")), "[\\r\\n]", "")
    about = _lines(
        ["WARC/1.1"],
        ["WARC-Type: ", F.col("record_type")],
        ["WARC-Record-ID: <" + RECORD_URN, F.col("page_id").cast("string"), ">"],
        ["WARC-Date: " + captured],
        ["WARC-Target-URI: ", url],
        ["WARC-Payload-Digest: sha256:", F.col("digest")],
    )
    refers = _lines(
        ["WARC-Profile: " + _PROFILE],
        ["WARC-Refers-To: <" + RECORD_URN, F.col("first_id").cast("string"), ">"],
    )
    rest = _lines(["Content-Type: application/http; msgtype=response"], ["Content-Length: ", block.cast("string")], [""])
    return F.concat(about, F.when(revisit, refers).otherwise(F.lit("")), rest, http)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    Of records with equal payloads of ``min_revisit_bytes`` or more, the one
    with the smallest id is a response and the others revisit it. Smaller
    payloads always make responses. A null payload is an empty one, a null
    URL ``about:blank``. Rows are told apart by their ids. ``captured`` is the
    date that the records carry.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Grouping by the bytes as well compares them: a digest with two contents
    # would show as two rows. Copies collapse in each task before the shuffle.
    stored = rows.groupBy("digest", "payload").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_records"))
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")
    spark = pages.sparkSession
    first = spark.read.parquet(f"{path}/payloads").select("digest", "first_id", "n_records")
    heads = rows.select("page_id", "url", "digest", F.length("payload").cast("long").alias("payload_bytes"))
    again = (F.col("payload_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id"))
    large = large_keys(first, ["digest"], "n_records")
    typed = spread_join(heads, first, ["digest"], large).withColumn("record_type", F.when(again, "revisit").otherwise("response"))
    records = typed.select("digest", _header_block(captured).cast("binary").alias("header"))
    records.write.option("compression", "zstd").parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id`` (text), ``record_type``,
    ``refers_to`` (text), ``header``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and ``record``, the bytes of the original record.

    ``payload_digest`` is computed anew from the stored bytes; ``intact``
    tells whether it equals the digest that the record was filed under.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    stored = payloads.select(
        "digest",
        "payload",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = spread_join(
        spark.read.parquet(f"{path}/records"), stored, ["digest"], large_keys(payloads, ["digest"], "n_records")
    )
    header = F.decode("header", "UTF-8")
    record_type = F.regexp_extract(header, "\\r\\nWARC-Type: (\\w+)", 1)
    refers = F.regexp_extract(header, "\\r\\nWARC-Refers-To: <" + RECORD_URN + "([^>]*)>", 1)
    body = F.when(record_type == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select(
        F.regexp_extract(header, "\\r\\nWARC-Record-ID: <" + RECORD_URN + "([^>]*)>", 1).alias("page_id"),
        record_type.alias("record_type"),
        F.when(refers != "", refers).alias("refers_to"),
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        (F.col("payload_digest") == F.col("digest")).alias("intact"),
        F.concat(F.col("header"), body, F.lit(b"\r\n\r\n")).alias("record"),
    )
