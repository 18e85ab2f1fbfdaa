"""Content-addressed web archive.

A page becomes a WARC record: a head (the record's and the response's header
lines) and a payload. The archive keeps the heads as they are in one table and
each distinct payload once in another, under its SHA-256 digest. Joining the two
gives back the original records, byte for byte. A payload that no longer matches
its digest makes the read fail.

Of the records with equal payloads, that with the largest id is the response;
the others are revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a SHA-1 digest in hexadecimal: each five digits give four letters."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _head(date: str) -> Column:
    """Header lines of the record and of the response it holds."""
    revisit = F.col("page_id") != F.col("kept_id")
    url = F.regexp_replace("url", r"[\r\n]", "")  # a line break would start another header line
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%d>", "kept_id")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.format_string("Content-Length: %d", F.when(revisit, 0).otherwise(F.col("size")) + len(HTTP_HEAD)),
    )
    return F.concat(lines, F.lit("\r\n\r\n" + HTTP_HEAD))


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as an archive into the new folder ``path``.

    A null html is an empty payload; a null url leaves its header line out.
    Equal pages are reduced before they are moved, so a payload that a third of
    all pages share is no burden on one task.
    """
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    kept = records.groupBy("digest").agg(F.max(F.struct("page_id", "payload")).alias("kept"))
    kept = kept.select("digest", F.col("kept.page_id").alias("kept_id"), F.col("kept.payload").alias("payload"))
    kept = kept.withColumn("sha1", base32(F.sha1("payload"))).withColumn("size", F.length("payload"))
    kept.write.option("compression", "zstd").parquet(f"{path}/payloads")
    stored = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    heads = records.select("page_id", "url", "digest").join(stored, "digest")
    heads.select("page_id", "digest", _head(date).alias("head")).write.parquet(f"{path}/heads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: what its head says, and its whole, verified payload.

    Columns: ``page_id, head, record_type, refers_to, payload, payload_bytes,
    payload_digest``. A revisit comes with the payload of the response it refers
    to. If only sizes and digests are asked for, no payload is moved.
    """
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken).alias("payload")
    )
    payloads = payloads.withColumn("payload_bytes", F.length("payload").cast("long"))
    payloads = payloads.withColumn("payload_digest", base32(F.sha1("payload")))
    refers = F.regexp_extract("head", r"\nWARC-Refers-To: <urn:page:(-?\d+)>", 1)
    heads = spark.read.parquet(f"{path}/heads")
    return heads.join(payloads, "digest").select(
        "page_id",
        "head",
        F.regexp_extract("head", r"\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
        "payload",
        "payload_bytes",
        "payload_digest",
    )


def warc_records(archive: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file: ``page_id, record`` (bytes)."""
    payload = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("head", "UTF-8"), payload, F.lit(b"\r\n\r\n"))
    return archive.select("page_id", record.alias("record"))
