"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import decontamination, language, near_copies, packing, secrets
from ticketflow.llm.tables import numbered, read, ship_package, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled documents teach, such as bare numbers."""
    ship_package(spark)
    return language.in_one_language(docs, language.train(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, repeated rows included."""
    return near_copies.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_passages(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with a mark in place of each secret."""
    # Ids may be null or repeated, so documents are told apart by their number.
    rows = numbered(docs).withColumnsRenamed({"doc_id": "_given_id", "_row_id": "doc_id"})
    masked = secrets.redact(rows, secrets.scan(rows)).withColumn("doc_id", F.col("_given_id"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048 tokens, one row per piece."""
    return packing.pack(packing.tokenize(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
