"""One job per operator: ``(spark, tables_dir) -> DataFrame`` over a whole table.

Jobs that learn from labels set a hashed part of the documents aside, so their
accuracy can be measured on texts the model never saw.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import (
    archive,
    decontamination,
    language,
    mixing,
    near_copies,
    packing,
    quality,
    secrets,
    surrogates,
    toxicity,
    vectors,
)
from ticketflow.llm.tables import labelled_texts, read
from ticketflow.plans.workspace import new_work_dir


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record's payload and kind."""
    path = new_work_dir(spark, "archive")
    archive.write_archive(read(spark, tables_dir, "pages"), path)
    records = archive.read_archive(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for secrets in all documents, with the forest's verdict and without the values."""
    findings = secrets.scan(read(spark, tables_dir, "documents"))
    value = F.sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", F.length("value").alias("length"), value, "score", "is_secret")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from all labelled documents that are not held out."""
    documents = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~_held_out(5, 0)).select("doc_id", "toxic")
    lexicon = toxicity.learn(labelled_texts(documents, labels))
    return toxicity.score(documents, lexicon).select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links among all embeddings of a cosine of at least 0.9."""
    return vectors.link_near_copies(read(spark, tables_dir, "embeddings"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents, with up to one edit per ten characters."""
    return decontamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with stand-ins for personal data.

    Whoever knows ``key`` can derive the stand-ins again. Without one, a key is drawn
    that nobody knows, so another run gives other stand-ins.
    """
    return surrogates.replace(read(spark, tables_dir, "documents").select("doc_id", "text"), key or token_hex())


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies among all documents, at a similarity of 0.8 over five-word shingles."""
    return near_copies.group_copies(read(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by trigram models of up to 2,000 documents per language."""
    documents = read(spark, tables_dir, "documents")
    model = language.train(documents.where(~_held_out(4, 2)))
    found = language.identify(documents, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a ranking learned from all labelled documents that are not held out."""
    documents = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where(~_held_out(3, 1)).select("doc_id", "quality")
    ranking = quality.learn(labelled_texts(documents, labels))
    return quality.score(documents, ranking).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.tokenize(read(spark, tables_dir, "documents"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times all words, by weighted sources."""
    plan = mixing.plan_mix(read(spark, tables_dir, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target", "taken")
