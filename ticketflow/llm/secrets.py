"""Secrets in texts: candidates by form, false alarms removed by a random forest.

A candidate is a long run of letters, digits and base64 signs with a digit in it, or
whatever is assigned to the name of a credential, such as ``password = "..."``.
The forest judges it by its length, by how often it changes between letters,
cases and digits, by how much of it is words of the corpus, by the path it was
found under and by the words next to it. It is trained on labelled findings.

Everything here is Spark expressions and Spark's own forest; no Python runs on
the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.spans import between, matches, woven
from ticketflow.llm.tables import written

LONG = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}"
#: Names of credentials and the sign that assigns a value to them, right before that value.
NAMED = r"""(?i:passw(?:or)?d|passphrase|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credentials?)["']?\s{0,3}[=:]\s{0,3}["']?"""
#: The two short looks behind come first, as they rule out nearly every place.
ASSIGNED = (
    rf"""(?<=[=:\s"'])(?<=[=:]\s{{0,3}}["']?)(?<={NAMED})(?:(?<=")[^"\r\n]{{4,200}}(?=")|(?<=')[^'\r\n]{{4,200}}(?=')|(?!(?i:bearer|basic)\s)(?<!["'])[^\s"',;]{{4,}})"""
)
CANDIDATE = f"{ASSIGNED}|{LONG}"
CONTEXT = 60
CHANGE = r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"
#: Words next to a value that tell what it is.
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
CHECKSUM = r"(?i)(sha-?\d|md5|commit|checksum|digest|etag|uuid|revision|integrity)"
SAMPLE = r"(?i)(?<![.@\w])(example|sample|dummy|placeholder|fixture|mock|test|vendor|lock\b)"
#: Beginnings of keys that their issuers have published.
ISSUED = r"^(AKIA|ASIA|gh[pousr]_|github_pat_|xox[abprs]-|sk_live_|rk_live_|AIza|glpat-|eyJ)"
FEATURES = ["size", "changes", "digits", "worded", "in_sample_path", "credential", "checksum", "sample", "assigned", "quoted"]


def _has_candidate() -> Column:
    """Whether ``text`` has a candidate; a text without digits and assignments is dismissed by a cheap look."""
    return F.coalesce(F.col("text").rlike("[0-9=:]") & F.col("text").rlike(CANDIDATE), F.lit(False))


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id, ordinal, start, value, before, after, path``.

    ``start`` counts characters from 0. Texts that are null or empty have none.
    """
    rows = documents.select("doc_id", F.col(path).alias("path"), "text").where(_has_candidate())
    rows = rows.select("doc_id", "path", between("text", CANDIDATE).alias("gaps"), matches("text", CANDIDATE).alias("values"))
    spans = F.arrays_zip(
        F.col("values").alias("value"),
        F.transform("gaps", lambda g: F.substring(g, -CONTEXT, CONTEXT)).alias("before"),
        F.transform(F.slice("gaps", 2, F.size("values")), lambda g: F.substring(g, 1, CONTEXT)).alias("after"),
        F.transform("gaps", F.length).alias("gap"),
    )
    rows = rows.select("doc_id", "path", F.slice(spans, 1, F.size("values")).alias("spans"))
    # Running start of each candidate: all gaps up to it and all earlier candidates.
    start = F.aggregate(
        F.col("spans"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + F.length(s["value"])).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + s["gap"])).alias("starts"),
        ),
    )["starts"]
    rows = rows.withColumn("starts", start).select("doc_id", "path", "starts", F.posexplode("spans").alias("ordinal", "span"))
    return rows.select(
        "doc_id", "ordinal", F.col("starts")[F.col("ordinal")].alias("start"), "span.value", "span.before", "span.after", "path"
    )


def describe(candidates: DataFrame, documents: DataFrame, common: int = 3) -> DataFrame:
    """Add the features; a word counts as one if it stands at least ``common`` times in the documents."""
    pieces = F.filter(F.split(F.lower("value"), "[^a-z]+"), lambda p: F.length(p) >= 3)
    candidates = candidates.withColumn("pieces", F.array_distinct(pieces))
    asked = candidates.select(F.explode("pieces").alias("word")).distinct()
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("word"))
    words = words.where(F.length("word").between(3, 40) & ~F.col("word").rlike("[^a-z]")).groupBy("word").count()
    known = asked.join(words.where(F.col("count") >= common), "word", "left_semi")
    covered = candidates.select("value", "pieces").distinct().select("value", F.explode("pieces").alias("word")).join(known, "word")
    covered = covered.groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    size = F.length("value")

    def told(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    return candidates.drop("pieces").join(covered, "value", "left").select(
        *candidates.drop("pieces").columns,
        F.log2(size).alias("size"),
        (F.regexp_count("value", F.lit(CHANGE)) / size).alias("changes"),
        (F.regexp_count("value", F.lit("[0-9]")) / size).alias("digits"),
        F.least(F.lit(1.0), F.coalesce("covered", F.lit(0)) / size).alias("worded"),
        told("path", SAMPLE).alias("in_sample_path"),
        told("before", CREDENTIAL).alias("credential"),
        told("before", CHECKSUM).alias("checksum"),
        told("before", SAMPLE).alias("sample"),
        told("before", r"""[=:]\s*["']?$""").alias("assigned"),
        (told("before", r"""["']$""") * told("after", r"""^["']""")).alias("quoted"),
    )


def label_known(described: DataFrame) -> DataFrame:
    """Findings whose kind is beyond doubt, with ``label`` 1 for secrets and 0 for false alarms.

    Secrets: keys in an issuer's published form, and mixed or quoted values assigned
    to a credential's name. False alarms: plain numbers, checksums named as such and
    values that are mostly words. All other findings are left to the forest.
    """
    mixed = F.col("value").rlike("[A-Za-z]") & (F.col("changes") > 0.1)
    quoted = (F.col("quoted") > 0) & F.col("before").rlike(f"{NAMED}$")
    secret = F.col("value").rlike(ISSUED) | (mixed & (F.col("credential") * F.col("assigned") > 0)) | quoted
    harmless = F.col("value").rlike(r"^[0-9_=/+-]+$") | (F.col("checksum") > 0) | (F.col("worded") > 0.6)
    label = F.when(secret & (F.col("sample") == 0), 1.0).when(harmless & ~secret, 0.0)
    return described.withColumn("label", label).where("label is not null")


def judge(described: DataFrame, labelled: DataFrame, most: int = 10_000, seed: int = 5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_secret`` by a forest fitted on about ``most`` labelled findings at most.

    If the labels are all of one kind, there is nothing to learn and every
    finding gets that label as its score; without labels all count as secrets.
    """
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        scored = described.withColumn("score", F.lit(float(next(iter(sizes), 1.0))))
    else:
        share = min(1.0, most / sum(sizes.values()))
        drawn = labelled.where(F.pmod(F.xxhash64("value", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, featureSubsetStrategy="onethird", seed=seed)
        model = forest.fit(assemble.transform(drawn).select("features", "label"))
        model = model.setPredictionCol("").setRawPredictionCol("")
        chances = vector_to_array("probability")
        scored = model.transform(assemble.transform(described)).withColumn("score", chances[1]).drop("features", "probability")
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def scan(documents: DataFrame, path: str = "source") -> DataFrame:
    """All candidates of the documents with their features, score and verdict."""
    candidates = written(find_candidates(documents, path), "candidates")
    described = written(describe(candidates, documents), "findings")
    return judge(described, label_known(described))


def redact(documents: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with ``mark`` in place of each secret; columns and all other text stay.

    Only documents with a candidate take part in the join.
    """
    secrets = findings.where("is_secret").groupBy("doc_id").agg(F.collect_set("ordinal").alias("_secrets"))
    has = _has_candidate()
    kept = F.transform(
        matches("text", CANDIDATE), lambda v, i: F.when(F.array_contains("_secrets", i), F.lit(mark)).otherwise(v)
    )
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(woven(between("text", CANDIDATE), kept))
    marked = documents.where(has).join(secrets, "doc_id", "left").withColumn("text", text)
    return reduce(DataFrame.union, [documents.where(~has), marked.select(*documents.columns)])
