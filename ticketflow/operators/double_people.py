"""Likely double entries of one person under two ids.

Record linkage with learned match weights: each field on which two entries agree or
differ adds evidence. How often two different people agree is counted over the whole
register; how often two entries of one person agree is estimated by
expectation-maximisation over the patterns of agreement among candidate pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is compared. Address and phone are one piece of evidence, since households share both.
EVIDENCE = {"first_name": ["first_name"], "last_name": ["last_name"], "sex": ["sex"], "date_of_birth": ["date_of_birth"],
            "home": ["address", "phone_number"]}
#: Two entries are compared if they agree on both fields of one of these.
BLOCKS = [("date_of_birth", "first_name"), ("date_of_birth", "last_name"), ("date_of_birth", "address"), ("date_of_birth", "phone_number"),
          ("first_name", "address"), ("first_name", "phone_number")]
FIELDS = ["first_name", "last_name", "sex", "date_of_birth", "address", "phone_number"]


def _entries(people: DataFrame) -> DataFrame:
    """Each id once with its fields in a common spelling; empty texts count as missing."""
    def plain(name: str) -> Column:
        kept = "[^0-9]" if name == "phone_number" else r"[^\p{L}\p{N}]+"
        text = F.lower(F.regexp_replace(F.col(name).cast("string"), kept, ""))
        return F.when(text != "", text).alias(name)

    spelled = people.where("id IS NOT NULL").select("id", *[plain(f) for f in FIELDS])
    return spelled.groupBy("id").agg(F.max(F.struct(*FIELDS)).alias("_e")).select("id", "_e.*")


def without_defaults(entries: DataFrame) -> DataFrame:
    """Birth dates, addresses and phone numbers held by over one entry in a hundred, and over ten, count as missing.

    Such a value was filled in for want of a real one. There are at most a hundred of each.
    """
    n = entries.count()
    for field in ("date_of_birth", "address", "phone_number"):
        common = entries.where(F.col(field).isNotNull()).groupBy(field).count().where(F.col("count") > max(10, n / 100))
        values = [r[field] for r in common.collect()]
        if values:
            entries = entries.withColumn(field, F.when(~F.col(field).isin(values), F.col(field)))
    return entries


def candidate_pairs(entries: DataFrame, large: int = 100) -> DataFrame:
    """Distinct pairs ``a, b`` of ids that agree on a block's fields.

    In a block of more than ``large`` entries a pair must agree on a third field too,
    so that common names and dates do not pair all who share them.
    """
    keys = [F.struct(F.lit(i).alias("block"), F.col(f).alias("one"), F.col(g).alias("two")) for i, (f, g) in enumerate(BLOCKS)]
    blocks = entries.select("id", *FIELDS, F.inline(F.array(*keys))).where("one IS NOT NULL AND two IS NOT NULL")
    key = ["block", "one", "two"]
    sizes = blocks.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = blocks.join(sizes, key)
    third = [F.struct(F.lit(f).alias("field"), F.when(~F.array_contains(_blocked(), f), F.col(f)).alias("three")) for f in FIELDS if f != "sex"]
    narrow = sized.where(F.col("size") > large).select("id", *key, F.inline(F.array(*third))).where("three IS NOT NULL")
    narrow = narrow.union(sized.where(F.col("size") <= large).select("id", *key, F.lit(""), F.lit("")))
    key += ["field", "three"]
    return narrow.withColumnRenamed("id", "a").join(narrow.withColumnRenamed("id", "b"), key).where("a < b").select("a", "b").distinct()


def _blocked() -> Column:
    """The two fields of the block numbered ``block``."""
    return F.array(*[F.array(F.lit(f), F.lit(g)) for f, g in BLOCKS])[F.col("block")]


def chance_agreement(entries: DataFrame) -> dict[str, float]:
    """How likely two different entries agree on each piece of evidence, from the counts of all values."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])
    counts = entries.select(F.inline(fields)).where("value IS NOT NULL").groupBy("field", "value").count()
    n = F.col("count").cast("double")
    sums = {r["field"]: r for r in counts.groupBy("field").agg(F.sum(n * (n - 1)).alias("same"), F.sum(n).alias("n")).collect()}

    def chance(field: str) -> float:
        r = sums.get(field)
        # One agreeing pair more than seen, so that no agreement is impossible.
        return 0.5 if r is None else min(0.999, (r["same"] + 2) / (r["n"] * (r["n"] - 1) + 4))

    return {name: min(0.999, sum(chance(f) for f in fields)) for name, fields in EVIDENCE.items()}


def learn_weights(patterns: list[tuple[dict[str, bool | None], int]], chance: dict[str, float], n_entries: int, rounds: int = 50) -> tuple[dict[str, float], float]:
    """How likely two entries of one person agree on each piece of evidence, and the share of such pairs among all.

    ``patterns`` are the distinct patterns of agreement (None: unknown) with the number of
    candidate pairs that show them. Pairs that are no candidates count as different people.
    """
    agree, share = dict.fromkeys(chance, 0.9), 1 / max(n_entries, 2)
    pairs = max(1.0, n_entries * (n_entries - 1) / 2)
    for _ in range(rounds):
        same = dict.fromkeys(chance, 1.8)  # as if two double entries had been seen
        known, matches = dict.fromkeys(chance, 2.0), 0.0
        for pattern, count in patterns:
            odds = share / (1 - share)
            for name, agrees in pattern.items():
                if agrees is not None:
                    odds *= agree[name] / chance[name] if agrees else (1 - agree[name]) / (1 - chance[name])
            weight = count * odds / (1 + odds)
            matches += weight
            for name, agrees in pattern.items():
                if agrees is not None:
                    known[name] += weight
                    same[name] += weight * agrees
        agree = {name: min(0.999, same[name] / known[name]) for name in chance}
        share = min(0.5, max(matches, 0.1) / pairs)
    return agree, share


def link_double_people(people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of ids that likely name one person: ``id, other_id, score, agree_on, differ_on``.

    ``score`` is the estimated probability, at least ``least``; ``id`` is the smaller id.
    Exact repeats of a row share an id and form no pair. Twins who share a home can look
    like one person; ``differ_on`` then names the first name.
    """
    entries = without_defaults(_entries(people))
    a, b = entries.select([F.col(c).alias(f"a_{c}") for c in entries.columns]), entries.select([F.col(c).alias(f"b_{c}") for c in entries.columns])
    pairs = candidate_pairs(entries).join(a, F.col("a") == F.col("a_id")).join(b, F.col("b") == F.col("b_id"))
    # Any agreeing field is enough; the comparison is unknown if no field is known on both sides.
    alike = {
        name: F.array_max(F.array(*[F.col(f"a_{f}") == F.col(f"b_{f}") for f in fields])).alias(name) for name, fields in EVIDENCE.items()
    }
    compared = pairs.select("a", "b", *alike.values())
    counted = compared.groupBy(*EVIDENCE).count().collect()  # three values for each piece of evidence at most
    chance = chance_agreement(entries)
    agree, share = learn_weights([({n: r[n] for n in EVIDENCE}, r["count"]) for r in counted], chance, entries.count())
    weights = [
        F.when(F.col(n), math.log(agree[n] / chance[n])).when(~F.col(n), math.log((1 - agree[n]) / (1 - chance[n]))).otherwise(0.0)
        for n in EVIDENCE
    ]
    score = 1 / (1 + F.exp(-(reduce(add, weights) + math.log(share / (1 - share)))))

    def named(wanted: bool) -> Column:
        return F.array_compact(F.array(*[F.when(F.col(n) == wanted, F.lit(n)) for n in EVIDENCE]))

    scored = compared.withColumn("score", score).where(F.col("score") >= least)
    return scored.select(F.col("a").alias("id"), F.col("b").alias("other_id"), "score", named(True).alias("agree_on"), named(False).alias("differ_on"))
