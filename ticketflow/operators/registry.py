"""Checks and clean-ups on the people register.

Identity rests on the person id, never on the name: the register holds exact
repeated rows, many ids share a name, and the officer role is matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.schemas import OFFICER_ROLE


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal, text compares exactly.

    Planned as a hash aggregate on all columns with a map-side partial step,
    so a group of many identical copies collapses before the shuffle.
    """
    return df.dropDuplicates()


def duplicate_people(people: DataFrame) -> DataFrame:
    """Ids held by more than one row, and how many distinct rows they have.

    ``distinct_rows`` of 1 means every copy is identical. Rows are first
    collapsed to distinct rows with a repeat count, so each id's group is
    small when it reaches the second aggregate.
    """
    distinct_rows = people.groupBy(*people.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("id")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def shared_names(people: DataFrame) -> DataFrame:
    """(first_name, last_name) pairs held by more than one distinct id."""
    pairs = (
        people.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .select("first_name", "last_name", "id")
        .distinct()
    )
    return (
        pairs.groupBy("first_name", "last_name")
        .agg(F.count("id").alias("id_count"))
        .filter(F.col("id_count") > 1)
    )


def role_case_variants(people: DataFrame, role: str = OFFICER_ROLE) -> DataFrame:
    """People whose profession looks like ``role`` but is not exactly it.

    Such rows (other case, trailing space) are not treated as officers; this
    report lists them so the register can be corrected.
    """
    prof = F.col("profession")
    plain = F.lower(F.regexp_replace(prof, r"(?U)^\s+|\s+\z", ""))
    return (
        people.filter((plain == F.lit(role.lower())) & (prof != F.lit(role)))
        .select("id", "profession", "company")
        .distinct()
    )
