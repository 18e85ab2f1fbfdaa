"""Referential-integrity checks between the ticket, people and vehicle tables.

A check counts keys, not rows: the distinct child keys (null counted as one
key), how many of them have a parent, and the difference. It runs as one plan:
distinct child keys, a left join to the distinct parent keys, one aggregate.
Both sides are reduced to distinct keys before the join, so repeated rows and
a hot key (one officer writing a tenth of all tickets) cost one partial
aggregate and never skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.schemas import OFFICER_ROLE


def officers(people: DataFrame, role: str = OFFICER_ROLE) -> DataFrame:
    """People rows whose profession is exactly ``role`` (case and spaces matter)."""
    return people.filter(F.col("profession") == F.lit(role))


def key_integrity(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    names: tuple[str, str, str] = ("total", "valid", "missing"),
) -> DataFrame:
    """One row: distinct child keys, those found in the parent, and the rest.

    Null child keys count as one key and are always missing, as
    ``SELECT DISTINCT`` treats them.
    """
    keys = child.select(F.col(child_key).alias("_k")).distinct()
    parents = (
        parent.select(F.col(parent_key).alias("_k"))
        .filter(F.col("_k").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    total, valid, missing = names
    counted = keys.join(parents, "_k", "left").agg(
        F.count(F.lit(1)).alias(total), F.count_if(F.col("_found")).alias(valid)
    )
    return counted.select(total, valid, (F.col(total) - F.col(valid)).alias(missing))


def officer_integrity(tickets: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct issuing officer ids on all tickets that belong to a police officer."""
    return key_integrity(
        tickets, "officer_id", officers(people), "id",
        ("total_officers", "valid_officers", "missing_officers"),
    )


def plate_integrity(tickets: DataFrame, automobiles: DataFrame) -> DataFrame:
    """Distinct ticket plates that are in the vehicle register, compared exactly."""
    return key_integrity(
        tickets, "license_plate", automobiles, "license_plate",
        ("total_plates", "valid_plates", "missing_plates"),
    )


def owner_integrity(automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct vehicle owners that exist in the people register, any profession."""
    return key_integrity(
        automobiles, "person_id", people, "id",
        ("total_owners", "valid_owners", "missing_owners"),
    )


def plate_shape(plate: Column) -> Column:
    """A plate with all white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(plate, r"\s+", ""))


def missing_plates(tickets: DataFrame, automobiles: DataFrame) -> DataFrame:
    """Ticket plates with no exact match in the register, and near matches.

    Tickets are first counted per plate (a partial aggregate, so a hot plate
    is one row), then anti-joined to the registered plates. ``near_match`` is
    true when a registered plate equals the ticket plate once both lose their
    white space and are upper-cased, which points at a typing slip.
    """
    per_plate = (
        tickets.filter(F.col("license_plate").isNotNull())
        .groupBy("license_plate")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )
    registered = automobiles.select("license_plate").filter(F.col("license_plate").isNotNull()).distinct()
    missing = per_plate.join(registered, "license_plate", "left_anti")
    shapes = (
        registered.select(plate_shape(F.col("license_plate")).alias("_shape"))
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    return (
        missing.withColumn("_shape", plate_shape(F.col("license_plate")))
        .join(shapes, "_shape", "left")
        .select("license_plate", "ticket_count", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def missing_officers(tickets: DataFrame, people: DataFrame, role: str = OFFICER_ROLE) -> DataFrame:
    """Officer ids on tickets that match no police officer.

    ``in_people`` tells whether the id belongs to someone of another
    profession, as opposed to an id unknown to the register.
    """
    per_officer = (
        tickets.filter(F.col("officer_id").isNotNull())
        .groupBy("officer_id")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )
    officer_ids = officers(people, role).select(F.col("id").alias("officer_id")).distinct()
    others = (
        people.filter(~F.coalesce(F.col("profession") == F.lit(role), F.lit(False)))
        .select(F.col("id").alias("officer_id"))
        .filter(F.col("officer_id").isNotNull())
        .distinct()
        .withColumn("in_people", F.lit(True))
    )
    return (
        per_officer.join(officer_ids, "officer_id", "left_anti")
        .join(others, "officer_id", "left")
        .select("officer_id", "ticket_count", F.coalesce("in_people", F.lit(False)).alias("in_people"))
    )
