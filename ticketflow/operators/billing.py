"""Charging tickets to whoever had the plate registered on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.calendar import utc_date
from ticketflow.functions.fees import fee
from ticketflow.operators import quality


def registration_periods(registrations: DataFrame) -> DataFrame:
    """``license_plate, registration_id, person_id, first_day, next_day``: when each registration was in force.

    A registration holds until the plate's next one (``next_day`` is null for the
    last). Of several on one day the greatest ``registration_id`` counts, and
    undated ones never hold. The window of a plate sees one row per day at most.
    """
    per_day = (
        registrations.where("registered_on IS NOT NULL")
        .groupBy("license_plate", F.col("registered_on").alias("first_day"))
        .agg(F.max(F.struct("registration_id", "person_id")).alias("_r"))
    )
    following = F.lead("first_day").over(Window.partitionBy("license_plate").orderBy("first_day"))
    return per_day.select("license_plate", "_r.*", "first_day", following.alias("next_day"))


def charges(
    tickets: DataFrame, registrations: DataFrame, people: DataFrame, rules: list[quality.Rule] | None = None
) -> DataFrame:
    """Each ticket with its ``status`` and, if it can be charged, the registration, person and fee.

    ``status`` is the first that applies: ``invalid`` (a rule fires), ``no_time``,
    ``unregistered`` (no registration in force that day), ``unknown_owner`` (no
    person named, or one missing from ``people``) or ``charged``. Give each ticket
    in one version only, or it is charged more than once.
    """
    known = people.where("id IS NOT NULL").select(F.col("id").alias("person_id")).distinct()
    periods = registration_periods(registrations).join(known.withColumn("_known", F.lit(True)), "person_id", "left")
    t = quality.validate(tickets, rules, keep_event_fields=True).select(
        "id", "license_plate", "is_valid", "event_time", utc_date("event_time").alias("_day"), fee().alias("_fee")
    )
    p = periods.withColumnRenamed("license_plate", "_plate")
    in_force = (
        (F.col("license_plate") == F.col("_plate"))
        & (F.col("_day") >= F.col("first_day"))
        & (F.col("next_day").isNull() | (F.col("_day") < F.col("next_day")))
    )
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("registration_id").isNull(), "unregistered")
        .when(F.col("_known").isNull(), "unknown_owner")
        .otherwise("charged")
    )
    charged = F.col("status") == "charged"
    return t.join(p, in_force, "left").withColumn("status", status).select(
        "id", "license_plate", "status",
        F.when(charged, F.col("registration_id")).alias("registration_id"),
        F.when(charged, F.col("person_id")).alias("person_id"),
        F.when(charged, F.col("_fee")).alias("fee"),
    )
