"""Pricing tickets and totalling fees per owner, plate, zone and month.

A ticket's fee goes to the registered owner of its vehicle: each valid ticket
pairs with every vehicle-register row of its plate and every people row of
that vehicle's owner, so repeated register rows multiply pairs, and tickets
with an unknown plate or owner drop out. "Paid" means assessed; there is no
payment data.

Totals are built bottom-up: fees are summed per plate on the ticket side
(partial aggregation collapses a hot plate before the shuffle), the per-plate
sums are joined to the register, and summed again per owner. The joins then
carry one row per plate rather than one per ticket, and the result equals the
per-pair sums exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.calendar import event_fields, utc_date, with_event_fields
from ticketflow.functions.fees import DEFAULT_FEES, FeeSchedule, fee
from ticketflow.operators.ranking import rank_by_value, top_k

OWNER_KEY = ["person_id", "first_name", "last_name"]


def ticket_fees(tickets: DataFrame, schedule: FeeSchedule = DEFAULT_FEES) -> DataFrame:
    """Every ticket row with its fee; one row per input row."""
    return tickets.select(
        "id", "license_plate", "school_zone_ind", "work_zone_ind", fee(schedule=schedule).alias("fee")
    )


def owners_by_plate(automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """(license_plate, person_id, first_name, last_name) for every register pair.

    The two registers are joined to each other first, so that a ticket needs
    one join, not two, to find its owners.
    """
    autos = automobiles.select("license_plate", "person_id").filter(
        F.col("license_plate").isNotNull() & F.col("person_id").isNotNull()
    )
    owners = people.select(F.col("id").alias("person_id"), "first_name", "last_name")
    return autos.join(owners, "person_id").select("license_plate", *OWNER_KEY)


def tickets_with_owner(valid: DataFrame, automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """One row per (valid ticket, register row, people row) pair, with the fee.

    This join is at ticket grain by definition. A plate holding many tickets
    makes one join key large; adaptive execution splits such a skewed
    partition, and the register side is broadcast only when its measured size
    is under the broadcast threshold.
    """
    t = valid.select("id", "license_plate", "school_zone_ind", "work_zone_ind", fee().alias("fee"))
    return t.join(owners_by_plate(automobiles, people), "license_plate").select(
        "id", "license_plate", "school_zone_ind", "work_zone_ind", *OWNER_KEY, "fee"
    )


def fees_per_owner(valid: DataFrame, automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """Total fees and pair count per (person_id, first_name, last_name)."""
    per_plate = valid.groupBy("license_plate").agg(
        F.sum(fee()).alias("_fees"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per_plate.join(owners_by_plate(automobiles, people), "license_plate")
        .groupBy(*OWNER_KEY)
        .agg(F.sum("_fees").cast("long").alias("total_fees_paid"), F.sum("_n").alias("number_of_tickets"))
    )


def top_payers(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` owners with the highest fees; ties by person id, then names."""
    return top_k(
        totals, k,
        [F.desc("total_fees_paid"), F.asc_nulls_first("person_id"),
         F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name")],
    )


def payer_ranking(totals: DataFrame) -> DataFrame:
    """Every owner with ``rank`` by total fees; ties share a rank."""
    return rank_by_value(totals, "total_fees_paid")


def fees_by_zone(valid: DataFrame) -> DataFrame:
    """Valid tickets and fees per (school_zone_ind, work_zone_ind) combination."""
    return (
        valid.groupBy("school_zone_ind", "work_zone_ind")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .select(
            "school_zone_ind", "work_zone_ind", fee().alias("fee"), "ticket_count",
            (fee().cast("long") * F.col("ticket_count")).alias("total_fees"),
        )
    )


def fees_per_vehicle(valid: DataFrame, automobiles: DataFrame) -> DataFrame:
    """Valid tickets and fees per plate as stored, flagging unregistered plates."""
    per_plate = valid.groupBy("license_plate").agg(
        F.count(F.lit(1)).alias("ticket_count"), F.sum(fee()).cast("long").alias("total_fees")
    )
    registered = (
        automobiles.select("license_plate")
        .filter(F.col("license_plate").isNotNull())
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    return per_plate.join(registered, "license_plate", "left").select(
        "license_plate", "ticket_count", "total_fees", F.coalesce("registered", F.lit(False)).alias("registered")
    )


def fees_by_month(valid: DataFrame) -> DataFrame:
    """Valid tickets and fees per (year, month); one null group for unreadable times."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return (
        valid.select(ev.year.alias("year"), ev.month.alias("month"), fee().alias("fee"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("ticket_count"), F.sum("fee").cast("long").alias("total_fees"))
    )


def cumulative_fees_per_owner(valid: DataFrame, automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """Per owner id, fees per month and their running total in calendar order.

    Fees are summed per (plate, month) before joining the registers. The
    running total is a window per owner over that owner's months only, so a
    window partition holds at most one row per month.
    """
    valid = with_event_fields(valid)
    ev = event_fields()
    per_plate_month = (
        valid.select("license_plate", ev.year.alias("year"), ev.month.alias("month"), fee().alias("fee"))
        .filter(F.col("year").isNotNull())
        .groupBy("license_plate", "year", "month")
        .agg(F.sum("fee").alias("_fees"))
    )
    owner_rows = (
        people.groupBy(F.col("id").alias("person_id")).agg(F.count(F.lit(1)).alias("_mult"))
    )
    autos = automobiles.select("license_plate", "person_id").filter(
        F.col("license_plate").isNotNull() & F.col("person_id").isNotNull()
    )
    monthly = (
        per_plate_month.join(autos, "license_plate")
        .join(owner_rows, "person_id")
        .groupBy("person_id", "year", "month")
        .agg(F.sum(F.col("_fees") * F.col("_mult")).cast("long").alias("monthly_fees"))
    )
    running = Window.partitionBy("person_id").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative_fees", F.sum("monthly_fees").over(running).cast("long"))


def repeat_offender_plates(valid: DataFrame, min_tickets: int = 10) -> DataFrame:
    """Plates with at least ``min_tickets`` valid tickets, with first and last event times."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return (
        valid.select("license_plate", ev.ts.alias("event_time"))
        .groupBy("license_plate")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .filter(F.col("ticket_count") >= min_tickets)
    )


def minor_owner_tickets(valid: DataFrame, automobiles: DataFrame, people: DataFrame, adult_age: int = 18) -> DataFrame:
    """Tickets of owners younger than ``adult_age`` on the ticket's day; a negative age is a birth after the ticket.

    Tickets meet only owners who could have been minors at any of them: those
    born less than ``adult_age`` years before the first ticket, or later.
    """
    earliest = with_event_fields(valid).agg(F.min("event_time")).scalar()
    latest_adult = F.date_sub(F.add_months(utc_date(earliest), -12 * adult_age), 1)
    born = people.where(F.col("date_of_birth") >= latest_adult).select(
        F.col("id").alias("person_id"), "first_name", "last_name", "date_of_birth"
    )
    owners = automobiles.select("license_plate", "person_id").join(born, "person_id")
    ev = event_fields()
    later = F.struct(ev.month, ev.day) < F.struct(F.month("date_of_birth"), F.dayofmonth("date_of_birth"))
    tickets = with_event_fields(valid).where("event_time IS NOT NULL").withColumn("fee", fee())
    aged = tickets.join(owners, "license_plate").withColumn("age", ev.year - F.year("date_of_birth") - later.cast("int"))
    return aged.where(F.col("age") < adult_age).select(
        "id", "license_plate", "event_time", *OWNER_KEY, "date_of_birth", "age", "fee"
    )


def fees_by_registration(valid: DataFrame, registrations: DataFrame) -> DataFrame:
    """Tickets and fees per registration of every plate that had two or more owners.

    A ticket falls to the plate's latest registration on or before its UTC date,
    ties to the greatest ``registration_id``. Tickets are summed per plate and day
    before they meet the registrations, and only plates with several owners take part.
    """
    owned = registrations.groupBy("license_plate").agg(F.countDistinct("person_id").alias("owners"))
    several = registrations.join(owned.where("owners > 1").select("license_plate"), "license_plate")
    days = (
        with_event_fields(valid).where("event_time IS NOT NULL")
        .groupBy("license_plate", utc_date("event_time").alias("day"))
        .agg(F.sum(fee()).alias("fees"), F.count(F.lit(1)).alias("n"))
    )
    in_force = F.max(F.struct("registered_on", "registration_id"))["registration_id"].alias("registration_id")
    charged = (
        days.join(several.select("license_plate", "registered_on", "registration_id"), "license_plate")
        .where("registered_on <= day")
        .groupBy("license_plate", "day", "fees", "n")
        .agg(in_force)
        .groupBy("registration_id")
        .agg(F.sum("n").alias("n"), F.sum("fees").alias("fees"))
    )
    return several.join(charged, "registration_id", "left").select(
        "registration_id", "license_plate", "person_id", "registered_on",
        F.coalesce("n", F.lit(0)).cast("long").alias("ticket_count"),
        F.coalesce("fees", F.lit(0)).cast("long").alias("total_fees"),
    )
