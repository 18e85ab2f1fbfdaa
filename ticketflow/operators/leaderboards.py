"""Officer workload counts and rankings.

Each valid ticket pairs with every officer row whose id equals its
``officer_id``: a person stored twice counts the ticket twice, and people are
never merged by name. Tickets are counted per officer id first (partial
aggregation, so the officer holding a tenth of all tickets is one row per
task), and only those counts are joined to the officer rows. The join then
moves one row per officer id instead of one per ticket, and the final sum over
pairs gives exactly the per-pair counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.calendar import event_fields, with_event_fields
from ticketflow.operators.integrity import officers
from ticketflow.operators.ranking import rank_by_value, top_k

OFFICER_KEY = ["officer_id", "first_name", "last_name"]


def officer_rows(people: DataFrame) -> DataFrame:
    """(officer_id, first_name, last_name) of every officer row, repeats kept."""
    return officers(people).select(F.col("id").alias("officer_id"), "first_name", "last_name")


def officer_multiplicity(people: DataFrame) -> DataFrame:
    """(officer_id, _mult): how many officer rows carry each id."""
    return officer_rows(people).groupBy("officer_id").agg(F.count(F.lit(1)).alias("_mult"))


def tickets_per_officer(valid: DataFrame, people: DataFrame) -> DataFrame:
    """Valid tickets per (officer_id, first_name, last_name) of officer rows."""
    per_id = valid.groupBy("officer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.join(officer_rows(people), "officer_id")
        .groupBy(*OFFICER_KEY)
        .agg(F.sum("_n").alias("ticket_count"))
    )


def top_officer(counts: DataFrame, k: int = 1) -> DataFrame:
    """The officer group with the most tickets; ties to the smallest id, then names."""
    return top_k(
        counts, k,
        [F.desc("ticket_count"), F.asc_nulls_first("officer_id"),
         F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name")],
    )


def officer_ranking(counts: DataFrame) -> DataFrame:
    """Every officer group with ``rank``; ties share a rank."""
    return rank_by_value(counts, "ticket_count")


def officer_year_counts(valid: DataFrame, people: DataFrame) -> DataFrame:
    """(year, officer_id, ticket_count) pairs per event year, officer ids of officer rows only."""
    valid = with_event_fields(valid)
    ev = event_fields()
    per_id = (
        valid.select("officer_id", ev.year.alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("year", "officer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_id.join(officer_multiplicity(people), "officer_id").select(
        "year", "officer_id", (F.col("_n") * F.col("_mult")).alias("ticket_count")
    )


def top_officer_per_year(valid: DataFrame, people: DataFrame) -> DataFrame:
    """For each event year, the officer id with the most pairs; ties to the smallest id.

    The winner is picked by ``min`` over (negated count, id) per year, an
    aggregate rather than a window.
    """
    counts = officer_year_counts(valid, people)
    best = counts.groupBy("year").agg(
        F.min(F.struct((-F.col("ticket_count")).alias("neg"), F.col("officer_id"))).alias("_b")
    )
    return best.select(
        "year", F.col("_b.officer_id").alias("officer_id"), (-F.col("_b.neg")).alias("ticket_count")
    )


def officer_monthly_counts(valid: DataFrame, people: DataFrame) -> DataFrame:
    """Pairs per (officer_id, year, month); null year and month for unreadable times."""
    valid = with_event_fields(valid)
    ev = event_fields()
    per_id = (
        valid.select("officer_id", ev.year.alias("year"), ev.month.alias("month"))
        .groupBy("officer_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_id.join(officer_multiplicity(people), "officer_id").select(
        "officer_id", "year", "month", (F.col("_n") * F.col("_mult")).alias("ticket_count")
    )


def officer_zone_mix(valid: DataFrame, people: DataFrame) -> DataFrame:
    """Per officer id, pairs split by school-zone and work-zone combination."""
    s, w = F.col("school_zone_ind"), F.col("work_zone_ind")
    per_id = valid.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s & ~w).alias("school_only"),
        F.count_if(~s & w).alias("work_only"),
        F.count_if(s & w).alias("both_zones"),
        F.count_if(~s & ~w).alias("no_zone"),
    )
    parts = ["total", "school_only", "work_only", "both_zones", "no_zone"]
    return per_id.join(officer_multiplicity(people), "officer_id").select(
        "officer_id", *[(F.col(p) * F.col("_mult")).alias(p) for p in parts]
    )


def plate_concentration(valid: DataFrame) -> DataFrame:
    """Per ``officer_id``, its tickets, its most-ticketed plate and that plate's share.

    Tickets are counted per officer and plate first; ties go to the plate lowest by
    code point.
    """
    pairs = valid.groupBy("officer_id", "license_plate").agg(F.count(F.lit(1)).alias("n"))
    # The smallest of (-n, plate) has the largest count.
    top = F.min(F.struct((-F.col("n")).alias("less"), "license_plate")).alias("top")
    sums = pairs.groupBy("officer_id").agg(F.sum("n").alias("ticket_count"), top)
    return sums.select(
        "officer_id",
        "ticket_count",
        F.col("top.license_plate").alias("top_plate"),
        (-F.col("top.less")).alias("top_plate_tickets"),
        (-F.col("top.less") / F.col("ticket_count")).alias("top_plate_share"),
    )
