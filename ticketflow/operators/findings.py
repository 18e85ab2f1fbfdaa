"""Findings in the monthly ticket counts: months of the year that peak, and jumps to another level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.calendar import event_fields, with_event_fields

#: How far counts must lie from what is expected, in units of what chance alone would make them differ.
LEAST_STRENGTH = 4


def monthly_series(valid: DataFrame) -> DataFrame:
    """Tickets per month, overall (null ``officer_id``) and per officer: ``officer_id, at, n, first, last``.

    ``at`` counts months from year 0. A series runs from its first to its last
    month with tickets, and months without any in between count 0.
    """
    ev = event_fields()
    at = (ev.year * 12 + ev.month - 1).cast("int")
    counts = with_event_fields(valid).where("event_time IS NOT NULL").groupBy("officer_id", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where("officer_id IS NOT NULL").union(
        counts.groupBy(F.lit(None).cast("string").alias("officer_id"), "at").agg(F.sum("n").alias("n"))
    )
    spans = counts.groupBy("officer_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    months = spans.select("officer_id", F.explode(F.sequence("first", "last")).alias("at"), F.lit(0).cast("long").alias("n"))
    whole = Window.partitionBy("officer_id")
    filled = counts.union(months).groupBy("officer_id", "at").agg(F.sum("n").alias("n"))
    return filled.withColumn("first", F.min("at").over(whole)).withColumn("last", F.max("at").over(whole))


def _strength(tickets: Column, expected: Column) -> Column:
    both = tickets + expected
    return F.when(both > 0, F.abs(tickets - expected) / F.sqrt(both)).otherwise(0.0)


def peak_months(series: DataFrame) -> DataFrame:
    """Months of the year with at least a fifth more tickets than a twelfth of the year, over the series' whole years."""
    january = F.col("at") - F.col("at") % 12
    years = series.where((january >= F.col("first")) & (january + 11 <= F.col("last")))
    months = years.groupBy("officer_id", (F.col("at") % 12 + 1).alias("month")).agg(F.sum("n").alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy("officer_id"))
    found = months.withColumn("total", total).withColumn("expected", F.col("total") / 12)
    found = found.where((F.col("tickets") * 10 >= F.col("total")) & (_strength(F.col("tickets"), F.col("expected")) > LEAST_STRENGTH))
    return found.select("officer_id", F.lit("peak").alias("kind"), F.lit(None).cast("int").alias("year"), "month", "tickets", "expected")


def jumps(series: DataFrame) -> DataFrame:
    """Months from which a year's tickets lie at least a fifth above or below those of the year before.

    Of months less than a year apart only the strongest jump counts, the earliest among equals.
    """
    ordered = Window.partitionBy("officer_id").orderBy("at")
    inside = (F.col("at") - 12 >= F.col("first")) & (F.col("at") + 11 <= F.col("last"))
    sums = series.select(
        "officer_id",
        "at",
        F.when(inside, F.sum("n").over(ordered.rowsBetween(0, 11))).alias("tickets"),
        F.when(inside, F.sum("n").over(ordered.rowsBetween(-12, -1))).alias("before"),
    )
    sums = sums.where("tickets IS NOT NULL").withColumn("strength", _strength(F.col("tickets"), F.col("before")))
    earlier = F.coalesce(F.max("strength").over(ordered.rowsBetween(-11, -1)), F.lit(-1.0))
    later = F.coalesce(F.max("strength").over(ordered.rowsBetween(1, 11)), F.lit(-1.0))
    found = sums.withColumn("strongest", (F.col("strength") > earlier) & (F.col("strength") >= later))
    far = F.abs(F.col("tickets") - F.col("before")) * 5 >= F.col("before")
    return found.where(F.col("strongest") & far & (F.col("strength") > LEAST_STRENGTH)).select(
        "officer_id", F.lit("jump").alias("kind"), F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).alias("month"), "tickets", F.col("before").cast("double").alias("expected"),
    )


def trend_findings(valid: DataFrame) -> DataFrame:
    """Peaks and jumps, overall and per officer: ``officer_id, kind, year, month, tickets, expected``."""
    series = monthly_series(valid)
    return peak_months(series).union(jumps(series))
