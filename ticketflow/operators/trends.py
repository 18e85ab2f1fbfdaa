"""Calendar trends of valid tickets.

All trends are grouped counts over the event time read from the ticket time
text (see ``ticketflow.functions.calendar``). Tickets whose time cannot be read
form one group with null calendar parts, so every trend sums to the number of
valid tickets; periods with no tickets are absent, not zero.

The coarser trends are rolled up from one count per (year, month), a partial
aggregate of at most a few hundred groups, so the ticket rows are scanned and
shuffled once however many levels are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.calendar import MONTH_NAMES, event_fields, name_of, with_event_fields
from ticketflow.functions.numeric import percent
from ticketflow.operators.ranking import top_k


def calendar_parts(tickets: DataFrame) -> DataFrame:
    """Every ticket row with event time, year, month, year-month key and month name."""
    tickets = with_event_fields(tickets)
    ev = event_fields()
    return tickets.select(
        "id",
        "ticket_time",
        ev.ts.alias("event_time"),
        ev.year.alias("year"),
        ev.month.alias("month"),
        ev.year_month.alias("year_month"),
        ev.month_name.alias("month_name"),
    )


def monthly_counts(valid: DataFrame) -> DataFrame:
    """(year, month, ticket_count); one null group for unreadable times."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return (
        valid.select(ev.year.alias("year"), ev.month.alias("month"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )


def year_month_trend(valid: DataFrame) -> DataFrame:
    """Valid tickets per (year, month), in calendar order with the null group first."""
    return monthly_counts(valid).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def yearly_trend(valid: DataFrame) -> DataFrame:
    """Valid tickets per event year; null year for unreadable times."""
    return (
        monthly_counts(valid)
        .groupBy("year")
        .agg(F.sum("ticket_count").alias("ticket_count"))
        .orderBy(F.asc_nulls_first("year"))
    )


def month_of_year_trend(valid: DataFrame) -> DataFrame:
    """Valid tickets per month of the year, pooled over all years (seasonality)."""
    return (
        monthly_counts(valid)
        .groupBy(F.col("month").alias("month_num"))
        .agg(F.sum("ticket_count").alias("ticket_count"))
        .select(name_of(MONTH_NAMES, F.col("month_num")).alias("month"), "month_num", "ticket_count")
        .orderBy(F.asc_nulls_first("month_num"))
    )


def top_months(valid: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` (year, month) groups with the most valid tickets.

    Ties go to the earlier year, then month, with the null group first.
    """
    counts = monthly_counts(valid).select(
        F.concat(F.col("year").cast("string"), F.col("month").cast("string")).alias("year_month"),
        "year", "month", "ticket_count",
    )
    return top_k(
        counts, k, [F.desc("ticket_count"), F.asc_nulls_first("year"), F.asc_nulls_first("month")]
    )


def _change(counts: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Each period's count against the period before, in one pass without a join.

    Every period row is emitted twice: as itself and, shifted one period on,
    as the previous count of the next period. One aggregate on the period
    position then lines each count up with its predecessor; rows that exist
    only as a shifted copy are dropped.
    """
    shifted = counts.select(
        *keys, period, "ticket_count",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"),
    )
    lined = shifted.groupBy((F.col(period) + F.col("_shift")).alias(period)).agg(
        *[F.max(F.when(F.col("_shift") == 0, F.col(k))).alias(k) for k in keys],
        F.max(F.when(F.col("_shift") == 0, F.col("ticket_count"))).alias("ticket_count"),
        F.max(F.when(F.col("_shift") == 1, F.col("ticket_count"))).alias("prev_count"),
    )
    change = F.col("ticket_count") - F.col("prev_count")
    return lined.filter(F.col("ticket_count").isNotNull()).select(
        *keys, "ticket_count", "prev_count",
        change.alias("change"),
        percent(change, F.col("prev_count")).alias("change_pct"),
    )


def yearly_change(valid: DataFrame) -> DataFrame:
    """Each event year's count against the year before's (null when that year has none)."""
    yearly = (
        monthly_counts(valid)
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("ticket_count").alias("ticket_count"))
        .withColumn("_pos", F.col("year"))
    )
    return _change(yearly, ["year"], "_pos")


def monthly_change(valid: DataFrame) -> DataFrame:
    """Each month's count against the preceding calendar month's.

    January follows December of the year before: periods are positions on a
    continuous month axis.
    """
    monthly = (
        monthly_counts(valid)
        .filter(F.col("year").isNotNull())
        .withColumn("_pos", F.col("year") * 12 + F.col("month") - 1)
    )
    return _change(monthly, ["year", "month"], "_pos")


def trend_rollup(valid: DataFrame) -> DataFrame:
    """Counts per (year, month), per year and overall, in one result with a ``level`` column.

    ``rollup`` would mark a subtotal with a null year, which collides with the
    group of unreadable times; explicit levels keep the two apart.
    """
    monthly = monthly_counts(valid)
    by_month = monthly.select(F.lit("year_month").alias("level"), "year", "month", "ticket_count")
    by_year = (
        monthly.groupBy("year")
        .agg(F.sum("ticket_count").alias("ticket_count"))
        .select(F.lit("year").alias("level"), "year", F.lit(None).cast("int").alias("month"), "ticket_count")
    )
    total = monthly.agg(F.coalesce(F.sum("ticket_count"), F.lit(0)).cast("long").alias("ticket_count")).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        "ticket_count",
    )
    return by_month.unionByName(by_year).unionByName(total)


def daily_ticket_counts(valid: DataFrame) -> DataFrame:
    """Valid tickets per UTC calendar date; one null row for unreadable times."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return (
        valid.select(ev.date.alias("ticket_date"))
        .groupBy("ticket_date")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )


def hour_of_day_profile(valid: DataFrame) -> DataFrame:
    """Valid tickets per hour 0-23 (date-only times count at hour 0)."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return valid.select(ev.hour.alias("hour")).groupBy("hour").agg(F.count(F.lit(1)).alias("ticket_count"))


def weekday_profile(valid: DataFrame) -> DataFrame:
    """Valid tickets per ISO weekday, 1 (Mon) to 7 (Sun)."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return (
        valid.select(ev.weekday_num.alias("weekday_num"), ev.weekday_name.alias("weekday"))
        .groupBy("weekday_num", "weekday")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )


def speed_histogram(valid: DataFrame) -> DataFrame:
    """Valid tickets per (speed_limit, recorded_mph_over_limit), a null reading as its own value."""
    return valid.groupBy("speed_limit", "recorded_mph_over_limit").agg(F.count(F.lit(1)).alias("ticket_count"))
