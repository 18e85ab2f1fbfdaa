"""Publishing each month's tickets and fees once, when the month closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketflow.functions.calendar import EVENT_COLUMNS, with_event_fields
from ticketflow.functions.fees import fee
from ticketflow.operators import quality
from ticketflow.operators.quality import DEFAULT_AS_OF

PUBLISHED = "year int, month int, ticket_count bigint, total_fees bigint"
LATE = "id string, license_plate string, officer_id string, loaded_at timestamp, year int, month int, fee int"


def with_closing_time(tickets: DataFrame, grace_days: int, as_of: dt.date) -> DataFrame:
    """Add the calendar fields and ``closes_at``, when the ticket's month closes in UTC.

    Tickets that don't count, being invalid or without a readable time, close when they are loaded.
    Each step is a one-row generator: a plain column would be worked out again, with all
    it rests on, wherever it is used.
    """

    def once(rows: DataFrame, **columns: Column) -> DataFrame:
        kept = [c for c in rows.columns if c not in columns]
        return rows.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))

    counts = quality.passes(quality.ticket_rules(as_of)) & F.col("event_time").isNotNull()
    month_end = F.last_day(F.make_date("event_year", "event_month", F.lit(1)))
    closes = F.timestamp_seconds(F.unix_date(F.date_add(month_end, 1 + grace_days)).cast("long") * 86400)
    fields = with_event_fields(tickets)
    fields = once(fields, **{c: F.col(c) for c in EVENT_COLUMNS})
    return once(once(fields, counts=counts), closes_at=F.when(F.col("counts"), closes).otherwise(F.col("loaded_at")))


def start_month_closing(
    tickets: DataFrame, published_dir: str, late_dir: str, checkpoint_dir: str,
    grace_days: int = 30, as_of: dt.date = DEFAULT_AS_OF,
) -> list[StreamingQuery]:
    """Publish months to ``published_dir`` as they close and write tickets that come later to ``late_dir``.

    Tickets must arrive in the order of ``loaded_at``, which is the stream's clock. Each
    ticket opens a session from its load to its month's closing time. The sessions of one
    month all end at the same moment, so they merge into one, and Spark gives out its
    totals once, when the clock has passed that moment. Both queries process what is there
    and stop; started again with the same checkpoints, they go on where they ended.
    """
    clocked = with_closing_time(tickets.withWatermark("loaded_at", "0 seconds"), grace_days, as_of)
    open_for = F.expr("make_interval(0, 0, 0, 0, 0, 0, CAST(unix_micros(closes_at) - unix_micros(loaded_at) AS DECIMAL(18, 0)) / 1000000)")
    months = (
        clocked.where("loaded_at < closes_at")
        .groupBy(F.session_window("loaded_at", open_for), F.col("event_year").alias("year"), F.col("event_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("ticket_count"), F.sum(fee()).alias("total_fees"))
        .select("year", "month", "ticket_count", "total_fees")
    )
    late = with_closing_time(tickets, grace_days, as_of).where("counts AND loaded_at >= closes_at").select(
        "id", "license_plate", "officer_id", "loaded_at", F.col("event_year").alias("year"), F.col("event_month").alias("month"), fee().alias("fee")
    )

    def start(rows: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
        return writer.option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start()

    return [start(months, published_dir, "months"), start(late, late_dir, "late")]


def read_closed_months(spark: SparkSession, published_dir: str, late_dir: str) -> DataFrame:
    """Every closed month as published, with the number of tickets that came too late for it.

    A month all of whose tickets were late was never published and shows zeros.
    """
    published = spark.read.schema(PUBLISHED).parquet(published_dir).withColumn("late_tickets", F.lit(0))
    late = spark.read.schema(LATE).parquet(late_dir).groupBy("year", "month").agg(F.count(F.lit(1)).alias("late_tickets"))
    both = published.unionByName(late.withColumn("ticket_count", F.lit(0)).withColumn("total_fees", F.lit(0)))
    return both.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in ("ticket_count", "total_fees", "late_tickets")])
