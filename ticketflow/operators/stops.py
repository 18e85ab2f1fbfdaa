"""Stops that were stored as several tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.operators import quality
from ticketflow.operators.versions import latest_ticket_versions

#: Length of ``yyyy-MM-dd HH:mm:ss``; shorter readable time texts are bare dates.
TIMED_TEXT = 19


def double_ticketed_stops(
    tickets: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=10), rules: list[quality.Rule] | None = None
) -> DataFrame:
    """Stops with two or more tickets: ``license_plate, first_time, last_time, ticket_count, ticket_ids``.

    A valid ticket with a time of day belongs to the same stop as the plate's ticket
    before it if it comes at most ``max_gap`` later. Each ticket id counts once, in
    its latest version.

    Tickets are first gathered per plate and time slot of length ``max_gap``, which
    always belong together. So the window that ties slots to stops sees a plate's
    slots, whose number is bounded by the time span, however many tickets it has.
    """
    gap = int(max_gap.total_seconds())
    valid = quality.valid_tickets(latest_ticket_versions(tickets), rules, keep_event_fields=True)
    timed = valid.where((F.col("event_time").isNotNull()) & (F.length("ticket_time") == TIMED_TEXT))
    slots = timed.groupBy("license_plate", F.floor(F.unix_seconds("event_time") / gap).alias("slot")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.collect_list("id").alias("ids")
    )
    in_order = Window.partitionBy("license_plate").orderBy("slot")
    since = F.unix_seconds("first_time") - F.unix_seconds(F.lag("last_time").over(in_order))
    begun = slots.withColumn("begins", F.coalesce(since > gap, F.lit(True)).cast("int"))
    stops = begun.withColumn("stop", F.sum("begins").over(in_order)).groupBy("license_plate", "stop").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sort_array(F.flatten(F.collect_list("ids"))).alias("ticket_ids"),
    )
    counted = stops.withColumn("ticket_count", F.size("ticket_ids").cast("long")).where("ticket_count > 1")
    return counted.select("license_plate", "first_time", "last_time", "ticket_count", "ticket_ids")
