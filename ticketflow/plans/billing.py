"""The billing run, and the stored monthly summary of tickets and fees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.calendar import with_event_fields
from ticketflow.functions.fees import fee
from ticketflow.operators import billing, quality
from ticketflow.operators.quality import DEFAULT_AS_OF
from ticketflow.operators.report import ticket_changes
from ticketflow.operators.versions import latest_per_key, latest_ticket_versions
from ticketflow.plans.workspace import new_work_dir, write_tables
from ticketflow.sources.landing import landed_tickets
from ticketflow.sources.tables import load_table


def run_billing(tickets: DataFrame, registrations: DataFrame, people: DataFrame, out_dir: str,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Charge each ticket once, in its latest version, and return all tickets with their status.

    ``out_dir/charges`` gets the charged tickets, ``out_dir/not_charged`` the
    others with the reason; both are split off one written result.
    """
    spark = tickets.sparkSession
    decided = billing.charges(latest_ticket_versions(tickets), registrations, people, quality.ticket_rules(as_of))
    decided.write.parquet(f"{out_dir}/decided")
    decided = spark.read.schema(decided.schema).parquet(f"{out_dir}/decided")
    write_tables({
        f"{out_dir}/charges": decided.where("status = 'charged'"),
        f"{out_dir}/not_charged": decided.where("status <> 'charged'").select("id", "license_plate", "status"),
    })
    return decided


def charge_tickets_to_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket once, charged to whoever had the plate registered that day, or with the reason why not."""
    return run_billing(
        load_table(spark, tables_dir, "tickets"), load_table(spark, tables_dir, "registrations"),
        load_table(spark, tables_dir, "people"), new_work_dir(spark, "billing"),
    )


# ------------------------------------------------------------ monthly summary

# A refresh adds rows for changed months only; of each month the row with the highest version holds.
SUMMARY = "year int, month int, ticket_count bigint, total_fees bigint, version int"


def _monthly(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Valid tickets and their fees per month, each ticket counted ``change`` times."""
    valid = with_event_fields(quality.valid_tickets(tickets, quality.ticket_rules(as_of), keep_event_fields=True))
    return valid.groupBy(F.col("event_year").alias("year"), F.col("event_month").alias("month")).agg(
        F.sum("change").cast("long").alias("ticket_count"), F.sum(fee() * F.col("change")).cast("long").alias("total_fees")
    )


def store_summary(tickets: DataFrame, summary_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Store the summary of tickets in one version each, as version 0."""
    summary = _monthly(tickets.withColumn("change", F.lit(1)), as_of).withColumn("version", F.lit(0))
    summary.coalesce(1).write.parquet(summary_dir)  # a row per month


def read_monthly_summary(spark: SparkSession, summary_dir: str, before: int | None = None) -> DataFrame:
    """The stored summary, or what it was before that version: the latest row of each month."""
    stored = spark.read.schema(SUMMARY).parquet(summary_dir)
    if before is not None:
        stored = stored.where(F.col("version") < before)
    return latest_per_key(stored.withColumn("_month", F.struct("year", "month")), "_month", ["version"]).drop("_month")


def refresh_summary(tickets: DataFrame, new_tickets: DataFrame, summary_dir: str, changes_dir: str, version: int,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bring the summary of ``tickets`` up to date with landed ones and return every month, old beside new.

    Only the ids that landed are looked up in ``tickets``: their superseded versions are
    taken out of the months and the new ones added. Months whose count or fees changed
    get a new row under ``version``, the next number; what is stored of the others stays
    as it is. A refresh that failed can be run again with the same number. The
    comparison is kept in ``changes_dir``, a new folder.
    """
    spark = tickets.sparkSession
    before = read_monthly_summary(spark, summary_dir, version).select(
        "year", "month", "ticket_count", "total_fees", F.col("ticket_count").alias("previous_count"), F.col("total_fees").alias("previous_fees")
    )
    changes = _monthly(ticket_changes(tickets, new_tickets), as_of)
    # Both sides are added up per month, which also lines up the months without a readable time.
    sides = before.unionByName(changes, allowMissingColumns=True)
    compared = sides.groupBy("year", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in before.columns[2:]])
    compared = compared.withColumn("changed", F.expr("ticket_count <> previous_count OR total_fees <> previous_fees"))
    compared.write.parquet(changes_dir)
    compared = spark.read.schema(compared.schema).parquet(changes_dir)
    rows = compared.where("changed").select("year", "month", "ticket_count", "total_fees", F.lit(version).alias("version"))
    rows.coalesce(1).write.mode("append").parquet(summary_dir)  # a row per month
    return compared.where("ticket_count > 0 OR previous_count > 0")


def refresh_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary of the stored tickets, refreshed after the landed ticket files."""
    out = new_work_dir(spark, "monthly_summary")
    tickets = load_table(spark, tables_dir, "tickets")
    store_summary(latest_ticket_versions(tickets), f"{out}/summary")
    new = landed_tickets(load_table(spark, tables_dir, "landing_files"))
    return refresh_summary(tickets, new, f"{out}/summary", f"{out}/refresh", version=1)
