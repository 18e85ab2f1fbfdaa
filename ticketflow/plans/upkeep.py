"""Jobs that keep stored results up to date: the ticket report, the table profile and the registration history.

Each refresh works on what is new. The library functions take the folder of the
stored result; the jobs at the end of each part run them over a folder of tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.calendar import utc_date
from ticketflow.operators import quality, report
from ticketflow.operators.ownership import ownership_periods
from ticketflow.operators.quality import DEFAULT_AS_OF
from ticketflow.operators.running_profile import DAY_PROFILE, profile_days, profile_to_date
from ticketflow.operators.versions import latest_per_key, latest_ticket_versions
from ticketflow.plans.workspace import new_work_dir
from ticketflow.sources import landing as landed
from ticketflow.sources.tables import load_table, load_tables

# ------------------------------------------------------------ the report's totals

TOTALS = "question string, id string, first_name string, last_name string, year int, month int, value bigint, version int"


def store_totals(tickets: DataFrame, people: DataFrame, automobiles: DataFrame, totals_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Store the totals of all officers, months and owners as version 0, from tickets in one version each."""
    valid = quality.valid_tickets(tickets, quality.ticket_rules(as_of), keep_event_fields=True).withColumn("change", F.lit(1))
    report.totals(valid, people, automobiles).withColumn("version", F.lit(0)).write.parquet(totals_dir)


def read_totals(spark: SparkSession, totals_dir: str, before: int) -> DataFrame:
    """The totals as they were before version ``before``: of each group the latest row."""
    stored = spark.read.schema(TOTALS).parquet(totals_dir).where(F.col("version") < before)
    return latest_per_key(stored.withColumn("_group", F.struct(*report.GROUP)), "_group", ["version"]).drop("_group")


def refresh_answers(
    tickets: DataFrame, new_tickets: DataFrame, people: DataFrame, automobiles: DataFrame,
    totals_dir: str, changes_dir: str, version: int, as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Bring the stored totals up to date with landed tickets and answer the three questions.

    ``tickets`` are those the stored totals were made from. Superseded versions are taken
    out of the totals and new ones added; only groups whose total changes get a new row,
    under ``version``, the next number. A refresh that failed can be run again with the
    same number, since it reads earlier versions only. ``changes_dir`` is a new folder
    and keeps every group's value beside its previous one.
    """
    spark = tickets.sparkSession
    changes = quality.valid_tickets(report.ticket_changes(tickets, new_tickets), quality.ticket_rules(as_of), keep_event_fields=True)
    sides = report.totals(changes, people, automobiles).withColumn("previous_value", F.lit(0)).unionByName(
        read_totals(spark, totals_dir, version).drop("version").withColumn("previous_value", F.col("value"))
    )
    compared = sides.groupBy(*report.GROUP).agg(F.sum("value").alias("value"), F.sum("previous_value").alias("previous_value"))
    compared.write.parquet(changes_dir)
    compared = spark.read.schema(compared.schema).parquet(changes_dir)
    changed = compared.where("value <> previous_value").drop("previous_value").withColumn("version", F.lit(version))
    changed.write.mode("append").parquet(totals_dir)
    return report.answers_from_totals(compared)


def refresh_ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answers on top officer, months and payers after the landed ticket files, beside the values before."""
    out = new_work_dir(spark, "report_totals")
    t = load_tables(spark, tables_dir)
    store_totals(latest_ticket_versions(t.tickets), t.people, t.automobiles, f"{out}/totals")
    new = landed.landed_tickets(load_table(spark, tables_dir, "landing_files"))
    return refresh_answers(t.tickets, new, t.people, t.automobiles, f"{out}/totals", f"{out}/changes", version=1)


# ------------------------------------------------------------ the running profile


def profile_new_days(tickets: DataFrame, profile_dir: str, first: bool = False) -> DataFrame:
    """Profile the load days after the last stored one and return the profile up to each day.

    Only tickets of the new days are read. Call it when a day's loads are complete: tickets
    that are added to a day already profiled are not seen. With ``first`` nothing is stored yet.
    """
    spark = tickets.sparkSession
    if not first:
        last = spark.read.schema(DAY_PROFILE).parquet(profile_dir).agg(F.unix_date(F.max("load_date")).alias("d")).first()["d"]
        if last is not None:
            tickets = tickets.where(F.col("loaded_at") >= F.timestamp_seconds(F.lit((last + 1) * 86400)))
    days = profile_days(tickets, utc_date("loaded_at"))
    days.write.mode("append").parquet(profile_dir)
    return profile_to_date(spark.read.schema(DAY_PROFILE).parquet(profile_dir))


def running_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of the ticket table up to each load day, merged from one stored profile per day."""
    return profile_new_days(load_table(spark, tables_dir, "tickets"), new_work_dir(spark, "day_profiles"), first=True)


# ------------------------------------------------------------ the registration history


def extend_registration_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated registration history with the landed vehicle files entered, written as a table."""
    out = new_work_dir(spark, "registration_history")
    files = landed._of_kind(landed.first_deliveries(load_table(spark, tables_dir, "landing_files")), landed.AUTOMOBILE_FILES)
    history = ownership_periods(load_table(spark, tables_dir, "registrations"), landed.automobile_records(files))
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)
