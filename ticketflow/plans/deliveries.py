"""Reports on what each delivery of landed files brought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.calendar import utc_date
from ticketflow.operators import quality
from ticketflow.operators.quality import DEFAULT_AS_OF
from ticketflow.sources import landing as landed
from ticketflow.sources.tables import load_table

KINDS = [kind for kind, _ in landed.KINDS]


def daily_deliveries(landing: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per UTC date of first arrival: rows that each kind of file brought, valid tickets and the kinds that are missing.

    A date is listed even if none of its files has a kind. Files and their
    records are counted in one aggregate, so a missing kind is simply a count of 0.
    """
    files = landed.first_deliveries(landing)
    records = landed.records_by_kind(files)
    tickets = quality.validate(records["tickets"], quality.ticket_rules(as_of))
    found = files.select("first_arrived_at", landed.file_kind().alias("kind"), F.lit(0).alias("rows"), F.lit(0).alias("valid"))
    for kind in KINDS:
        valid = F.col("is_valid").cast("int") if kind == "tickets" else F.lit(0)
        rows = tickets if kind == "tickets" else records[kind]
        found = found.union(rows.select("first_arrived_at", F.lit(kind), F.lit(1), valid))

    def rows_of(kind: str) -> Column:
        return F.count_if((F.col("kind") == kind) & (F.col("rows") == 1)).alias(f"{kind.removesuffix('s')}_rows")

    missing = F.array(*[F.when(F.count_if(F.col("kind") == kind) == 0, F.lit(kind)) for kind in KINDS])
    return found.groupBy(utc_date("first_arrived_at").alias("delivery_date")).agg(
        rows_of("tickets"), F.sum("valid").alias("valid_tickets"), rows_of("people"), rows_of("automobiles"),
        F.array_compact(missing).alias("missing_kinds"),
    )


def daily_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's delivery of landed files brought, and which kinds of file did not come."""
    return daily_deliveries(load_table(spark, tables_dir, "landing_files"))


def loads_by_mode(landing: DataFrame) -> DataFrame:
    """Per file and load mode: how many records ``landing.load_in_mode`` loads, and whether it refuses the file.

    Bodies are parsed once for all modes.
    """
    files = landed.first_deliveries(landing).where(landed.file_kind().isNotNull())
    flags = None
    for rows in landed.records_by_kind(files).values():
        rows = rows.select("file_name", "_fault")
        flags = rows if flags is None else flags.union(rows)
    counts = flags.groupBy("file_name").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_fault").alias("_bad"))
    faulty = (F.coalesce("_bad", F.lit(0)) > 0) | landed.unreadable()
    counted = files.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("_all", F.lit(0)).alias("_all"), F.coalesce("_bad", F.lit(0)).alias("_bad"),
        faulty.alias("_faulty"), F.explode(F.array(*map(F.lit, landed.MODES))).alias("mode"),
    )
    refused = (F.col("mode") == "failfast") & F.col("_faulty")
    dropped = F.when(F.col("mode") == "dropmalformed", F.col("_bad")).otherwise(0)
    loaded = F.when(refused, 0).otherwise(F.col("_all") - dropped).cast("long")
    return counted.select("file_name", "mode", loaded.alias("loaded_records"), refused.alias("refused"))


def load_files_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that each landed file gives when faults are kept, dropped or refused."""
    return loads_by_mode(load_table(spark, tables_dir, "landing_files"))
