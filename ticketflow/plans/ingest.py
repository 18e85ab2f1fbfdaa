"""Jobs that load landed files and write or merge the stored tables.

Each job takes the landed files (or stored tables) from ``tables_dir`` and
writes its tables under a fresh folder of the session's checkpoint root,
returning what it wrote. The library functions (``run_*``, ``load_*``) take
their output folder as an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketflow.functions.calendar import event_fields, with_event_fields
from ticketflow.functions.fees import fee
from ticketflow.operators import fees, merge, quality
from ticketflow.operators.quality import DEFAULT_AS_OF
from ticketflow.plans.workspace import new_work_dir, write_tables
from ticketflow.sources import landing as landed
from ticketflow.sources.tables import load_table
from ticketflow.schemas import LANDING_FILES, TICKET_COLUMNS, TICKETS

# ------------------------------------------------------------ parsing landed files


def read_tickets_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per ticket element of each landed ticket file."""
    return landed.read_tickets_json(load_table(spark, tables_dir, "landing_files"))


def read_people_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person line of each landed people file."""
    return landed.read_people_csv(load_table(spark, tables_dir, "landing_files"))


def read_automobiles_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per automobile element of each landed vehicle file."""
    return landed.read_automobiles_xml(load_table(spark, tables_dir, "landing_files"))


def manifest(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Per distinct file name: kind, records loaded, first arrival and deliveries."""
    return files.join(counts, "file_name", "left").select(
        "file_name",
        landed.file_kind("file_name").alias("kind"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "first_arrived_at",
        "deliveries",
    )


def run_ingest(landing: DataFrame, out_dir: str) -> DataFrame:
    """Route every landed file to its loader and write the three tables and a manifest.

    The tables hold exactly the loaders' rows, each with its ``file_name``;
    files of no kind are not loaded. Record counts are read back from the
    written tables, so the bodies are parsed once.
    """
    spark = landing.sparkSession
    parsed = {
        "tickets": landed.read_tickets_json(landing),
        "people": landed.read_people_csv(landing),
        "automobiles": landed.read_automobiles_xml(landing),
    }
    write_tables({f"{out_dir}/{name}": df for name, df in parsed.items()})
    counts = None
    for name in parsed:
        c = spark.read.parquet(f"{out_dir}/{name}").groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
        counts = c if counts is None else counts.unionByName(c)
    files = landed.first_deliveries(landing).select("file_name", "first_arrived_at", "deliveries")
    manifest(files, counts).write.parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every landed file to its loader, write the three tables and return a per-file manifest."""
    return run_ingest(load_table(spark, tables_dir, "landing_files"), new_work_dir(spark, "ingest"))


def run_quarantine(landing: DataFrame, out_dir: str) -> DataFrame:
    """Write the quarantine list and the clean tables without the faulty records."""
    spark = landing.sparkSession
    outputs = {f"{out_dir}/quarantine": landed.quarantine_bad_records(landing)}
    outputs.update({f"{out_dir}/clean/{name}": df for name, df in landed.clean_records(landing).items()})
    write_tables(outputs)
    return spark.read.parquet(f"{out_dir}/quarantine")


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and records the loaders cannot read cleanly, with reason and count."""
    return run_quarantine(load_table(spark, tables_dir, "landing_files"), new_work_dir(spark, "quarantine"))


# ------------------------------------------------------------ incremental ticket loading

def start_ticket_load(
    spark: SparkSession, landing_path: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append the tickets of landed ticket files not loaded yet, and stop when none is left.

    ``landing_path`` holds the landed files as Parquet, to which new ones are added
    as they arrive. Spark's file source keeps in ``checkpoint_dir`` which of them
    were read and its file sink which rows count, so a run that was stopped is
    taken up where it left off, and a second run at the same time fails instead of
    loading a file twice. A file name is loaded once, from its earliest arrival;
    unreadable files add no rows. ``files_per_batch`` limits the Parquet files
    that one micro-batch takes.
    """
    arrivals = spark.readStream.schema(LANDING_FILES)
    if files_per_batch is not None:
        arrivals = arrivals.option("maxFilesPerTrigger", files_per_batch)
    landing = spark.read.schema(LANDING_FILES).parquet(landing_path)
    files = landed.new_arrivals(arrivals.parquet(landing_path).where(landed.file_kind() == "tickets"), landing)
    writer = landed.loaded_tickets(files).writeStream.format("parquet").option("path", table_dir)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def read_loaded_tickets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ticket table that ``start_ticket_load`` appends to; rows of unfinished batches do not show."""
    return spark.read.schema(TICKETS).parquet(table_dir)


def incremental_ticket_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed ticket files that are new since the last run into the ticket table."""
    work = new_work_dir(spark, "ticket_load")
    # As a pattern, because a stream reads a lone file only through one.
    landing_path = f"{tables_dir.rstrip('/')}/landing_files*.parquet"
    start_ticket_load(spark, landing_path, f"{work}/tickets", f"{work}/progress").awaitTermination()
    return read_loaded_tickets(spark, f"{work}/tickets")


# ------------------------------------------------------------ merges


def upsert_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket table merged with the landed ticket files, latest version per ticket id."""
    out = new_work_dir(spark, "tickets_merged")
    merged = merge.upsert_tickets(
        load_table(spark, tables_dir, "tickets"), landed.landed_tickets(load_table(spark, tables_dir, "landing_files"))
    )
    merged.write.parquet(out)
    return spark.read.parquet(out)


def upsert_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people register merged with the landed people files, latest record per person id."""
    out = new_work_dir(spark, "people_merged")
    files = landed._of_kind(landed.first_deliveries(load_table(spark, tables_dir, "landing_files")), landed.PEOPLE_FILES)
    merged = merge.upsert_people(load_table(spark, tables_dir, "people"), landed.people_records(files))
    merged.write.parquet(out)
    return spark.read.parquet(out)


def upsert_automobiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle register with re-delivered plates replaced by their latest landed row."""
    out = new_work_dir(spark, "automobiles_merged")
    files = landed._of_kind(
        landed.first_deliveries(load_table(spark, tables_dir, "landing_files")), landed.AUTOMOBILE_FILES
    )
    merged = merge.upsert_automobiles(load_table(spark, tables_dir, "automobiles"), landed.automobile_records(files))
    merged.write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ analysis-ready and split tables


def enriched(valid: DataFrame, automobiles: DataFrame, people: DataFrame) -> DataFrame:
    """Valid tickets with event time, calendar parts, fee and owner (null when none).

    A ticket pairs with every (register row, owner row) of its plate; a ticket
    without one appears once with null owner columns.
    """
    valid = with_event_fields(valid)
    ev = event_fields()
    t = valid.select(
        "id", "license_plate", "officer_id", "recorded_mph_over_limit", "speed_limit",
        ev.ts.alias("event_time"), ev.year.alias("year"), ev.month.alias("month"), fee().alias("fee"),
    )
    return t.join(fees.owners_by_plate(automobiles, people), "license_plate", "left").select(
        "id", "license_plate", "officer_id", "recorded_mph_over_limit", "speed_limit",
        "event_time", "year", "month", "fee", "person_id", "first_name", "last_name",
    )


def run_enriched(tickets: DataFrame, automobiles: DataFrame, people: DataFrame, out_dir: str,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the enriched table partitioned by year and month and return it."""
    spark = tickets.sparkSession
    table = enriched(quality.valid_tickets(tickets, quality.ticket_rules(as_of)), automobiles, people)
    # Each task writes few files, and adaptive execution splits a large month over several tasks.
    table.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir).select(*table.columns)


def enriched_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets with event time, calendar parts, fee and owner, written partitioned by year and month."""
    return run_enriched(
        load_table(spark, tables_dir, "tickets"), load_table(spark, tables_dir, "automobiles"),
        load_table(spark, tables_dir, "people"), new_work_dir(spark, "enriched_tickets"),
    )


def run_quarantine_invalid(tickets: DataFrame, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write valid rows to ``out_dir/clean`` and invalid rows with labels to ``out_dir/quarantine``.

    The two tables come from two passes over the tickets with complementary
    filters, so each row lands in exactly one of them. Reading the source
    twice costs less than caching every ticket column between the writes.
    """
    spark = tickets.sparkSession
    rules = quality.ticket_rules(as_of)
    write_tables({
        f"{out_dir}/clean": quality.valid_tickets(tickets, rules).select(*TICKET_COLUMNS),
        f"{out_dir}/quarantine": quality.invalid_tickets(tickets, rules).select(*TICKET_COLUMNS, "validation_errors"),
    })
    return spark.read.parquet(f"{out_dir}/quarantine")


def quarantine_invalid_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets written to a clean table, invalid ones with labels to a quarantine table."""
    return run_quarantine_invalid(load_table(spark, tables_dir, "tickets"), new_work_dir(spark, "ticket_split"))
