"""The ticket report job, over the stored tables or over a folder of landed files.

The job validates the tickets once and writes that one validated set; the
quality summary, error breakdown, both key checks and the three answers all
read it, so the tickets are scanned once per run instead of once per report.
Only the columns the reports use are kept. The written set outlives any executor.

Outputs are written as Parquet tables under ``out_dir``: ``quality_summary``,
``error_breakdown``, ``officer_integrity``, ``plate_integrity`` and
``answers``. The job returns the written answers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import integrity, quality
from ticketflow.operators.quality import DEFAULT_AS_OF
from ticketflow.operators.report import answers
from ticketflow.plans.workspace import new_work_dir, write_tables
from ticketflow.sources import files as delivered
from ticketflow.sources import landing as landed
from ticketflow.sources.tables import load_table

REPORT_TICKET_COLUMNS = [
    "id", "license_plate", "officer_id", "school_zone_ind", "speed_limit", "ticket_time", "work_zone_ind",
]


def run_ticket_report(
    tickets: DataFrame,
    people: DataFrame,
    automobiles: DataFrame,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate, check keys, keep valid tickets, answer the questions and write everything."""
    spark = tickets.sparkSession
    validated = quality.validate(tickets.select(*REPORT_TICKET_COLUMNS), quality.ticket_rules(as_of),
                                 keep_event_fields=True)
    validated.write.parquet(f"{out_dir}/validated")
    validated = spark.read.schema(validated.schema).parquet(f"{out_dir}/validated")
    outputs = {
        "quality_summary": quality.quality_summary(validated),
        "error_breakdown": quality.error_breakdown(validated),
        "officer_integrity": integrity.officer_integrity(validated, people),
        "plate_integrity": integrity.plate_integrity(validated, automobiles),
        "answers": answers(validated.filter(F.col("is_valid")), people, automobiles),
    }
    write_tables({f"{out_dir}/{name}": df for name, df in outputs.items()})
    return spark.read.parquet(f"{out_dir}/answers")


def ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the stored ticket, people and vehicle tables."""
    out_dir = new_work_dir(spark, "ticket_report")
    return run_ticket_report(
        load_table(spark, tables_dir, "tickets"),
        load_table(spark, tables_dir, "people"),
        load_table(spark, tables_dir, "automobiles"),
        out_dir,
    )


def run_landing_ticket_report(landing: DataFrame, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Parse a folder's worth of landed files, then run the report on the three parsed tables.

    The parsed tables are written under ``out_dir/tables`` first, which cuts
    the parse out of the report's lineage: every report reads the written
    tables instead of parsing the bodies again.
    """
    spark = landing.sparkSession
    parsed = {
        "tickets": landed.read_tickets_json(landing),
        "people": landed.read_people_csv(landing),
        "automobiles": landed.read_automobiles_xml(landing),
    }
    write_tables({f"{out_dir}/tables/{name}": df.drop("file_name") for name, df in parsed.items()})
    tables = {name: spark.read.parquet(f"{out_dir}/tables/{name}") for name in parsed}
    return run_ticket_report(tables["tickets"], tables["people"], tables["automobiles"], out_dir, as_of)


def landing_ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as the project runs it: from the landed files of ``tables_dir``."""
    out_dir = new_work_dir(spark, "landing_ticket_report")
    return run_landing_ticket_report(load_table(spark, tables_dir, "landing_files"), out_dir)


def run_folder_ticket_report(spark: SparkSession, folder: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The report over a folder of delivered files, read with Spark's CSV, JSON and XML readers.

    The three parsed tables are written under ``out_dir/tables`` first, so the
    files are parsed once for all the report's outputs.
    """
    tables = delivered.load_folder(spark, folder)
    parsed = {"tickets": tables.tickets.drop("source_file"), "people": tables.people, "automobiles": tables.automobiles}
    write_tables({f"{out_dir}/tables/{name}": df for name, df in parsed.items()})
    read = {name: spark.read.parquet(f"{out_dir}/tables/{name}") for name in parsed}
    return run_ticket_report(read["tickets"], read["people"], read["automobiles"], out_dir, as_of)
