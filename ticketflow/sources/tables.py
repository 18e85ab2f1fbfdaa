"""Loading the stored Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketflow.schemas import STORED_TABLES


#: Parts that shuffles are dealt into at first; Spark joins small ones again. With
#: more than 200 it would sort all rows before writing them, which doubles a task's memory.
SHUFFLE_PARTS = 200
#: Bytes of a stored table that one task reads. Compressed tickets take over ten times as much in memory.
SPLIT_BYTES = 16 << 20
_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": SHUFFLE_PARTS,
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
}


def deal_finely(spark: SparkSession) -> None:
    """Let the parts of files and shuffles stay small however large the tables are, unless the session says how large.

    A task that picks one row per ticket holds its part in memory, both before and
    after the shuffle, so large parts of a large table would not fit.
    """
    for setting, value in _SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    The four stored tables are read with their declared schema, so planning
    reads no file footer to learn it; other tables keep the schema stored in
    Parquet. Later filters and column choices reach the scan either way.
    """
    deal_finely(spark)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = STORED_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class TicketTables:
    """The three stored tables the analyses read."""

    tickets: DataFrame
    people: DataFrame
    automobiles: DataFrame


def load_tables(spark: SparkSession, tables_dir: str) -> TicketTables:
    return TicketTables(
        tickets=load_table(spark, tables_dir, "tickets"),
        people=load_table(spark, tables_dir, "people"),
        automobiles=load_table(spark, tables_dir, "automobiles"),
    )
