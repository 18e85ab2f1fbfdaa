"""Tables written by Spark as delivery files read back unchanged through the folder readers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketflow.schemas import AUTOMOBILE_COLUMNS, PEOPLE_COLUMNS, TICKET_FIELDS
from ticketflow.sources import files


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_people_csv_round_trip(spark, odd, tmp_path):
    people = spark.read.parquet(f"{odd}/people.parquet")
    out = tmp_path / "delivery" / "20240101000000_people_1.csv"
    # The CSV writer trims values unless told not to; names here end in spaces on purpose.
    people.coalesce(1).write.options(
        sep="|", header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(str(out))
    got = files.read_people_files(spark, f"{out}/*.csv").select(*PEOPLE_COLUMNS)
    # With every field quoted, a null text value is written as "" and reads back as empty text,
    # since quoted values are kept exactly; a null birth date reads back as null.
    text = [c for c in PEOPLE_COLUMNS if c != "date_of_birth"]
    expected = people.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text], "date_of_birth")
    assert bag(got) == bag(expected)


def test_automobiles_xml_round_trip(spark, odd, tmp_path):
    autos = spark.read.parquet(f"{odd}/automobiles.parquet")
    out = tmp_path / "delivery" / "20240101000000_automobiles_1.xml"
    autos.coalesce(1).write.option("rootTag", "automobiles").option("rowTag", "automobile").xml(str(out))
    got = files.read_automobile_files(spark, f"{out}/*.xml").select(*AUTOMOBILE_COLUMNS)
    assert bag(got) == bag(autos)


def test_ticket_envelope_round_trip(spark, odd, tmp_path):
    tickets = spark.read.parquet(f"{odd}/tickets.parquet").select(*[f.name for f in TICKET_FIELDS])
    # One envelope per bucket folder, each holding a share of the tickets.
    envelopes = (
        tickets.withColumn("bucket", F.pmod(F.xxhash64(*tickets.columns), F.lit(4)))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct(*tickets.columns)).alias("speeding_tickets"))
    )
    out = tmp_path / "delivery"
    envelopes.write.partitionBy("bucket").json(str(out))
    got = files.read_ticket_files(spark, f"{out}/*/*.json").drop("file_name")
    assert bag(got) == bag(tickets)
