"""Merging landed records into the stored tables.

Each merge is a union of the stored rows and the landed rows followed by one
pick per key (``versions.latest_per_key``), an aggregate that combines map-side,
so a re-delivered key of any size is reduced before the shuffle. Running a
merge twice on the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.versions import latest_per_key
from ticketflow.schemas import AUTOMOBILE_COLUMNS, PEOPLE_COLUMNS, TICKET_COLUMNS


def upsert_tickets(tickets: DataFrame, landed: DataFrame) -> DataFrame:
    """The latest version of each ticket id among stored and landed rows.

    ``landed`` is in the stored table's shape (``source_file`` and
    ``loaded_at`` set from the file). Rows without an id all stay.
    """
    candidates = tickets.select(*TICKET_COLUMNS).unionByName(landed.select(*TICKET_COLUMNS))
    return latest_per_key(candidates, "id", ["loaded_at", "source_file"])


def upsert_people(people: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per person id; the latest landed record wins over the stored ones.

    ``landed`` carries ``first_arrived_at``. Among landed rows of an id the
    latest arrival wins, remaining ties to the row greatest in column order;
    an id that never landed keeps its greatest stored row.
    """
    stored = people.select(*PEOPLE_COLUMNS).withColumn("_landed", F.lit(0)).withColumn(
        "_arrived", F.lit(None).cast("timestamp")
    )
    new = (
        landed.filter(F.col("id").isNotNull())
        .select(*PEOPLE_COLUMNS, F.lit(1).alias("_landed"), F.col("first_arrived_at").alias("_arrived"))
    )
    merged = latest_per_key(stored.unionByName(new), "id", ["_landed", "_arrived"], keep_null_keys=False)
    return merged.select(*PEOPLE_COLUMNS)


def upsert_automobiles(automobiles: DataFrame, landed: DataFrame) -> DataFrame:
    """Replace the registrations of every re-delivered plate by its latest landed row.

    Stored rows of plates that never landed stay exactly as they are, repeats
    included.
    """
    new = landed.filter(F.col("license_plate").isNotNull()).select(
        *AUTOMOBILE_COLUMNS, F.col("first_arrived_at").alias("_arrived")
    )
    best = latest_per_key(new, "license_plate", ["_arrived"], keep_null_keys=False).select(*AUTOMOBILE_COLUMNS)
    kept = automobiles.select(*AUTOMOBILE_COLUMNS).join(
        new.select("license_plate").distinct(), "license_plate", "left_anti"
    )
    return kept.select(*AUTOMOBILE_COLUMNS).unionByName(best)
