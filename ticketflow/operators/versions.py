"""Keeping one version of each ticket, person or vehicle.

Records come back: a ticket file is re-sent, a ticket is corrected in a later
file, a person or vehicle is re-delivered. These operators pick one row per
key with ``max`` over a struct whose fields are compared in order. That is an
aggregate with a map-side partial step, so even a key holding a third of all
rows is reduced before the shuffle, unlike a window, which would sort the whole
group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: list[str],
    keep_null_keys: bool = True,
) -> DataFrame:
    """One row per non-null ``key``: the greatest by ``order_by``, then by every column.

    Struct comparison goes field by field with nulls lowest and text by code
    point, which is the tie rule: latest first by ``order_by``, remaining ties to
    the row greatest in column order. Rows with a null key are kept unchanged,
    repeats included, when ``keep_null_keys`` is set.
    """
    cols = df.columns
    # Each column travels once: the key beside the struct, the others in it, those of order_by first.
    compared = [*order_by, *[c for c in cols if c != key and c not in order_by]]
    best = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*compared)).alias("_best"))
        .select(*[F.col(c) if c == key else F.col("_best")[c].alias(c) for c in cols])
    )
    if not keep_null_keys:
        return best
    return best.unionByName(df.filter(F.col(key).isNull()))


def latest_ticket_versions(tickets: DataFrame) -> DataFrame:
    """The latest loaded version of each ticket id.

    Exact repeats, re-sends and superseded corrections drop out; the latest
    ``loaded_at`` wins, then the greatest ``source_file``. Rows without an id
    cannot be matched and all stay.
    """
    return latest_per_key(tickets, "id", ["loaded_at", "source_file"])


# Ticket fields a correction can change (the id identifies the ticket).
CORRECTABLE_FIELDS = [
    "license_plate", "officer_id", "recorded_mph_over_limit", "school_zone_ind",
    "speed_limit", "ticket_time", "work_zone_ind",
]


def ticket_corrections(tickets: DataFrame) -> DataFrame:
    """Ticket ids stored in more than one version, with the fields that differ.

    A version is a distinct combination of the ticket fields; re-sent copies
    with equal fields are one version. A field changed when it takes more
    than one value among the versions, a null counting as a value. Versions
    are found by one aggregate per (id, fields), so repeats collapse map-side,
    and each id's versions are then summarised by a second aggregate.
    """
    versions = (
        tickets.filter(F.col("id").isNotNull())
        .groupBy("id", *CORRECTABLE_FIELDS)
        .agg(F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    )
    n = F.count(F.lit(1))
    aggs = [n.alias("versions"), F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at")]
    for i, c in enumerate(CORRECTABLE_FIELDS):
        differs = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_c{i}"))
    summary = versions.groupBy("id").agg(*aggs).filter(F.col("versions") > 1)
    changed = F.array(*[F.when(F.col(f"_c{i}"), F.lit(c)) for i, c in enumerate(CORRECTABLE_FIELDS)])
    return summary.select(
        "id", "versions", "first_loaded_at", "last_loaded_at",
        F.array_except(changed, F.array(F.lit(None).cast("string"))).alias("changed_fields"),
    )
