"""Registered plates that a mistyped ticket plate may stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.integrity import missing_plates, plate_shape


def _parts(shapes: DataFrame) -> DataFrame:
    """Each shape whole and with each single character left out: ``shape, part, at, left_out``.

    ``at`` is the place of the character, 0 for the whole shape.
    """
    size = F.length("shape")
    cut = F.transform(
        F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.concat(F.substring("shape", F.lit(1), i - 1), F.substring("shape", i + 1, size)).alias("part"),
            i.alias("at"),
            F.substring("shape", i, F.lit(1)).alias("left_out"),
        ),
    )
    whole = F.array(F.struct(F.col("shape").alias("part"), F.lit(0).alias("at"), F.lit("").alias("left_out")))
    return shapes.select("shape", F.inline(F.concat(whole, cut)))


def one_slip_apart(shapes: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``(shape, other)`` of the two tables' distinct ``shape`` texts that are equal or one typing slip apart.

    A slip replaces, adds or leaves out one character, or swaps two neighbours. Such
    texts are alike once one character is left out of one or both: of both at the
    same place if it was replaced, and the same character at neighbouring places if
    two were swapped. So texts meet by an equality join on what is left, and each
    part is shared by few texts: those that differ in a single character.
    """
    there = _parts(others).select(F.col("shape").alias("other"), "part", F.col("at").alias("other_at"), F.col("left_out").alias("other_out"))
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("left_out") == F.col("other_out"))
    slip = (F.col("at") == 0) | (F.col("other_at") == 0) | (F.col("at") == F.col("other_at")) | swapped
    return _parts(shapes).join(there, "part").where(slip).select("shape", "other").distinct()


def suggest_registered_plates(tickets: DataFrame, automobiles: DataFrame) -> DataFrame:
    """Registered plates for each unregistered ticket plate: ``license_plate, registered_plate, slips, ticket_count``.

    Plates are compared without white space and in upper case: ``slips`` is 0 for
    plates that are equal then and 1 for those one typing slip apart. A plate
    without any such registered plate gives no row.
    """
    missing = missing_plates(tickets, automobiles).withColumn("shape", plate_shape(F.col("license_plate")))
    registered = automobiles.select(F.col("license_plate").alias("registered_plate")).where("registered_plate is not null").distinct()
    registered = registered.withColumn("other", plate_shape(F.col("registered_plate")))
    pairs = one_slip_apart(missing.select("shape").distinct(), registered.select(F.col("other").alias("shape")).distinct())
    return missing.join(pairs, "shape").join(registered, "other").select(
        "license_plate", "registered_plate", (F.col("shape") != F.col("other")).cast("int").alias("slips"), "ticket_count"
    )
