"""Who held a plate from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.calendar import utc_date


def ownership_periods(registrations: DataFrame, landed: DataFrame) -> DataFrame:
    """``license_plate, person_id, valid_from, valid_to`` from stored registrations and landed vehicle records.

    A landed record (``automobile_records`` of first deliveries) takes effect on the
    UTC day its file arrived. Of several entries of a plate on one day one counts:
    landed before stored, then the latest file or the greatest registration number.
    An owner holds the plate up to the day before ``valid_to``, which is null for the
    last one; renewals by the same owner add no row. Undated registrations are left out.

    One entry per plate and day is picked by an aggregate that combines map-side, so
    the windows see at most one row a day of each plate.
    """
    stored = registrations.where("registered_on IS NOT NULL").selectExpr(
        "license_plate", "registered_on AS valid_from",
        "struct(0 AS landed, registration_id, CAST(NULL AS TIMESTAMP) AS arrived, CAST(NULL AS STRING) AS file_name, person_id) AS entry",
    )
    new = landed.where("license_plate IS NOT NULL").withColumn("valid_from", utc_date("first_arrived_at")).selectExpr(
        "license_plate", "valid_from",
        "struct(1 AS landed, CAST(NULL AS BIGINT) AS registration_id, first_arrived_at AS arrived, file_name, person_id) AS entry",
    )
    daily = stored.union(new).groupBy("license_plate", "valid_from").agg(F.max("entry").getField("person_id").alias("person_id"))
    by_day = Window.partitionBy("license_plate").orderBy("valid_from")
    before = F.lag(F.struct("person_id")).over(by_day)
    changes = daily.withColumn("before", before).where("before IS NULL OR NOT before.person_id <=> person_id")
    return changes.select("license_plate", "person_id", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"))
