"""The zone-based fee schedule as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeeSchedule:
    """Fee by school-zone and work-zone flags; speed plays no part.

    Default amounts: 120 in both zones, 60 in exactly one, 30 in neither, and
    0 when either flag is unknown, even if the other is true.
    """

    both: int = 120
    one: int = 60
    neither: int = 30
    unknown: int = 0


DEFAULT_FEES = FeeSchedule()


def fee_sql(school_zone: str = "school_zone_ind", work_zone: str = "work_zone_ind",
            schedule: FeeSchedule = DEFAULT_FEES) -> str:
    """The fee as Spark SQL text.

    The null test comes first: in SQL ``true OR null`` is true, so testing the
    zones first would price a half-known ticket.
    """
    s, w = f"`{school_zone}`", f"`{work_zone}`"
    return (
        f"CAST(CASE WHEN {s} IS NULL OR {w} IS NULL THEN {schedule.unknown} "
        f"WHEN {s} AND {w} THEN {schedule.both} "
        f"WHEN {s} OR {w} THEN {schedule.one} "
        f"ELSE {schedule.neither} END AS INT)"
    )


def fee(
    school_zone: str = "school_zone_ind",
    work_zone: str = "work_zone_ind",
    schedule: FeeSchedule = DEFAULT_FEES,
) -> Column:
    """Integer fee for a ticket, from the names of its two zone flag columns."""
    return F.expr(fee_sql(school_zone, work_zone, schedule))
