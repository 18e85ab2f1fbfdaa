"""Column expressions shared by the operators.

Everything here returns a Spark ``Column`` built from built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from ticketflow.functions.calendar import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    EventTime,
    event_time_parts,
    utc_date,
)
from ticketflow.functions.fees import FeeSchedule, fee
from ticketflow.functions.numeric import percent, round_half_up

__all__ = [
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "EventTime",
    "FeeSchedule",
    "event_time_parts",
    "fee",
    "percent",
    "round_half_up",
    "utc_date",
]
