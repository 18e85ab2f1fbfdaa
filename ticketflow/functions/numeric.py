"""Rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals with halves away from zero, as a double.

    The value goes through a decimal first so that, for example, 3.125 rounds
    to 3.13 rather than to the nearest binary neighbour.
    """
    return F.round(x.cast("decimal(38,10)"), scale).cast("double")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part / whole * 100`` for integer counts, rounded half away from zero.

    Computed in exact integer arithmetic: with ``u = 10**scale``, the rounded
    value is ``floor((2 * |part| * 100 * u + whole) / (2 * whole)) / u`` with
    the sign of ``part``. Null when ``whole`` is 0 or null.
    """
    unit = 10**scale
    p = part.cast("long")
    w = whole.cast("long")
    num = F.abs(p) * F.lit(200 * unit) + w
    den = w * F.lit(2)
    # num - pmod(num, den) is an exact multiple of den, so the division is exact.
    magnitude = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(w > 0, F.signum(p) * magnitude / F.lit(float(unit))).cast("double")
