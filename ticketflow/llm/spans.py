"""Text as matches of a pattern and what lies between them, in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: str, pattern: str | Column) -> Column:
    """All matches in order; the pattern may be a column, to differ from text to text."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def between(text: str, pattern: str | Column) -> Column:
    """The text before, between and after the matches: one more than there are matches."""
    return F.split(text, F.lit(pattern), -1)


def woven(gaps: Column, fillers: Column) -> Column:
    """The text again, with ``fillers`` in place of the matches."""
    ends = F.concat(fillers, F.array(F.lit("")))
    return F.array_join(F.zip_with(gaps, ends, lambda gap, filler: F.concat(gap, filler)), "")
