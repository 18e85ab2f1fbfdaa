"""Ranks and top-k lists over aggregated groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; fewer if there are fewer rows.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own top ``k`` and one small merge picks the result, so no full
    sort or shuffle of the input happens.
    """
    return df.orderBy(*order).limit(k)


def rank_by_value(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank = 1 + number of rows with a strictly greater value``; ties share a rank.

    A window over all groups would put every group in one task. Instead the
    groups are first counted per distinct value, and only those counts are
    ordered. For non-negative integer totals the number of distinct values is
    at most sqrt(2 * sum of the values): counts of N tickets take at most
    about sqrt(2N) distinct values, a few hundred thousand even for 10^11
    tickets, so the one ordered task stays small however many groups there
    are. The ranks are joined back on the value.
    """
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_groups"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.coalesce(F.sum("_groups").over(above), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, value).select(*df.columns, rank_col)
