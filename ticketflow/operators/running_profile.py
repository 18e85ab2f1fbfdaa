"""A table profile that grows by one day at a time.

Each load day is profiled once, from its own rows, into exact counts and two kinds
of mergeable sketch: distinct values and, for whole-number columns, quantiles. The
profile of the whole table up to any day is the union of the days' profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of the quantile sketch; ranks are off by less than half a percent.
QUANTILE_SIZE = 800
DAY_PROFILE = "load_date date, column_name string, row_count bigint, null_count bigint, distinct_sketch binary, quantile_sketch binary"


def _countable(field: T.StructField) -> Column:
    """The column in a type that distinct sketches take."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        return column.cast("int")
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(column)
    return column if isinstance(field.dataType, (T.StringType, T.IntegerType, T.LongType)) else column.cast("string")


def profile_days(table: DataFrame, day: Column) -> DataFrame:
    """One row per ``day`` and column of ``table``, as in ``DAY_PROFILE``, from one pass over the rows."""
    aggregates, rows = [F.count(F.lit(1)).alias("n")], []
    for i, field in enumerate(table.schema.fields):
        whole = isinstance(field.dataType, (T.LongType, T.IntegerType))
        aggregates += [F.count(field.name).alias(f"n{i}"), F.hll_sketch_agg(_countable(field)).alias(f"d{i}")]
        if whole:
            aggregates.append(F.kll_sketch_agg_bigint(F.col(field.name).cast("long"), QUANTILE_SIZE).alias(f"q{i}"))
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("n").alias("row_count"), (F.col("n") - F.col(f"n{i}")).alias("null_count"),
            F.col(f"d{i}").alias("distinct_sketch"), (F.col(f"q{i}") if whole else F.lit(None).cast("binary")).alias("quantile_sketch"),
        ))
    return table.groupBy(day.alias("load_date")).agg(*aggregates).select("load_date", F.inline(F.array(*rows)))


def profile_to_date(days: DataFrame) -> DataFrame:
    """Per day and column the profile of all rows up to that day, from the stored profiles of the days.

    ``load_date, column_name, row_count, null_count, approx_distinct, approx_median``; the
    median is null for columns that are not whole numbers and where there is no value.
    """
    so_far = Window.partitionBy("column_name").orderBy("load_date")
    merged = days.select(
        "load_date", "column_name",
        F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("null_count").over(so_far).alias("null_count"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("distinct"),
        F.count("quantile_sketch").over(so_far).alias("with_quantiles"),
        F.kll_merge_agg_bigint("quantile_sketch").over(so_far).alias("quantiles"),
    )
    has_values = F.col("row_count") > F.col("null_count")
    median = F.kll_sketch_get_quantile_bigint("quantiles", F.lit(0.5))
    return merged.select(
        "load_date", "column_name", "row_count", "null_count",
        F.when(has_values, F.hll_sketch_estimate("distinct")).otherwise(0).alias("approx_distinct"),
        F.when(has_values & (F.col("with_quantiles") > 0), median).alias("approx_median"),
    )
