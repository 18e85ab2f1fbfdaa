"""Table and load profiles: columns, types, nulls and per-file load audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.functions.calendar import event_fields, utc_date, with_event_fields
from ticketflow.functions.numeric import percent

# Seven days, the delay after which a loaded ticket counts as late.
LATE_AFTER_SECONDS = 7 * 24 * 3600


def _short_type(dtype) -> str:
    return dtype.simpleString()


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) with its 1-based position, type and the table's row count.

    The column list comes from each table's schema; the row counts come from
    one count per table, and nothing else is read.
    """
    parts = []
    for name, df in tables.items():
        cols = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(_short_type(f.dataType)).alias("data_type"))
            for i, f in enumerate(df.schema.fields)
        ])
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.inline(cols), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share for every column of every table.

    Each table is read once with one aggregate holding a null count per
    column; the wide row is then turned into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        wide = df.agg(*aggs)
        cols = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ])
        parts.append(
            wide.select(F.lit(name).alias("table_name"), F.inline(cols), F.col("_rows").alias("row_count"))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("null_pct", percent(F.col("null_count"), F.col("row_count")))


def _as_text(column: str, dtype: T.DataType) -> Column:
    """A value as text; instants in UTC with six decimals, whatever the session time zone."""
    if not isinstance(dtype, T.TimestampType):
        return F.col(column).cast("string")
    return F.expr(
        f"concat(CAST(TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, "
        f"floor(unix_micros({column}) / 1000000BD)) AS STRING), '.', "
        f"lpad(CAST(pmod(unix_micros({column}), 1000000) AS STRING), 6, '0'))"
    )


def value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: how many values differ, the smallest, the largest and the most frequent one.

    Nulls are no values. Of equally frequent values the smallest counts. A table
    is read once: each row is counted under the value of every column, which
    is added up before the shuffle, and one row per table is left of the counts.
    """
    parts = []
    for name, df in tables.items():
        fields = {f"v{i}": field for i, field in enumerate(df.schema.fields)}
        values = df.toDF(*fields)
        # In the counts of one column all other columns are null.
        counts = values.groupingSets([[v] for v in fields], *fields).agg(F.count(F.lit(1)).alias("n"))
        found = counts.agg(*[
            F.struct(
                F.count(v).alias("distinct_values"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                F.min(F.when(F.col(v).isNotNull(), F.struct((-F.col("n")).alias("less"), F.col(v).alias("often")))).alias("top"),
            ).alias(v)
            for v in fields
        ])
        rows = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.col(f"{v}.distinct_values"),
                _as_text(f"{v}.lo", field.dataType).alias("min_value"), _as_text(f"{v}.hi", field.dataType).alias("max_value"),
                _as_text(f"{v}.top.often", field.dataType).alias("top_value"),
                F.coalesce(-F.col(f"{v}.top.less"), F.lit(0)).alias("top_count"),
            )
            for v, field in fields.items()
        ]
        parts.append(found.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(tickets: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC load date: loaded rows, rows loaded late, rows without a readable time, and the largest lag."""
    tickets = with_event_fields(tickets)
    ev = event_fields()
    lag_micros = F.unix_micros("loaded_at") - F.unix_micros(ev.ts)
    rows = tickets.select(utc_date("loaded_at").alias("load_date"), lag_micros.alias("_lag"), ev.ts.alias("_ts"))
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("loaded_tickets"),
        F.count_if(F.col("_lag") > F.lit(late_after_seconds * 1_000_000)).alias("late_tickets"),
        F.count_if(F.col("_ts").isNull()).alias("unparsed"),
        F.floor(F.max("_lag") / F.lit(86_400_000_000)).cast("long").alias("max_lag_days"),
    )


def load_audit(tickets: DataFrame) -> DataFrame:
    """Per source file: rows, distinct and null ids, unreadable times and the span of event times.

    Distinct ids are counted exactly in two aggregation levels: first per
    (source_file, id), then per file, where each non-null id is one row.
    Both levels combine map-side, so a large file never gathers its rows in
    one task before they are reduced.
    """
    tickets = with_event_fields(tickets)
    ev = event_fields()
    per_id = (
        tickets.select(
            "source_file", "loaded_at", "id",
            (F.col("ticket_time").isNotNull() & ev.ts.isNull()).alias("_unparsed"),
            ev.ts.alias("_ts"),
        )
        .groupBy("source_file", "id")
        .agg(
            F.min("loaded_at").alias("_loaded"),
            F.count(F.lit(1)).alias("_n"),
            F.count_if("_unparsed").alias("_unparsed"),
            F.min("_ts").alias("_min"),
            F.max("_ts").alias("_max"),
        )
    )
    return per_id.groupBy("source_file").agg(
        F.min("_loaded").alias("loaded_at"),
        F.sum("_n").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.sum("_unparsed").cast("long").alias("unparsed_times"),
        F.min("_min").alias("min_event_time"),
        F.max("_max").alias("max_event_time"),
    )
