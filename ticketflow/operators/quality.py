"""Rule-based ticket validation and the data-quality reports built on it.

A rule is a label and a boolean ``Column`` that is true when the rule fires.
Validation evaluates every rule on every row and keeps all failing labels in
rule order, so one pass over the tickets yields both the verdict and the
reason. The predicates are plain Spark expressions: the valid-row filter is a
conjunction of ``IS NOT NULL`` tests and comparisons that Catalyst can push to
the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.calendar import EVENT_COLUMNS, with_event_fields
from ticketflow.functions.sqltext import sql_string
from ticketflow.functions.numeric import percent

# The date that "future" is judged against, unless a caller passes another.
DEFAULT_AS_OF = dt.date(2024, 6, 30)

# Tickets dated before this year are rejected.
MIN_YEAR = 2020


@dataclass(frozen=True)
class Rule:
    """A validation rule: ``fires`` is a Spark SQL condition, true on rows that fail it.

    Conditions may use the ticket columns and the event fields added by
    ``with_event_fields``.
    """

    label: str
    fires: str


def ticket_rules(as_of: dt.date = DEFAULT_AS_OF, min_year: int = MIN_YEAR) -> list[Rule]:
    """The nine required-field and date rules, in reporting order.

    A ticket time that cannot be read gives no year, so it fires neither date
    rule; an empty ``ticket_time`` text is not null. "Future" compares years,
    so a later date within the ``as_of`` year passes.
    """
    before, future = "Invalid year (before 2020)", "Invalid future date"
    if min_year != MIN_YEAR:
        before = f"Invalid year (before {min_year})"
    return [
        Rule("Missing ticket ID", "id IS NULL"),
        Rule("Missing license plate", "license_plate IS NULL"),
        Rule("Missing officer ID", "officer_id IS NULL"),
        Rule("Missing speed limit", "speed_limit IS NULL"),
        Rule("Missing timestamp", "ticket_time IS NULL"),
        Rule(before, f"event_year < {min_year}"),
        Rule(future, f"event_year > {as_of.year}"),
        Rule("Missing school zone indicator", "school_zone_ind IS NULL"),
        Rule("Missing work zone indicator", "work_zone_ind IS NULL"),
    ]


def strict_ticket_rules(as_of: dt.date = DEFAULT_AS_OF) -> list[Rule]:
    """The nine rules plus checks for unusable radar readings and times.

    Rule 10 fires when the reading is missing or not above zero, rule 11 when
    a ticket time is present but cannot be read.
    """
    return ticket_rules(as_of) + [
        Rule("Invalid speed reading", "recorded_mph_over_limit IS NULL OR recorded_mph_over_limit <= 0"),
        Rule("Invalid timestamp", "ticket_time IS NOT NULL AND event_time IS NULL"),
    ]


def _fires(rule: Rule) -> str:
    # A comparison against a null year is null; that rule does not fire.
    return f"coalesce(({rule.fires}), false)"


def error_labels(rules: list[Rule]) -> Column:
    """``array<string>`` of the labels of every firing rule, in rule order.

    Passing rules give null entries, which are removed with ``array_except``
    (labels are distinct, so nothing else is lost). Unlike ``array_compact``,
    which is a lambda function evaluated row by row outside generated code,
    ``array_except`` keeps the whole rule evaluation in generated code.
    """
    entries = [f"CASE WHEN {_fires(r)} THEN {sql_string(r.label)} END" for r in rules]
    return F.expr(f"array_except(array({', '.join(entries)}), array(CAST(NULL AS STRING)))")


def passes(rules: list[Rule]) -> Column:
    """True on rows where no rule fires; never null."""
    return F.expr(" AND ".join(f"NOT {_fires(r)}" for r in rules) or "true")


def _with_fields(tickets: DataFrame) -> tuple[DataFrame, list[str]]:
    added = [c for c in EVENT_COLUMNS if c not in tickets.columns]
    return with_event_fields(tickets), added


def validate(tickets: DataFrame, rules: list[Rule] | None = None, keep_event_fields: bool = False) -> DataFrame:
    """Add ``validation_errors`` and ``is_valid`` to every ticket row.

    Repeated rows stay; the input columns are unchanged. The rules read the
    event fields of ``with_event_fields``; they are added for the check and
    dropped again unless ``keep_event_fields`` is set, so that later
    operators can reuse them.
    """
    rules = ticket_rules() if rules is None else rules
    t, added = _with_fields(tickets)
    out = t.withColumn("validation_errors", error_labels(rules)).withColumn(
        "is_valid", F.size("validation_errors") == 0
    )
    return out if keep_event_fields else out.drop(*added)


def valid_tickets(tickets: DataFrame, rules: list[Rule] | None = None, keep_event_fields: bool = False) -> DataFrame:
    """Rows on which no rule fires, repeats kept, columns unchanged (plus event fields if kept)."""
    rules = ticket_rules() if rules is None else rules
    t, added = _with_fields(tickets)
    out = t.filter(passes(rules))
    return out if keep_event_fields else out.drop(*added)


def invalid_tickets(tickets: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows on which at least one rule fires, with their ``validation_errors``."""
    rules = ticket_rules() if rules is None else rules
    t, added = _with_fields(tickets)
    return t.filter(~passes(rules)).withColumn("validation_errors", error_labels(rules)).drop(*added)


def quality_summary(validated: DataFrame) -> DataFrame:
    """One row: total, valid and invalid counts and the percentage valid.

    One aggregate over the validated rows; the score is null on empty input.
    """
    agg = validated.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
    )
    return agg.select(
        "total_records",
        "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        percent(F.col("valid_records"), F.col("total_records")).alias("quality_score"),
    )


def error_breakdown(validated: DataFrame) -> DataFrame:
    """Failures per rule label, most common first; a row counts under each rule it fails.

    Valid rows carry an empty array and explode to nothing, so only firing
    labels are counted. The count is a partial-then-final aggregate over at
    most one key per rule.
    """
    return (
        validated.select(F.explode("validation_errors").alias("error_type"))
        .groupBy("error_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("error_type"))
    )


def invalid_sample(validated: DataFrame, n: int = 5) -> DataFrame:
    """A reproducible sample of ``n`` invalid tickets for manual review.

    Ticket ids are not unique, so rows are ordered by every projected column
    (nulls first, text by code point). ``orderBy().limit()`` plans as a
    per-partition top-k followed by one small merge.
    """
    cols = ["id", "license_plate", "recorded_mph_over_limit", "speed_limit", "ticket_time"]
    return (
        validated.filter(~F.col("is_valid"))
        .select(*cols, F.array_join("validation_errors", ", ").alias("validation_errors"))
        .orderBy(*[F.asc_nulls_first(c) for c in cols + ["validation_errors"]])
        .limit(n)
    )


def unparseable_times(tickets: DataFrame) -> DataFrame:
    """Distinct non-null ticket time texts that give no event time, with row counts."""
    tickets = with_event_fields(tickets)
    return (
        tickets.filter(F.col("ticket_time").isNotNull() & F.col("event_time").isNull())
        .groupBy("ticket_time")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )


def radar_reading_issues(valid: DataFrame) -> DataFrame:
    """Per issuing officer id, valid tickets with a missing or non-positive reading.

    A faulty radar unit shows up as a high share of unusable readings for the
    officer who carries it.
    """
    reading = F.col("recorded_mph_over_limit")
    agg = valid.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(reading.isNull() | (reading <= 0)).alias("bad_readings"),
    )
    return agg.withColumn("bad_pct", percent(F.col("bad_readings"), F.col("ticket_count")))
