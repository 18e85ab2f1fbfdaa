"""Report jobs over the stored ticket, people and vehicle tables.

Each job loads the tables it needs from ``tables_dir``, keeps valid tickets
where the report is about valid tickets, and calls one operator. Validation
uses the nine rules judged at 2024-06-30 unless ``as_of`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketflow.functions.calendar import times_by_layout
from ticketflow.operators import estimates, fees, findings, integrity, leaderboards, profiling, quality, registry, slips, stops, trends, versions
from ticketflow.operators.quality import DEFAULT_AS_OF
from ticketflow.plans.workspace import new_work_dir, write_tables
from ticketflow.sources.tables import load_table


def _valid(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Valid tickets with their event fields kept, so reports reuse the parsed times."""
    return quality.valid_tickets(load_table(spark, tables_dir, "tickets"), quality.ticket_rules(as_of),
                                 keep_event_fields=True)


def _validated(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return quality.validate(load_table(spark, tables_dir, "tickets"), quality.ticket_rules(as_of))


def _three(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in ("tickets", "people", "automobiles")}


def _as_stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three tables with the columns and types that their files have."""
    return {n: spark.read.parquet(f"{tables_dir.rstrip('/')}/{n}.parquet") for n in ("tickets", "people", "automobiles")}


# ------------------------------------------------------------ validation


def validate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket with its failing rule labels and a validity flag."""
    return _validated(spark, tables_dir)


def strict_validate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket checked by the nine rules plus radar-reading and time-text rules."""
    return quality.validate(load_table(spark, tables_dir, "tickets"), quality.strict_ticket_rules())


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and invalid ticket rows and the percentage valid."""
    return quality.quality_summary(_validated(spark, tables_dir))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tickets fail each rule, most common first."""
    return quality.error_breakdown(_validated(spark, tables_dir))


def invalid_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five invalid tickets in a fixed order, with their failure labels, for review."""
    return quality.invalid_sample(_validated(spark, tables_dir))


def unparseable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket time texts that cannot be read, with how many tickets carry each."""
    return quality.unparseable_times(load_table(spark, tables_dir, "tickets"))


def radar_reading_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuing officer id, the share of valid tickets with a missing or non-positive reading."""
    return quality.radar_reading_issues(_valid(spark, tables_dir))


def dedupe_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ticket row once."""
    return registry.dedupe_rows(load_table(spark, tables_dir, "tickets"))


def latest_ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loaded version of each ticket id; rows without an id all stay."""
    return versions.latest_ticket_versions(load_table(spark, tables_dir, "tickets"))


def ticket_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket ids that came back with changed values, and which fields changed."""
    return versions.ticket_corrections(load_table(spark, tables_dir, "tickets"))


# ------------------------------------------------------------ integrity and register checks


def officer_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct issuing officer ids, those belonging to police officers, and the rest."""
    t = _three(spark, tables_dir)
    return integrity.officer_integrity(t["tickets"], t["people"])


def plate_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ticket plates, those in the vehicle register, and the rest."""
    t = _three(spark, tables_dir)
    return integrity.plate_integrity(t["tickets"], t["automobiles"])


def owner_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicle owners, those in the people register, and the rest."""
    t = _three(spark, tables_dir)
    return integrity.owner_integrity(t["automobiles"], t["people"])


def missing_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket plates missing from the register, with counts and near matches."""
    t = _three(spark, tables_dir)
    return integrity.missing_plates(t["tickets"], t["automobiles"])


def suggest_registered_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered plates at most one typing slip away from each ticket plate that is missing from the register."""
    t = _three(spark, tables_dir)
    return slips.suggest_registered_plates(t["tickets"], t["automobiles"])


def missing_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officer ids on tickets that match no police officer, and whether someone else holds them."""
    t = _three(spark, tables_dir)
    return integrity.missing_officers(t["tickets"], t["people"])


def duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids stored more than once, and whether the copies are identical."""
    return registry.duplicate_people(load_table(spark, tables_dir, "people"))


def shared_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name pairs held by more than one person id."""
    return registry.shared_names(load_table(spark, tables_dir, "people"))


def role_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose profession resembles the officer role but is not exactly it."""
    return registry.role_case_variants(load_table(spark, tables_dir, "people"))


def dedupe_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct people row once."""
    return registry.dedupe_rows(load_table(spark, tables_dir, "people"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the three tables with its position and type, and each table's row count."""
    return profiling.table_profile(_as_stored(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and shares for every column of the three tables."""
    return profiling.null_profile(_as_stored(spark, tables_dir))


def value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values in every column of the three tables; five sample rows of each table are written beside it."""
    tables, samples = _as_stored(spark, tables_dir), new_work_dir(spark, "sample_rows")
    write_tables({f"{samples}/{name}": df.limit(5) for name, df in tables.items()})
    return profiling.value_profile(tables)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: loaded tickets, late ones, unreadable times and the largest delay."""
    return profiling.late_arrivals(load_table(spark, tables_dir, "tickets"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded file: rows, distinct and null ids, unreadable times and the span of ticket times."""
    return profiling.load_audit(load_table(spark, tables_dir, "tickets"))


# ------------------------------------------------------------ officers


def tickets_per_officer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per police officer group."""
    return leaderboards.tickets_per_officer(_valid(spark, tables_dir), load_table(spark, tables_dir, "people"))


def tickets_per_officer_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per police officer group after removing repeated people rows."""
    people = registry.dedupe_rows(load_table(spark, tables_dir, "people"))
    return leaderboards.tickets_per_officer(_valid(spark, tables_dir), people)


def top_officer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The police officer who issued the most valid tickets."""
    return leaderboards.top_officer(tickets_per_officer(spark, tables_dir))


def officer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every police officer group ranked by valid tickets; ties share a rank."""
    return leaderboards.officer_ranking(tickets_per_officer(spark, tables_dir))


def top_officer_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year, the officer id with the most valid tickets."""
    return leaderboards.top_officer_per_year(_valid(spark, tables_dir), load_table(spark, tables_dir, "people"))


def officer_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per officer id and calendar month."""
    return leaderboards.officer_monthly_counts(_valid(spark, tables_dir), load_table(spark, tables_dir, "people"))


def officer_zone_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per officer id, valid tickets by school-zone and work-zone combination."""
    return leaderboards.officer_zone_mix(_valid(spark, tables_dir), load_table(spark, tables_dir, "people"))


# ------------------------------------------------------------ fees


def ticket_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fee of every ticket."""
    return fees.ticket_fees(load_table(spark, tables_dir, "tickets"))


def tickets_with_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid ticket with its registered owners and fee."""
    t = _three(spark, tables_dir)
    return fees.tickets_with_owner(_valid(spark, tables_dir), t["automobiles"], t["people"])


def fees_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fees and tickets per vehicle owner over all of the owner's vehicles."""
    t = _three(spark, tables_dir)
    return fees.fees_per_owner(_valid(spark, tables_dir), t["automobiles"], t["people"])


def top_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten owners with the highest total fees."""
    return fees.top_payers(fees_per_owner(spark, tables_dir))


def top_payers_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten owners with the highest fees after removing repeated people rows."""
    t = _three(spark, tables_dir)
    people = registry.dedupe_rows(t["people"])
    return fees.top_payers(fees.fees_per_owner(_valid(spark, tables_dir), t["automobiles"], people))


def payer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every owner ranked by total fees; ties share a rank."""
    return fees.payer_ranking(fees_per_owner(spark, tables_dir))


def fees_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets and fees per calendar month."""
    return fees.fees_by_month(_valid(spark, tables_dir))


def fees_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets and fees per zone combination."""
    return fees.fees_by_zone(_valid(spark, tables_dir))


def fees_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets and fees per plate, flagging plates missing from the register."""
    return fees.fees_per_vehicle(_valid(spark, tables_dir), load_table(spark, tables_dir, "automobiles"))


def cumulative_fees_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner id, monthly fees and their running total."""
    t = _three(spark, tables_dir)
    return fees.cumulative_fees_per_owner(_valid(spark, tables_dir), t["automobiles"], t["people"])


def repeat_offender_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates with at least ten valid tickets, with first and last ticket times."""
    return fees.repeat_offender_plates(_valid(spark, tables_dir))


# ------------------------------------------------------------ trends


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time, year, month, year-month key and month name of every ticket."""
    return trends.calendar_parts(load_table(spark, tables_dir, "tickets"))


def top_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three months with the most valid tickets."""
    return trends.top_months(_valid(spark, tables_dir))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per year."""
    return trends.yearly_trend(_valid(spark, tables_dir))


def month_of_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per month of the year, over all years (seasonality)."""
    return trends.month_of_year_trend(_valid(spark, tables_dir))


def year_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per year and month."""
    return trends.year_month_trend(_valid(spark, tables_dir))


def trend_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the year in which ticketing peaks and months from which it lies on another level, overall and per officer."""
    return findings.trend_findings(_valid(spark, tables_dir))


def yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's valid tickets against the year before."""
    return trends.yearly_change(_valid(spark, tables_dir))


def monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's valid tickets against the month before."""
    return trends.monthly_change(_valid(spark, tables_dir))


def trend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per month, per year and overall in one result."""
    return trends.trend_rollup(_valid(spark, tables_dir))


def daily_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per calendar day."""
    return trends.daily_ticket_counts(_valid(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per hour of the day."""
    return trends.hour_of_day_profile(_valid(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per day of the week."""
    return trends.weekday_profile(_valid(spark, tables_dir))


def speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets per posted limit and recorded reading."""
    return trends.speed_histogram(_valid(spark, tables_dir))


# ------------------------------------------------------------ estimates


def approx_distinct_plates_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, exact valid tickets and an estimate of distinct plates."""
    return estimates.approx_distinct_plates_per_month(_valid(spark, tables_dir))


def approx_officer_distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per officer id, exact valid tickets and an estimate of distinct plates."""
    return estimates.approx_officer_distinct_plates(_valid(spark, tables_dir))


def approx_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posted limit, estimated median, 90th and 99th percentile readings."""
    return estimates.approx_reading_quantiles(_valid(spark, tables_dir))


def approx_load_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load month, estimated median and 95th percentile delay to load."""
    return estimates.approx_load_latency_quantiles(load_table(spark, tables_dir, "tickets"))


def monthly_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A least-squares line through monthly valid-ticket counts."""
    return estimates.monthly_trend_fit(_valid(spark, tables_dir))


def officer_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officer-months far from the officer's own monthly average."""
    return estimates.officer_count_anomalies(_valid(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent random sample of valid tickets for audit."""
    return estimates.audit_sample(quality.valid_tickets(load_table(spark, tables_dir, "tickets")))


# ------------------------------------------------------------ register and ticketing checks


def officer_plate_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuing officer id, the plate with the most valid tickets and its share of them."""
    return leaderboards.plate_concentration(quality.valid_tickets(load_table(spark, tables_dir, "tickets")))


def minor_owner_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tickets whose registered owner was under 18, or not yet born, at ticket time."""
    t = _three(spark, tables_dir)
    return fees.minor_owner_tickets(quality.valid_tickets(t["tickets"], keep_event_fields=True), t["automobiles"], t["people"])


def ticket_times_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket's time by the first of the devices' four layouts that its text fits."""
    return times_by_layout(load_table(spark, tables_dir, "tickets"))


def plate_owner_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations of plates with several owners, with the valid tickets and fees that fall to each."""
    valid = quality.valid_tickets(load_table(spark, tables_dir, "tickets"), keep_event_fields=True)
    return fees.fees_by_registration(valid, load_table(spark, tables_dir, "registrations"))


def double_ticketed_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops stored as several tickets of one plate, each at most ten minutes after the one before."""
    return stops.double_ticketed_stops(load_table(spark, tables_dir, "tickets"))
