"""Properties that hold on any input: counts add up, and results do not depend on partitioning or ANSI mode."""

from collections import Counter

import pytest

from ticketflow.operators import fees, quality, trends
from ticketflow.plans import reports
from ticketflow.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return load_tables(spark, f"{data_dir}/odd")


def test_counts_add_up(odd):
    v = quality.validate(odd.tickets)
    s = quality.quality_summary(v).collect()[0]
    assert s.valid_records + s.invalid_records == s.total_records == odd.tickets.count()
    valid = quality.valid_tickets(odd.tickets)
    n = valid.count()
    assert n == s.valid_records
    for trend in (trends.yearly_trend, trends.year_month_trend, trends.month_of_year_trend,
                  trends.daily_ticket_counts, trends.hour_of_day_profile, trends.weekday_profile,
                  trends.speed_histogram):
        assert sum(r.ticket_count for r in trend(valid).collect()) == n
    zones = fees.fees_by_zone(valid).collect()
    assert sum(r.ticket_count for r in zones) == n


def test_partitioning_does_not_change_results(spark, data_dir):
    d = f"{data_dir}/odd"
    base = Counter(tuple(r) for r in reports.fees_per_owner(spark, d).collect())
    t = load_tables(spark, d)
    shuffled = fees.fees_per_owner(quality.valid_tickets(t.tickets.repartition(13)), t.automobiles.repartition(3),
                                   t.people.repartition(5))
    assert Counter(tuple(r) for r in shuffled.collect()) == base


@pytest.mark.parametrize("name", ["validate_tickets", "top_months", "late_arrivals", "payer_ranking"])
def test_ansi_mode_does_not_change_results(spark, data_dir, name):
    d = f"{data_dir}/odd"
    job = getattr(reports, name)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = Counter(tuple(map(str, r)) for r in job(spark, d).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = Counter(tuple(map(str, r)) for r in job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def test_session_time_zone_does_not_change_calendar(spark, data_dir):
    d = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, reports.year_month_trend(spark, d).collect()), key=str)
        late_utc = sorted(map(tuple, reports.late_arrivals(spark, d).collect()), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = sorted(map(tuple, reports.year_month_trend(spark, d).collect()), key=str)
        late_west = sorted(map(tuple, reports.late_arrivals(spark, d).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == west
    assert late_utc == late_west
