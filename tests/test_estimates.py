"""Sketch estimates within their stated errors, fits against numpy, and the audit sample's bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from ticketflow.functions.calendar import event_time_parts
from ticketflow.operators import estimates, quality
from ticketflow.sources.tables import load_tables


def test_distinct_plate_estimates_within_ten_percent(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    valid = quality.valid_tickets(t.tickets)
    ev = event_time_parts("ticket_time")
    exact = {
        (r.year, r.month): r.n
        for r in valid.select(ev.year.alias("year"), ev.month.alias("month"), "license_plate")
        .filter("year IS NOT NULL").groupBy("year", "month")
        .agg(F.count_distinct("license_plate").alias("n")).collect()
    }
    got = estimates.approx_distinct_plates_per_month(valid).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_plates - exact[(r.year, r.month)]) <= 0.1 * exact[(r.year, r.month)]
    per_officer = {r.officer_id: r.n for r in valid.groupBy("officer_id")
                   .agg(F.count_distinct("license_plate").alias("n")).collect()}
    for r in estimates.approx_officer_distinct_plates(valid).collect():
        assert abs(r.approx_plates - per_officer[r.officer_id]) <= 0.1 * per_officer[r.officer_id]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_quantiles_within_rank_error(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    valid = quality.valid_tickets(t.tickets)
    groups = {}
    for r in valid.filter("recorded_mph_over_limit IS NOT NULL").select("speed_limit", "recorded_mph_over_limit").collect():
        groups.setdefault(r.speed_limit, []).append(r.recorded_mph_over_limit)
    for r in estimates.approx_reading_quantiles(valid).collect():
        vals = groups[r.speed_limit]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)


def test_trend_fit_matches_numpy(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    valid = quality.valid_tickets(t.tickets)
    ev = event_time_parts("ticket_time")
    pts = valid.select(ev.year.alias("y"), ev.month.alias("m")).filter("y IS NOT NULL").groupBy("y", "m").count().collect()
    x = np.array([(r.y - 2020) * 12 + r.m - 1 for r in pts], float)
    c = np.array([r["count"] for r in pts], float)
    slope, intercept = np.polyfit(x, c, 1)
    r2 = 1 - ((c - (intercept + slope * x)) ** 2).sum() / ((c - c.mean()) ** 2).sum()
    got = estimates.monthly_trend_fit(valid).collect()[0]
    assert got.months == len(pts)
    assert math.isclose(got.slope, slope, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(got.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(got.r2, r2, rel_tol=1e-7, abs_tol=1e-12)


def test_audit_sample_bounds_and_repeatability(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    valid = quality.valid_tickets(t.tickets)
    n_by = {r.officer_id: r["count"] for r in valid.groupBy("officer_id").count().collect()}
    s = estimates.audit_sample(valid)
    k_by = {r.officer_id: r["count"] for r in s.groupBy("officer_id").count().collect()}
    for officer, n in n_by.items():
        k = k_by.get(officer, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2
    assert sorted(map(tuple, s.collect()), key=str) == sorted(map(tuple, estimates.audit_sample(valid).collect()), key=str)


def test_audit_sample_holds_for_each_of_many_officers(spark):
    # 20,000 officers of 300 tickets, and one with as many as all others together.
    officer = F.when(F.col("id") % 2 == 0, F.lit("busy")).otherwise((F.col("id") % 40_000).cast("string"))
    tickets = spark.range(12_000_000).select(officer.alias("officer_id"), "id")
    drawn = estimates.audit_sample(tickets)
    counts = drawn.groupBy("officer_id").agg(F.count("*").alias("n"), F.count_distinct("id").alias("different")).collect()
    got = {r.officer_id: r.n for r in counts}
    assert all(r.n == r.different for r in counts)
    assert abs(got.pop("busy") - 60_000) <= 1
    assert max(got.values()) <= 4
    assert 59_000 < sum(got.values()) < 61_000


def test_audit_sample_is_fair_to_officers_with_few_tickets(spark):
    for size in (1, 20):
        officer = F.floor(F.col("id") / size).cast("string")
        drawn = estimates.audit_sample(spark.range(400_000).select(officer.alias("officer_id"), "id")).count()
        assert abs(drawn - 4000) < 4 * math.sqrt(4000)


def test_load_latency_quantiles_within_rank_error(spark, data_dir):
    from ticketflow.functions.calendar import with_event_fields

    t = load_tables(spark, f"{data_dir}/sf0.01")
    ev = with_event_fields(t.tickets).filter("event_time IS NOT NULL")
    rows = ev.select(
        F.year(F.to_utc_timestamp("loaded_at", spark.conf.get("spark.sql.session.timeZone"))).alias("y"),
        F.month(F.to_utc_timestamp("loaded_at", spark.conf.get("spark.sql.session.timeZone"))).alias("m"),
        F.floor((F.unix_micros("loaded_at") - F.unix_micros("event_time")) / 1_000_000).alias("lat"),
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.y, r.m), []).append(r.lat)
    got = estimates.approx_load_latency_quantiles(t.tickets).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.load_year, r.load_month)]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_seconds) and _rank_ok(vals, 0.95, r.p95_seconds)
