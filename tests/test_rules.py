"""Fee schedule, the nine rules, and the hand-checked edge tables."""

import datetime as dt

from pyspark.sql import functions as F

from ticketflow.functions.fees import fee
from ticketflow.operators import fees, integrity, leaderboards, quality, registry, trends
from tests.fixtures import TICKETS, edge_tables


def test_fee_schedule_including_half_known_flags(spark):
    rows = [(True, True, 120), (True, False, 60), (False, True, 60), (False, False, 30),
            (None, None, 0), (None, True, 0), (True, None, 0), (None, False, 0), (False, None, 0)]
    df = spark.createDataFrame(rows, "s boolean, w boolean, expected int")
    got = df.select(fee("s", "w").alias("fee"), "expected").collect()
    assert all(r.fee == r.expected for r in got)


def test_date_rules_for_any_reference_date(spark):
    loaded = dt.datetime(2024, 1, 1)
    rows = [(f"{year}", "KL 9", "O7", 4, False, 50, f"{year}-12-31", False, "f", loaded) for year in (2017, 2019, 2020, 2021)]
    tickets = spark.createDataFrame(rows, TICKETS)
    before, future = "Invalid year (before 2020)", "Invalid future date"
    for as_of, expected in [
        (2018, [[before], [before, future], [future], [future]]),
        (2019, [[before], [before], [future], [future]]),
        (2020, [[before], [before], [], [future]]),
        (2022, [[before], [before], [], []]),
    ]:
        rules = quality.ticket_rules(dt.date(as_of, 6, 1))
        got = {r.id: r.validation_errors for r in quality.validate(tickets, rules).collect()}
        assert [got[r[0]] for r in rows] == expected
        assert quality.valid_tickets(tickets, rules).count() == sum(not e for e in expected)


def test_edge_summary_and_breakdown(spark):
    tickets, _, _ = edge_tables(spark)
    v = quality.validate(tickets)
    s = quality.quality_summary(v).collect()[0]
    assert (s.total_records, s.valid_records, s.invalid_records, s.quality_score) == (9, 6, 3, 66.67)
    labels = {r.error_type: r["count"] for r in quality.error_breakdown(v).collect()}
    assert labels == {r.label: 1 for r in quality.ticket_rules()}


def test_edge_key_checks(spark):
    tickets, people, autos = edge_tables(spark)
    o = integrity.officer_integrity(tickets, people).collect()[0]
    assert tuple(o) == (4, 2, 2)
    p = integrity.plate_integrity(tickets, autos).collect()[0]
    assert tuple(p) == (6, 4, 2)
    w = integrity.owner_integrity(autos, people).collect()[0]
    assert tuple(w) == (3, 2, 1)


def test_edge_officers_owners_and_trends(spark):
    tickets, people, autos = edge_tables(spark)
    valid = quality.valid_tickets(tickets)
    per_officer = {r.officer_id: r.ticket_count for r in leaderboards.tickets_per_officer(valid, people).collect()}
    assert per_officer == {"O2": 4, "O1": 3}
    deduped = leaderboards.tickets_per_officer(valid, registry.dedupe_rows(people))
    assert {r.officer_id: r.ticket_count for r in deduped.collect()} == {"O1": 3, "O2": 2}
    owners = {r.person_id: (r.total_fees_paid, r.number_of_tickets)
              for r in fees.fees_per_owner(valid, autos, people).collect()}
    assert owners == {"C1": (150, 2), "C2": (120, 2)}
    yearly = {r.year: r.ticket_count for r in trends.yearly_trend(valid).collect()}
    assert yearly == {None: 1, 2020: 1, 2022: 3, 2024: 1}
    top = trends.top_months(valid, 1).collect()[0]
    assert (top.year_month, top.ticket_count) == ("20223", 2)


def test_time_text_layouts(spark):
    texts = ["2024-02-29 23:59:59", "2024-02-29T01:02:03", "2024-02-29", "2023-02-29", "2024-13-01",
             "2024-01-01 24:00:00", "01/02/2024 10:00", "", " 2024-01-01", "2024-01-01 ", "N/A", None]
    df = spark.createDataFrame([(t,) for t in texts], "ticket_time string")
    got = trends.calendar_parts(df.withColumn("id", F.lit("x"))).collect()
    parsed = {r.ticket_time: (r.year, r.month, r.year_month, r.month_name) for r in got}
    assert parsed["2024-02-29 23:59:59"] == (2024, 2, "20242", "Feb")
    assert parsed["2024-02-29T01:02:03"] == (2024, 2, "20242", "Feb")
    assert parsed["2024-02-29"] == (2024, 2, "20242", "Feb")
    for bad in texts[3:]:
        assert parsed[bad] == (None, None, None, None)


def test_strict_rules_add_reading_and_time_checks(spark):
    tickets, _, _ = edge_tables(spark)
    v = quality.validate(tickets, quality.strict_ticket_rules())
    got = {r.id: r.validation_errors for r in v.collect()}
    assert got["e4"] == ["Invalid speed reading"]
    assert got["e5"] == ["Invalid timestamp"]
    assert got["e6"] == ["Invalid speed reading"]
    assert got["e1"] == []


def test_missing_keys_flag_near_matches_and_other_roles(spark):
    tickets, people, autos = edge_tables(spark)
    # Made-up extra tickets: a plate typed in lower case without its space, and an unknown officer id.
    extra = spark.createDataFrame(
        [("e9", "cd34", "O3", 7, False, 30, "2022-01-01", False, "f2", None),
         ("e10", "QQ 11", "X9", 7, False, 30, "2022-01-01", False, "f2", None)],
        TICKETS,
    )
    all_tickets = tickets.unionByName(extra)
    plates = {r.license_plate: (r.ticket_count, r.near_match) for r in integrity.missing_plates(all_tickets, autos).collect()}
    assert plates == {"ZZ 99": (1, False), "cd34": (1, True), "QQ 11": (1, False)}
    officers = {r.officer_id: (r.ticket_count, r.in_people) for r in integrity.missing_officers(all_tickets, people).collect()}
    assert officers == {"O3": (2, True), "X9": (1, False)}


def test_late_arrival_boundary_and_load_audit(spark):
    import datetime as dt

    from ticketflow.operators import profiling

    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    seven = dt.timedelta(days=7)
    rows = [
        ("L1", "P", "O1", 5, False, 30, "2024-03-01 12:00:00", False, "f1", t0 + seven),
        ("L2", "P", "O1", 5, False, 30, "2024-03-01 12:00:00", False, "f1", t0 + seven + dt.timedelta(microseconds=1)),
        ("L3", "P", "O1", 5, False, 30, "N/A", False, "f1", t0 + seven),
        (None, "P", "O1", 5, False, 30, "2024-02-01", False, "f1", t0 + seven),
    ]
    df = spark.createDataFrame(rows, TICKETS)
    late = profiling.late_arrivals(df).collect()
    assert [(r.load_date, r.loaded_tickets, r.late_tickets, r.unparsed, r.max_lag_days) for r in late] == [
        (dt.date(2024, 3, 8), 4, 2, 1, 36)
    ]
    audit = profiling.load_audit(df).collect()[0]
    assert (audit.rows, audit.distinct_ids, audit.null_ids, audit.unparsed_times) == (4, 3, 1, 1)
    assert (audit.min_event_time, audit.max_event_time) == (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1, 12))
