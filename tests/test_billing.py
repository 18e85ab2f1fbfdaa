"""Billing, the monthly summary, daily deliveries, load modes and value profiles, with answers worked out by hand.

All tickets, people and files here are made up for the tests.
"""

import datetime as dt

import pytest

from tests.fixtures import LOADED, TICKETS
from ticketflow.operators import billing, profiling
from ticketflow.plans import deliveries
from ticketflow.plans.billing import read_monthly_summary, refresh_summary, run_billing, store_summary
from ticketflow.sources import landing

REGISTRATIONS = "registration_id long, license_plate string, person_id string, registered_on date"


def ticket(key, plate, time, school=False, work=False, loaded=LOADED):
    return (key, plate, "O1", 5, school, 30, time, work, "f.json", loaded)


def test_a_ticket_is_charged_once_to_the_owner_of_that_day(spark, tmp_path):
    later = LOADED + dt.timedelta(days=1)
    tickets = spark.createDataFrame([
        ticket("first owner", "P", "2022-03-01 23:59:59", school=True),
        ticket("second owner", "P", "2022-03-02 00:00:00", school=True, work=True),
        ticket("before all", "P", "2021-12-31"),
        ticket("corrected", "P", "2022-01-05"),
        ticket("corrected", "Q", "2022-01-05", loaded=later),
        ticket("corrected", "Q", "2022-01-05", loaded=later),
        ticket("gone owner", "R", "2022-01-05"),
        ticket("nobody", "S", "2022-01-05"),
        ticket("unread", "P", "soon"),
        ticket("old", "P", "2019-01-05"),
        ticket(None, "P", "2022-01-05"),
        ticket(None, "P", "2022-01-05"),
    ], TICKETS)
    day = dt.date
    registrations = spark.createDataFrame([
        (1, "P", "a", day(2022, 1, 1)), (9, "P", "x", day(2022, 3, 2)), (10, "P", "b", day(2022, 3, 2)),
        (11, "P", "a", None), (3, "Q", "b", day(2020, 1, 1)), (4, "R", "gone", day(2020, 1, 1)), (5, "S", None, day(2020, 1, 1)),
    ], REGISTRATIONS)
    people = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    got = run_billing(tickets, registrations, people, str(tmp_path / "out")).drop("license_plate").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("first owner", "charged", 1, "a", 60), ("second owner", "charged", 10, "b", 120),
        ("corrected", "charged", 3, "b", 30), ("before all", "unregistered", None, None, None),
        ("gone owner", "unknown_owner", None, None, None), ("nobody", "unknown_owner", None, None, None),
        ("unread", "no_time", None, None, None), ("old", "invalid", None, None, None),
        (None, "invalid", None, None, None), (None, "invalid", None, None, None),
    ], key=str)
    assert spark.read.parquet(str(tmp_path / "out/charges")).count() == 3
    assert spark.read.parquet(str(tmp_path / "out/not_charged")).count() == 7
    assert billing.charges(tickets.limit(0), registrations, people).count() == 0


def test_only_changed_months_are_written_again(spark, tmp_path):
    summary = str(tmp_path / "summary")

    def refresh(rows, new, version):
        sides = [spark.createDataFrame(some, TICKETS) for some in (rows, new)]
        table = refresh_summary(*sides, summary, str(tmp_path / str(version)), version)
        return {tuple(r)[:2]: tuple(r)[2:] for r in table.collect()}

    def stored():
        return {tuple(r)[:2]: tuple(r)[2:4] for r in read_monthly_summary(spark, summary).collect()}

    january, unread = ticket("a", "P", "2022-01-05"), ticket("u", "P", "soon")
    first = [january, unread, ticket("b", "P", "2022-02-05")]
    store_summary(spark.createDataFrame(first, TICKETS), summary)
    assert stored() == {(2022, 1): (1, 30), (2022, 2): (1, 30), (None, None): (1, 30)}
    new = [january, ticket("b", "P", "2022-03-05", work=True, loaded=LOADED + dt.timedelta(days=1))]
    assert refresh(first, new, 1) == {
        (2022, 1): (1, 30, 1, 30, False), (None, None): (1, 30, 1, 30, False),
        (2022, 2): (0, 0, 1, 30, True), (2022, 3): (1, 60, 0, 0, True)}
    assert spark.read.parquet(summary).where("month = 1").count() == 1
    again = refresh([january, unread, new[1]], new, 2)
    assert again == {k: (*v, *v, False) for k, v in {(2022, 1): (1, 30), (None, None): (1, 30), (2022, 3): (1, 60)}.items()}
    assert len(stored()) == 4


HEADER = "id|first_name|last_name|sex|address|phone_number|profession|company|date_of_birth"
GOOD = '{"id": "t", "license_plate": "P", "officer_id": "o", "speed_limit": 30, "ticket_time": "2022-01-05", ' \
       '"school_zone_ind": true, "work_zone_ind": true}'
FILES = [
    ("1_speeding_tickets_1.json", 1, '{"speeding_tickets": [%s, {"id": "w", "speed_limit": "fast"}]}' % GOOD),
    ("1_speeding_tickets_1.json", 3, '{"speeding_tickets": [%s, {"id": "w", "speed_limit": "fast"}]}' % GOOD),
    ("1_speeding_tickets_2.json", 1, '{"speeding_tickets": [%s' % GOOD),
    ("1_people_1.csv", 1, f"{HEADER}\np1|A|A|F|x|1|Cook|c|1980-01-02\n\np2|short\n"),
    ("1_automobiles_1.xml", 2, "<automobiles><automobile><license_plate>007</license_plate><year>2001</year></automobile></automobiles>"),
    ("notes.txt", 3, "none"),
]


@pytest.fixture
def delivered(spark):
    rows = [(name, dt.datetime(2025, 1, day, 12), body) for name, day, body in FILES]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, body string")


def test_each_day_is_counted_with_its_missing_kinds(delivered):
    got = deliveries.daily_deliveries(delivered).orderBy("delivery_date").collect()
    assert [(r.delivery_date.day, *tuple(r)[1:]) for r in got] == [
        (1, 2, 1, 2, 0, ["automobiles"]),
        (2, 0, 0, 0, 1, ["tickets", "people"]),
        (3, 0, 0, 0, 0, ["tickets", "people", "automobiles"]),
    ]


def test_modes_keep_drop_or_refuse(delivered):
    got = {(r.file_name, r.mode): (r.loaded_records, r.refused) for r in deliveries.loads_by_mode(delivered).collect()}
    want = {
        "1_speeding_tickets_1.json": [(2, False), (1, False), (0, True)],
        "1_speeding_tickets_2.json": [(0, False), (0, False), (0, True)],
        "1_people_1.csv": [(2, False), (1, False), (0, True)],
        "1_automobiles_1.xml": [(1, False), (1, False), (1, False)],
    }
    assert got == {(name, mode): v for name, values in want.items() for mode, v in zip(landing.MODES, values, strict=True)}
    for mode in landing.MODES:
        loaded = sum(table.count() for table in landing.load_in_mode(delivered, mode).values())
        assert loaded == sum(n for (_, m), (n, _) in got.items() if m == mode)


def test_values_are_profiled_in_their_own_order(spark):
    odd = dt.datetime(1969, 12, 31, 23, 59, 59, 5)
    rows = [("b", 10, True, odd, None), ("B", 9, False, odd, None), ("b", 9, None, None, None), ("", 10, None, None, None)]
    table = spark.createDataFrame(rows, "s string, n long, b boolean, t timestamp, none date")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.column_name: tuple(r)[2:] for r in profiling.value_profile({"x": table}).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = "1969-12-31 23:59:59.000005"
    assert got == {
        "s": (3, "", "b", "b", 2), "n": (2, "9", "10", "9", 2), "b": (2, "false", "true", "false", 1),
        "t": (1, at, at, at, 2), "none": (0, None, None, None, 0),
    }
