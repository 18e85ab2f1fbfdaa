"""Odd deliveries and late tickets. All files, names and plates here are made up for the tests."""

import datetime as dt

import pytest

from tests.fixtures import LOADED, TICKETS
from ticketflow.functions.calendar import times_by_layout, with_event_fields
from ticketflow.operators import fees, leaderboards, registry
from ticketflow.plans import ingest
from ticketflow.sources import files, landing

GOOD = '{"id": "a", "speed_limit": 30}'


def landed(spark, name, body):
    return spark.createDataFrame([(name, LOADED, body)], "file_name string, arrived_at timestamp, body string")


@pytest.mark.parametrize("body, ids, listed", [
    ('{"speeding_tickets": [%s, "text", {"id": "b"}]}' % GOOD, ["a", None, "b"], []),
    ('{"speeding_tickets": [%s]} trailing' % GOOD, [], ["unreadable_file"]),
    ('{"speeding_tickets": [%s]} {"speeding_tickets": [%s]}' % (GOOD, GOOD), [], ["unreadable_file"]),
    ('{"speeding_tickets": [%s' % GOOD, [], ["unreadable_file"]),
    ('{"speeding_tickets": [{"id": "c", "speed_limit": "fast"}]}', ["c"], ["bad_record"]),
    ('{"speeding_tickets": null}', [], []),
])
def test_one_fault_does_not_take_a_ticket_file_along(spark, body, ids, listed):
    table = landed(spark, "1_speeding_tickets_1.json", body)
    assert [r.id for r in landing.read_tickets_json(table).collect()] == ids
    assert [r.reason for r in landing.quarantine_bad_records(table).collect()] == listed


HEADER = "id|first_name|last_name|sex|address|phone_number|profession|company|date_of_birth"


def test_people_columns_follow_each_files_header(spark, tmp_path):
    names = HEADER.split("|")
    (tmp_path / "1_people_1.csv").write_text("|".join(names) + "\np1|Ann|A|F|x|1|Cook|c|1980-01-02\n")
    (tmp_path / "1_people_2.csv").write_text("|".join(names[::-1]) + "\n1981-01-02|c|Cook|1|x|F|B|Bea|p2\n")
    (tmp_path / "1_people_3.csv").write_text("|".join(["extra", *names]) + "\ne|p3|Cy|C|M|x|1|Cook|c|1982-01-02\n")
    (tmp_path / "1_people_4.csv").write_text("id|last_name\np4|D\n")
    table = files.load_folder(spark, str(tmp_path))
    got = {r.id: (r.first_name, r.last_name, r.date_of_birth and r.date_of_birth.year) for r in table.people.collect()}
    assert got == {"p1": ("Ann", "A", 1980), "p2": ("Bea", "B", 1981), "p3": ("Cy", "C", 1982), "p4": (None, "D", None)}
    assert table.tickets.count() == table.automobiles.count() == 0


def test_layouts_and_line_breaks(spark):
    texts = ["2023-05-01 10:11:12", "2023-05-01 10:11:12\n", "2023-05-01T00:00:00", "01/02/2023 04:05", "31/02/2023 04:05", "", None]
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, ticket_time string")
    rows = {r.id: r for r in times_by_layout(table).collect()}
    assert rows["3"].event_time == dt.datetime(2023, 2, 1, 4, 5) and rows["3"].layout == "dd/MM/yyyy HH:mm"
    assert [rows[str(i)].layout is None for i in range(7)] == [False, True, False, False, True, True, True]
    known = {r.id: r.event_time for r in with_event_fields(table).collect()}
    assert {i: None if rows[i].layout == "dd/MM/yyyy HH:mm" else rows[i].event_time for i in rows} == known


def tickets(spark, rows):
    full = [(i, plate, officer, 5, False, 30, time, False, "f", LOADED) for i, plate, officer, time in rows]
    return spark.createDataFrame(full, TICKETS)


def test_officer_plate_concentration(spark):
    rows = [("1", "B", "o", "2022-01-01"), ("2", "A", "o", "2022-01-01"), ("3", "A", "p", "2022-01-01"), ("4", "C", "p", "2022-01-02"), ("5", "C", "p", "2022-01-02")]
    got = {r.officer_id: tuple(r)[1:] for r in leaderboards.plate_concentration(tickets(spark, rows)).collect()}
    assert got == {"o": (2, "A", 1, 0.5), "p": (3, "C", 2, 2 / 3)}


def test_minor_owners(spark):
    people = spark.createDataFrame([("k", "K", "L", dt.date(2004, 2, 29))], "id string, first_name string, last_name string, date_of_birth date")
    autos = spark.createDataFrame([("k", "A")], "person_id string, license_plate string")
    rows = [("1", "A", "o", "2022-02-28"), ("2", "A", "o", "2022-03-01"), ("3", "A", "o", "2003-01-01"), ("4", "A", "o", "?")]
    got = {r.id: r.age for r in fees.minor_owner_tickets(tickets(spark, rows), autos, people).collect()}
    assert got == {"1": 17, "3": -2}


def test_fees_by_registration(spark):
    day = dt.date
    register = [(1, "A", "k", day(2022, 1, 1)), (3, "A", "m", day(2022, 2, 1)), (2, "A", None, day(2022, 2, 1)), (4, "B", "k", day(2022, 1, 1)), (5, "A", "m", None)]
    register = spark.createDataFrame(register, "registration_id long, license_plate string, person_id string, registered_on date")
    rows = [("1", "A", "o", "2021-12-31"), ("2", "A", "o", "2022-01-31"), ("3", "A", "o", "2022-02-01"), ("4", "A", "o", "2022-02-01"), ("5", "B", "o", "2022-02-01")]
    got = {r.registration_id: (r.ticket_count, r.total_fees) for r in fees.fees_by_registration(tickets(spark, rows), register).collect()}
    assert got == {1: (1, 30), 2: (0, 0), 3: (2, 60), 5: (0, 0)}


def test_roles_with_other_white_space(spark):
    people = spark.createDataFrame([("1", "Police Officer\t", "c"), ("2", "Police Officer", "c"), ("3", " police officer", "c")], "id string, profession string, company string")
    assert {r.id for r in registry.role_case_variants(people).collect()} == {"1", "3"}


def test_enriched_table_by_month_and_without_valid_tickets(spark, tmp_path):
    people = spark.createDataFrame([("k", "K", "L")], "id string, first_name string, last_name string")
    autos = spark.createDataFrame([("k", "A")], "person_id string, license_plate string")
    rows = tickets(spark, [("1", "A", "o", "2022-02-28"), ("2", "B", "o", "2022-03-01")])
    out = ingest.run_enriched(rows, autos, people, str(tmp_path / "some"))
    assert {(r.id, r.month, r.person_id) for r in out.collect()} == {("1", 2, "k"), ("2", 3, None)}
    assert {p.name for p in (tmp_path / "some" / "year=2022").iterdir() if p.is_dir()} == {"month=2", "month=3"}
    assert ingest.run_enriched(rows.limit(0), autos, people, str(tmp_path / "none")).count() == 0
