"""Stored results that are kept up to date equal a full run. All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.fixtures import TICKETS
from ticketflow.operators import merge, ownership, quality, report, stops
from ticketflow.operators.versions import latest_ticket_versions
from ticketflow.plans import upkeep
from ticketflow.plans.workspace import new_work_dir
from ticketflow.sources.landing import landed_tickets
from ticketflow.sources.tables import load_table

UTC = dt.timezone.utc


def values(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refreshed_answers_equal_a_full_run(spark, data_dir):
    d = f"{data_dir}/odd"
    tickets, people, autos = (load_table(spark, d, t) for t in ("tickets", "people", "automobiles"))
    new = landed_tickets(load_table(spark, d, "landing_files"))
    merged = merge.upsert_tickets(tickets, new)
    full = values(report.answers(quality.valid_tickets(merged), people, autos))

    out = new_work_dir(spark, "totals")
    upkeep.store_totals(latest_ticket_versions(tickets), people, autos, f"{out}/t")
    first = upkeep.refresh_answers(tickets, new, people, autos, f"{out}/t", f"{out}/c1", 1)
    assert values(first.drop("previous_value")) == full
    # A refresh that is run again under its number, and one without news, change nothing.
    assert values(upkeep.refresh_answers(tickets, new, people, autos, f"{out}/t", f"{out}/c2", 1)) == values(first)
    second = upkeep.refresh_answers(merged, new, people, autos, f"{out}/t", f"{out}/c3", 2)
    assert values(second.drop("previous_value")) == full and second.where("value <> previous_value").count() == 0
    rows = spark.read.schema(upkeep.TOTALS).parquet(f"{out}/t").groupBy("version").count().collect()
    rows = {r["version"]: r["count"] for r in rows}
    assert 2 not in rows and 0 < rows[1] < 2 * rows[0]

    def group_values(df):
        return values(df.where("value <> 0").select(*report.GROUP, "value"))

    now = quality.valid_tickets(merged).withColumn("change", F.lit(1))
    assert group_values(upkeep.read_totals(spark, f"{out}/t", 3)) == group_values(report.totals(now, people, autos))


def test_tickets_that_did_not_land_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def tickets(ids, day):
        at = dt.datetime(2024, 1, day)
        return session.createDataFrame([(i, "P", "O", 5, False, 30, "2023-01-01", False, f"{day}.json", at) for i in ids], TICKETS)

    stored = tickets([None, *map(str, range(5000))], 2)
    # Of the landed ones 10 are corrections, 10 are older than what is stored and 10 are new.
    landed = tickets([None, *map(str, range(10)), *map(str, range(5000, 5010))], 3).union(tickets(map(str, range(10, 20)), 1))
    kept = {r.id for r in report.may_have_landed(stored, landed).collect()} - {None}
    assert {str(i) for i in range(20)} <= kept and len(kept) < 40
    changes = report.ticket_changes(stored, landed)
    assert "SortMergeJoin" not in changes._jdf.queryExecution().executedPlan().toString()
    expected = [(-1, str(i), "2.json") for i in range(10)] + [(1, str(i), "3.json") for i in [*range(10), *range(5000, 5010)]]
    assert values(changes.select("change", "id", "source_file")) == sorted(expected, key=repr)


def test_profile_by_days(spark, data_dir):
    tickets = load_table(spark, f"{data_dir}/sf0.001", "tickets")
    middle = dt.datetime(2022, 6, 1, tzinfo=UTC)
    out = new_work_dir(spark, "profiles")
    upkeep.profile_new_days(tickets.where(F.col("loaded_at") < F.lit(middle)), out, first=True)
    # Rows of days already profiled are not read again: changing them changes nothing.
    later = tickets.where(F.col("loaded_at") >= F.lit(middle)).union(tickets.where(F.col("loaded_at") < F.lit(middle)).limit(50))
    got = upkeep.profile_new_days(later, out)
    rows = tickets.select("loaded_at", *[c for c in tickets.columns if c != "loaded_at"]).toPandas()
    days = rows["loaded_at"].dt.date
    found = {(r.load_date, r.column_name): r for r in got.collect()}
    assert len(found) == days.nunique() * len(tickets.columns)
    for day in sorted(set(days))[::40] + [max(days)]:
        part = rows[days <= day]
        for column in tickets.columns:
            r = found[day, column]
            assert r.row_count == len(part) and r.null_count == part[column].isna().sum()
            assert abs(r.approx_distinct - part[column].nunique()) <= 0.1 * part[column].nunique()
            if column in ("speed_limit", "recorded_mph_over_limit"):
                ordered = sorted(part[column].dropna())
                near = -(-len(ordered) // 50)
                at = -(-len(ordered) // 2) - 1
                assert ordered[max(0, at - near)] <= r.approx_median <= ordered[min(len(ordered) - 1, at + near)]
            else:
                assert r.approx_median is None
    empty = upkeep.profile_new_days(tickets.limit(0), new_work_dir(spark, "profiles"), first=True)
    assert empty.count() == 0


def test_registration_history_against_plain_python(spark):
    draw = random.Random(4)
    start = dt.date(2022, 1, 1)
    owners = ["A", "B", "C", None]
    stored = [(i, draw.choice("PQR"), draw.choice(owners), draw.choice([None, *[start + dt.timedelta(d) for d in range(12)]])) for i in range(60)]
    files = [(f"{i}.xml", dt.datetime(2022, 1, draw.randint(1, 12), draw.randint(0, 23), tzinfo=UTC)) for i in range(12)]
    landed = [(draw.choice(["P", "Q", "R", "S", None]), draw.choice(owners), *draw.choice(files)) for _ in range(30)]
    got = ownership.ownership_periods(
        spark.createDataFrame(stored, "registration_id long, license_plate string, person_id string, registered_on date"),
        spark.createDataFrame(landed, "license_plate string, person_id string, file_name string, first_arrived_at timestamp"),
    )
    best = {}
    for number, plate, owner, day in stored:
        if day is not None:
            best.setdefault((plate, day), []).append(((0, number), owner))
    for plate, owner, name, at in landed:
        if plate is not None:
            best.setdefault((plate, at.date()), []).append(((1, at, name, owner or ""), owner))
    expected = []
    for plate in "PQRS":
        rows = []
        for day in sorted(d for p, d in best if p == plate):
            owner = max(best[plate, day], key=lambda e: e[0])[1]
            if not rows or rows[-1][0] != owner:
                rows.append((owner, day))
        expected += [(plate, o, d, rows[i + 1][1] if i + 1 < len(rows) else None) for i, (o, d) in enumerate(rows)]
    assert values(got) == sorted(expected, key=repr) and len(expected) > 15


def test_stops_at_the_edge_of_the_gap(spark):
    def ticket(number, plate, time):
        return (number, plate, "O1", 5, False, 30, time, False, "f.json", dt.datetime(2024, 1, 1))

    rows = [
        ticket("b", "P", "2023-01-01 00:00:00"), ticket("a", "P", "2022-12-31T23:50:00"), ticket("c", "P", "2023-01-01 00:10:00"),
        ticket("d", "P", "2023-01-01 00:20:01"), ticket("e", "P", "2023-01-01"), ticket("f", "Q", "2023-01-01 00:00:00"),
        ticket("f", "Q", "2023-01-01 00:00:00"), ticket(None, "Q", "2023-01-01 00:00:00"),
    ]
    got = stops.double_ticketed_stops(spark.createDataFrame(rows, TICKETS)).collect()
    assert [(r.license_plate, r.ticket_count, r.ticket_ids) for r in got] == [("P", 3, ["a", "b", "c"])]
