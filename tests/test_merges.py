"""Version picking, merges, and the restartable incremental ticket load."""

import datetime as dt
import json
import time

from ticketflow.operators import merge, versions
from ticketflow.plans import ingest
from ticketflow.schemas import AUTOMOBILES, LANDING_FILES, PEOPLE, TICKET_COLUMNS
from tests.fixtures import TICKETS

D1, D2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_latest_versions_and_null_ids(spark):
    rows = [
        ("A", "P1", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        ("A", "P1", "O1", 2, True, 30, "2024-01-01", False, "f2", D2),
        ("A", "P1", "O1", 3, True, 30, "2024-01-01", False, "f0", D2),
        ("B", None, "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        ("B", "P2", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        (None, "P3", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        (None, "P3", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
    ]
    got = versions.latest_ticket_versions(spark.createDataFrame(rows, TICKETS)).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, []).append(r)
    assert [r.recorded_mph_over_limit for r in by_id["A"]] == [2]
    assert [r.license_plate for r in by_id["B"]] == ["P2"]
    assert len(by_id[None]) == 2


def test_upsert_people_prefers_latest_landed(spark):
    stored = spark.createDataFrame([
        ("P1", "Ann", "Lee", "F", "a", "1", "Cook", "X", None),
        ("P1", "Ann", "Lee", "F", "a", "1", "Cook", "X", None),
        ("P2", "Bob", "Ray", "M", "b", "2", "Baker", "Y", None),
    ], PEOPLE)
    landed = spark.createDataFrame([
        ("P1", "Ann", "Lee", "F", "new", "1", "Cook", "X", None, "f1", D1, False),
        ("P1", "Ann", "Lee", "F", "newer", "1", "Cook", "X", None, "f2", D2, False),
        (None, "Zed", "Q", "M", "z", "9", "Cook", "Z", None, "f2", D2, False),
    ], PEOPLE.simpleString()[7:-1] + ", file_name string, first_arrived_at timestamp, _fault boolean")
    got = {r.id: r.address for r in merge.upsert_people(stored, landed).collect()}
    assert got == {"P1": "newer", "P2": "b"}


def test_upsert_automobiles_replaces_redelivered_plates(spark):
    stored = spark.createDataFrame([
        ("C1", "P1", "V1", "Red", 2010), ("C1", "P1", "V1", "Red", 2010), ("C2", "P2", "V2", "Blue", 2011),
        ("C3", "P2", "V3", "Blue", 2011),
    ], AUTOMOBILES)
    landed = spark.createDataFrame([
        ("C9", "P2", "V9", "Black", 2020, "f1", D1, False),
        ("C8", "P2", "V8", "White", 2021, "f2", D2, False),
    ], AUTOMOBILES.simpleString()[7:-1] + ", file_name string, first_arrived_at timestamp, _fault boolean")
    got = sorted(tuple(r) for r in merge.upsert_automobiles(stored, landed).collect())
    assert got == [("C1", "P1", "V1", "Red", 2010), ("C1", "P1", "V1", "Red", 2010), ("C8", "P2", "V8", "White", 2021)]


def _envelope(ids):
    return json.dumps({"speeding_tickets": [
        {"id": i, "license_plate": "P", "officer_id": "O", "recorded_mph_over_limit": 5, "school_zone_ind": False,
         "speed_limit": 30, "ticket_time": "2024-01-01", "work_zone_ind": False} for i in ids]})


def test_incremental_load_resumes_after_a_stop(spark, tmp_path):
    rows = [(f"2024010{i}000000_speeding_tickets_{i}.json", dt.datetime(2024, 1, i), _envelope([f"T{i}a", f"T{i}b"]))
            for i in range(1, 6)]
    rows.append(("20240101000000_speeding_tickets_1.json", dt.datetime(2024, 1, 9), _envelope(["T1a", "T1b"])))
    rows.append(("20240106000000_speeding_tickets_6.json", dt.datetime(2024, 1, 6), '{"speeding_tickets": [{"id'))
    folders = [str(tmp_path / name) for name in ("landing", "tickets", "progress")]

    def arrive(some):
        spark.createDataFrame(some, LANDING_FILES).repartition(len(some)).write.mode("append").parquet(folders[0])

    arrive(rows[:4])
    stopped = ingest.start_ticket_load(spark, *folders, files_per_batch=1)
    while not stopped.recentProgress and stopped.isActive:
        time.sleep(0.05)
    stopped.stop()
    ingest.start_ticket_load(spark, *folders, files_per_batch=1).awaitTermination()
    assert len({r.source_file for r in ingest.read_loaded_tickets(spark, folders[1]).collect()}) == 4
    arrive(rows[4:])
    for _ in range(2):  # the second run finds nothing new
        ingest.start_ticket_load(spark, *folders).awaitTermination()
        got = ingest.read_loaded_tickets(spark, folders[1])
        assert got.columns == TICKET_COLUMNS
        assert sorted(r.id for r in got.collect()) == sorted(f"T{i}{s}" for i in range(1, 6) for s in "ab")
    loaded = {r.source_file: r.loaded_at for r in got.collect()}
    assert loaded["20240101000000_speeding_tickets_1.json"] == dt.datetime(2024, 1, 1)


def test_corrections_list_changed_fields(spark):
    rows = [
        ("A", "P1", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        ("A", "P1", "O1", 1, True, 30, "2024-01-01", False, "f2", D2),
        ("B", "P2", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        ("B", "P2", "O1", None, True, 35, "2024-01-01", False, "f2", D2),
        ("C", "P3", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        (None, "P4", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
        (None, "P5", "O1", 1, True, 30, "2024-01-01", False, "f1", D1),
    ]
    got = {r.id: (r.versions, r.first_loaded_at, r.last_loaded_at, r.changed_fields)
           for r in versions.ticket_corrections(spark.createDataFrame(rows, TICKETS)).collect()}
    assert got == {"B": (2, D1, D2, ["recorded_mph_over_limit", "speed_limit"])}
