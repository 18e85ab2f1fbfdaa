"""Readers of landed files: made-up bodies with known answers, and a plain-Python parse of the stored landing table."""

import csv
import datetime as dt
import io
import json
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketflow.plans import ingest
from ticketflow.sources import landing
from ticketflow.sources.landing import KINDS, glob_regex

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# Made-up file bodies for the tests, with the faults the loaders must survive.
TICKETS_OK = json.dumps({"speeding_tickets": [
    {"id": "A1", "license_plate": "007123", "officer_id": "O1", "recorded_mph_over_limit": 12,
     "school_zone_ind": True, "speed_limit": 30, "ticket_time": "2024-01-01 10:00:00", "work_zone_ind": False},
    {"id": "A2", "license_plate": "AB•12", "officer_id": "O2", "recorded_mph_over_limit": "n/a",
     "school_zone_ind": "Y", "speed_limit": 30, "ticket_time": "2024-01-02", "work_zone_ind": False, "extra": 1},
    {"id": "A3", "license_plate": " Cd 34 "},
]}, indent=2)
TICKETS_TRUNCATED = '{"speeding_tickets": [{"id": "B1", "license_plate": "X'
TICKETS_EMPTY = '{"speeding_tickets": []}'
TICKETS_NULL = '{"speeding_tickets": null}'
HEADER = '"id"|"first_name"|"last_name"|"sex"|"address"|"phone_number"|"profession"|"company"|"date_of_birth"'
PEOPLE_BODY = "\r\n".join([
    HEADER,
    '"P1"|"Ann "|"Lee"|"F"|"1 Main St"|"555"|"Police Officer"|"Town Police"|"1980-02-29"',
    '"P2"|"Bob"|"Ray"|"M"|"2 Main | Side St"|""|"Baker"|"Bakery"|"1988-02-30"',
    '"P3"|"Cy"|"Wu"|"M"|"3 Main St"|"557"|"Cook"',
    '"P4"|"Di"|"Ng"|"F"|"4 Main St"|"558"|"Cook"|"Diner"|"unknown"',
    "",
])
AUTOS_BODY = (
    '<?xml version="1.0" encoding="UTF-8" ?><automobiles>'
    "<automobile><person_id> P1 </person_id><license_plate>007123</license_plate><vin>V1</vin>"
    "<color>Red &amp; Black</color><year>2010</year></automobile>"
    "<automobile><person_id>P2</person_id><license_plate>AB•12</license_plate><year>unknown</year></automobile>"
    "</automobiles>"
)


def landing_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, body string")


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [
        ("20240101000000_speeding_tickets_1.json", T0, TICKETS_OK),
        ("20240101000000_speeding_tickets_1.json", T0 + dt.timedelta(days=3), TICKETS_OK),
        ("20240102000000_speeding_tickets_2.json", T0, TICKETS_TRUNCATED),
        ("20240103000000_speeding_tickets_3.json", T0, TICKETS_EMPTY),
        ("20240104000000_speeding_tickets_4.json", T0, TICKETS_NULL),
        ("20240105000000_speeding_tickets_5.json.part", T0, TICKETS_OK[:20]),
        ("20240101000000_people_1.csv", T0, PEOPLE_BODY),
        ("20240101000000_automobiles_1.xml", T0, AUTOS_BODY),
        ("notes_1.txt", T0, "checked"),
    ]
    return landing_df(spark, rows)


def test_files_stored_together_are_parsed_in_many_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(f"{i}_speeding_tickets_{i}.json", T0, TICKETS_OK) for i in range(40)]
    landing_df(session, rows).coalesce(1).write.parquet(f"{tmp_path}/landed")
    files = session.read.parquet(f"{tmp_path}/landed")
    for threshold in ("10m", "-1"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        tickets = landing.landed_tickets(files).withColumn("task", F.spark_partition_id()).collect()
        assert len(tickets) == 120 and len({t.task for t in tickets}) > 4


def test_globs():
    assert re.match(glob_regex("*speeding_tickets_*.json"), "x_speeding_tickets_1.json")
    assert not re.match(glob_regex("*speeding_tickets_*.json"), "x_speeding_tickets_1.json.part")
    assert re.match(glob_regex("*_people_*.csv"), "2024_people_7.csv")
    assert not re.match(glob_regex("*_automobiles_*.xml"), "automobiles_1.xml")


def test_tickets_json(made_up):
    rows = landing.read_tickets_json(made_up).collect()
    by_id = {r.id: r for r in rows}
    assert len(rows) == 3
    assert by_id["A1"].recorded_mph_over_limit == 12 and by_id["A1"].school_zone_ind is True
    assert by_id["A2"].recorded_mph_over_limit is None and by_id["A2"].school_zone_ind is None
    assert by_id["A2"].license_plate == "AB•12" and by_id["A2"].speed_limit == 30
    assert by_id["A3"].license_plate == " Cd 34 " and by_id["A3"].officer_id is None


def test_people_csv(made_up):
    rows = {r.id: r for r in landing.read_people_csv(made_up).collect()}
    assert set(rows) == {"P1", "P2", "P3", "P4"}
    assert rows["P1"].first_name == "Ann " and rows["P1"].date_of_birth == dt.date(1980, 2, 29)
    assert rows["P2"].address == "2 Main | Side St" and rows["P2"].phone_number == ""
    assert rows["P2"].date_of_birth is None
    assert rows["P3"].profession == "Cook" and rows["P3"].company is None and rows["P3"].date_of_birth is None
    assert rows["P4"].date_of_birth is None


def test_automobiles_xml(made_up):
    rows = {r.license_plate: r for r in landing.read_automobiles_xml(made_up).collect()}
    assert rows["007123"].person_id == "P1" and rows["007123"].color == "Red & Black"
    assert rows["007123"].year == 2010
    assert rows["AB•12"].year is None and rows["AB•12"].vin is None


def test_quarantine(made_up):
    got = {(r.file_name, r.reason): r.bad_records for r in landing.quarantine_bad_records(made_up).collect()}
    assert got == {
        ("20240105000000_speeding_tickets_5.json.part", "no_kind"): None,
        ("notes_1.txt", "no_kind"): None,
        ("20240102000000_speeding_tickets_2.json", "unreadable_file"): None,
        ("20240101000000_speeding_tickets_1.json", "bad_record"): 1,
        ("20240101000000_people_1.csv", "bad_record"): 3,
        ("20240101000000_automobiles_1.xml", "bad_record"): 1,
    }
    clean = landing.clean_records(made_up)
    assert sorted(r.id for r in clean["tickets"].collect()) == ["A1", "A3"]
    assert sorted(r.id for r in clean["people"].collect()) == ["P1"]


def test_manifest_and_written_tables(spark, made_up, tmp_path):
    m = {r.file_name: (r.kind, r.records, r.deliveries) for r in ingest.run_ingest(made_up, str(tmp_path)).collect()}
    assert m["20240101000000_speeding_tickets_1.json"] == ("tickets", 3, 2)
    assert m["20240102000000_speeding_tickets_2.json"] == ("tickets", 0, 1)
    assert m["20240103000000_speeding_tickets_3.json"] == ("tickets", 0, 1)
    assert m["20240101000000_people_1.csv"] == ("people", 4, 1)
    assert m["20240101000000_automobiles_1.xml"] == ("automobiles", 2, 1)
    assert m["notes_1.txt"] == (None, 0, 1)
    assert spark.read.parquet(f"{tmp_path}/tickets").count() == 3


# ---------------------------------------------------------------- plain-Python parse of the stored table


def _first_deliveries(rows):
    first = {}
    for name, arrived, body in rows:
        if name not in first or arrived < first[name][0]:
            first[name] = (arrived, body)
    return first


def _kind(name):
    for kind, glob in KINDS:
        if re.match(glob_regex(glob), name):
            return kind
    return None


def _py_tickets(first):
    out = []
    for name, (_, body) in first.items():
        if _kind(name) != "tickets":
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        for e in doc.get("speeding_tickets") or []:
            def typed(k, t):
                v = e.get(k)
                return v if isinstance(v, t) and not (t is int and isinstance(v, bool)) else None
            out.append((typed("id", str), typed("license_plate", str), typed("officer_id", str),
                        typed("recorded_mph_over_limit", int), typed("school_zone_ind", bool),
                        typed("speed_limit", int), typed("ticket_time", str), typed("work_zone_ind", bool), name))
    return Counter(out)


def _py_people(first):
    out = []
    for name, (_, body) in first.items():
        if _kind(name) != "people":
            continue
        lines = re.split(r"\r?\n", body)
        header = [h.replace('"', "").strip() for h in lines[0].split("|")]
        for line in lines[1:]:
            if line == "":
                continue
            vals = next(csv.reader(io.StringIO(line), delimiter="|", quotechar='"'))
            rec = dict(zip(header, vals))
            dob = rec.get("date_of_birth")
            try:
                dob = dt.date.fromisoformat(dob) if dob and re.fullmatch(r"\d{4}-\d{2}-\d{2}", dob) else None
            except ValueError:
                dob = None
            out.append(tuple(rec.get(c) for c in header[:8]) + (dob, name))
    return Counter(out)


def _py_autos(first):
    out = []
    for name, (_, body) in first.items():
        if _kind(name) != "automobiles":
            continue
        root = ET.fromstring(body.split("?>", 1)[1] if body.startswith("<?xml") else body)
        for a in root.findall("automobile"):
            def text(tag):
                el = a.find(tag)
                return None if el is None or el.text is None else el.text.strip()
            y = text("year")
            out.append((text("person_id"), text("license_plate"), text("vin"), text("color"),
                        int(y) if y is not None and re.fullmatch(r"[+-]?\d+", y) else None, name))
    return Counter(out)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_readers_match_plain_python(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    stored = [tuple(r) for r in spark.read.parquet(f"{d}/landing_files.parquet").collect()]
    first = _first_deliveries(stored)
    assert Counter(tuple(r) for r in ingest.read_tickets_json(spark, d).collect()) == _py_tickets(first)
    assert Counter(tuple(r) for r in ingest.read_people_csv(spark, d).collect()) == _py_people(first)
    assert Counter(tuple(r) for r in ingest.read_automobiles_xml(spark, d).collect()) == _py_autos(first)
