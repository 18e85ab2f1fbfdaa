"""Folder readers: a delivery folder written from the landed files reads like the landed files."""

import datetime as dt
from collections import Counter

import pytest

from ticketflow.schemas import PEOPLE_COLUMNS
from ticketflow.sources import files, landing


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    d = f"{data_dir}/odd"
    stored = spark.read.parquet(f"{d}/landing_files.parquet")
    out = tmp_path_factory.mktemp("delivery")
    for r in landing.first_deliveries(stored).select("file_name", "body").collect():
        (out / r.file_name).write_bytes(r.body.encode("utf-8"))
    return str(out), stored


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ticket_files(spark, folder):
    path, stored = folder
    assert bag(files.read_ticket_files(spark, f"{path}/{landing.TICKET_FILES}")) == bag(landing.read_tickets_json(stored))


def test_people_files(spark, folder):
    path, stored = folder
    assert bag(files.read_people_files(spark, f"{path}/{landing.PEOPLE_FILES}")) == bag(landing.read_people_csv(stored))


def test_automobile_files(spark, folder):
    path, stored = folder
    got = files.read_automobile_files(spark, f"{path}/{landing.AUTOMOBILE_FILES}")
    assert bag(got) == bag(landing.read_automobiles_xml(stored))


def test_load_folder_routes_by_name(spark, folder):
    path, stored = folder
    t = files.load_folder(spark, path)
    assert t.tickets.count() == landing.read_tickets_json(stored).count()
    assert "source_file" in t.tickets.columns
    assert t.people.columns == [c for c in landing.read_people_csv(stored).columns if c != "file_name"]


PERSON = ["p1", "Ann", 'O"Neil | Co', "F", "", None, "Baker ", "Ünal", "1990-02-03"]
# Made up for the test: headers as different senders write them.
HEADERS = {
    "plain": PEOPLE_COLUMNS,
    "reversed": PEOPLE_COLUMNS[::-1],
    "spaced": [f' "{c}" ' for c in PEOPLE_COLUMNS],
    "marked": ["\ufeffid", *PEOPLE_COLUMNS[1:]],
    "wide": [*(f"extra{i}" for i in range(50)), *PEOPLE_COLUMNS],
    "repeated": ["note", "", *PEOPLE_COLUMNS[:5], "note", "", *PEOPLE_COLUMNS[5:], "id"],
}


def people_file(header, rows=1):
    names = [h.strip('\ufeff" ') for h in header]
    values = dict(zip(PEOPLE_COLUMNS, PERSON))
    first = {n: names.index(n) for n in PEOPLE_COLUMNS}
    fields = [values[n] if first.get(n) == i else "other" for i, n in enumerate(names)]
    quoted = ["" if v is None else '"' + v.replace('"', '""') + '"' for v in fields]
    return "|".join(header) + "\n" + ("|".join(quoted) + "\r\n") * rows


def test_people_files_with_any_header(spark, tmp_path):
    for name, header in HEADERS.items():
        (tmp_path / f"1 {name}_people_1.csv").write_text(people_file(header, 2), encoding="utf-8", newline="")
    (tmp_path / "none_people_1.csv").write_text("")
    (tmp_path / "short_people_1.csv").write_text('last_name|id\n"Only"\n')
    expected = (*PERSON[:-1], dt.date(1990, 2, 3))
    rows = files.read_people_files(spark, str(tmp_path)).collect()
    got = Counter(tuple(r)[:-1] for r in rows if not r.file_name.startswith("short"))
    assert got == {expected: 2 * len(HEADERS)}
    assert [r[:3] for r in rows if r.file_name.startswith("short")] == [(None, None, "Only")]
    assert files.read_people_files(spark, str(tmp_path), "DROPMALFORMED").count() == 2 * len(HEADERS)
    landed = [(n, dt.datetime(2024, 1, 1), people_file(h, 2)) for n, h in HEADERS.items()]
    stored = spark.createDataFrame([(f"{n}_people_1.csv", t, b) for n, t, b in landed], "file_name string, arrived_at timestamp, body string")
    assert Counter(tuple(r)[:-1] for r in landing.read_people_csv(stored).collect()) == got


def test_large_files_are_read_by_several_tasks(spark, tmp_path):
    car = "<automobile><person_id>p{0}</person_id>\n<license_plate> A&amp;{0} </license_plate><year>20x</year></automobile>"
    cars = "".join(car.format(i) for i in range(3000))
    (tmp_path / "a_automobiles_1.xml").write_text(f"<?xml version='1.0'?>\n<automobiles>{cars}</automobiles>\n")
    (tmp_path / "b_automobiles_1.xml").write_text("<automobiles></automobiles>")
    (tmp_path / "c_people_1.csv").write_text(people_file(PEOPLE_COLUMNS, 4000), encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        vehicles = files.read_automobile_files(spark, f"{tmp_path}/*.xml")
        people = files.read_people_files(spark, f"{tmp_path}/*.csv")
        assert vehicles.rdd.getNumPartitions() > 3 and people.rdd.getNumPartitions() > 3
        assert {(r.person_id, r.license_plate, r.year) for r in vehicles.collect()} == {(f"p{i}", f"A&{i}", None) for i in range(3000)}
        assert people.count() == 4000 and people.distinct().count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_broken_vehicle_elements_are_faults(spark, tmp_path):
    good, broken = "<automobile><vin>1</vin></automobile>", "<automobile><vin>2</color></automobile>"
    (tmp_path / "a_automobiles_1.xml").write_text(f"<automobiles>{good}{broken}{good}</automobiles>")
    assert files.read_automobile_files(spark, str(tmp_path)).count() == 3
    kept = files.read_automobile_files(spark, str(tmp_path), "DROPMALFORMED").collect()
    assert [r.vin for r in kept] == ["1", "1"]
