"""Merges and the incremental load against a plain-Python computation over the odd tables."""

from collections import Counter

import pytest

from ticketflow.operators import quality, trends
from ticketflow.plans import ingest
from tests.fixtures import TICKETS
from tests.test_landing import _first_deliveries, _kind, _py_autos, _py_people, _py_tickets


def _low(v):
    # Order with nulls lowest, then by value.
    return (0,) if v is None else (1, v)


def _row_key(row):
    return tuple(_low(v) for v in row)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    d = f"{data_dir}/odd"
    landing = [tuple(r) for r in spark.read.parquet(f"{d}/landing_files.parquet").collect()]
    return d, _first_deliveries(landing)


def _landed_tickets(first):
    out = []
    for row, n in _py_tickets(first).items():
        *fields, name = row
        out += [tuple(fields) + (name, first[name][0].replace(tzinfo=None))] * n
    return out


def test_incremental_load_equals_one_load(spark, odd):
    d, first = odd
    got = Counter(tuple(r) for r in ingest.incremental_ticket_ingest(spark, d).collect())
    assert got == Counter(_landed_tickets(first))


def test_upsert_tickets(spark, odd):
    d, first = odd
    stored = [tuple(r) for r in spark.read.parquet(f"{d}/tickets.parquet").collect()]
    candidates = stored + _landed_tickets(first)
    best = {}
    for r in candidates:
        if r[0] is None:
            continue
        key = (_low(r[9]), _low(r[8])) + _row_key(r)
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    expected = Counter([v[1] for v in best.values()] + [r for r in candidates if r[0] is None])
    assert Counter(tuple(r) for r in ingest.upsert_tickets(spark, d).collect()) == expected


def test_upsert_people(spark, odd):
    d, first = odd
    stored = [tuple(r) for r in spark.read.parquet(f"{d}/people.parquet").collect()]
    best = {}
    for row in _py_people(first):
        *fields, name = row
        if fields[0] is None:
            continue
        key = (_low(first[name][0]),) + _row_key(fields)
        if fields[0] not in best or key > best[fields[0]][0]:
            best[fields[0]] = (key, tuple(fields))
    for r in stored:
        if r[0] in best and best[r[0]][0][0] != (0,):
            continue
        key = ((0,),) + _row_key(r)
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    expected = Counter(v[1] for v in best.values())
    assert Counter(tuple(r) for r in ingest.upsert_people(spark, d).collect()) == expected


def test_upsert_automobiles(spark, odd):
    d, first = odd
    stored = [tuple(r) for r in spark.read.parquet(f"{d}/automobiles.parquet").collect()]
    best = {}
    for row in _py_autos(first):
        *fields, name = row
        if fields[1] is None:
            continue
        key = (_low(first[name][0]),) + _row_key(fields)
        if fields[1] not in best or key > best[fields[1]][0]:
            best[fields[1]] = (key, tuple(fields))
    expected = Counter([r for r in stored if r[1] not in best] + [v[1] for v in best.values()])
    assert Counter(tuple(r) for r in ingest.upsert_automobiles(spark, d).collect()) == expected


def test_rollup_of_no_tickets_has_a_zero_total(spark):
    empty = spark.createDataFrame([], TICKETS)
    rows = trends.trend_rollup(quality.valid_tickets(empty)).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, 0)]


def test_kinds_of_stored_landing_files(odd):
    _, first = odd
    assert {_kind(n) for n in first} >= {"tickets", "people", "automobiles", None}


def test_ticket_merge_rerun_changes_nothing(spark, odd):
    from ticketflow.operators import merge
    from ticketflow.sources import landing

    d, _ = odd
    tickets = spark.read.parquet(f"{d}/tickets.parquet")
    landed = landing.landed_tickets(spark.read.parquet(f"{d}/landing_files.parquet"))
    once = merge.upsert_tickets(tickets, landed)
    twice = merge.upsert_tickets(once, landed)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_register_merges_rerun_changes_nothing(spark, odd):
    from ticketflow.operators import merge
    from ticketflow.sources import landing

    d, _ = odd
    files = landing.first_deliveries(spark.read.parquet(f"{d}/landing_files.parquet"))
    people_landed = landing.people_records(landing._of_kind(files, landing.PEOPLE_FILES))
    autos_landed = landing.automobile_records(landing._of_kind(files, landing.AUTOMOBILE_FILES))
    people_once = merge.upsert_people(spark.read.parquet(f"{d}/people.parquet"), people_landed)
    autos_once = merge.upsert_automobiles(spark.read.parquet(f"{d}/automobiles.parquet"), autos_landed)
    assert Counter(tuple(r) for r in merge.upsert_people(people_once, people_landed).collect()) == \
        Counter(tuple(r) for r in people_once.collect())
    assert Counter(tuple(r) for r in merge.upsert_automobiles(autos_once, autos_landed).collect()) == \
        Counter(tuple(r) for r in autos_once.collect())
