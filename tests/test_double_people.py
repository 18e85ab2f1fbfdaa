"""Double entries are found and relatives left alone. All people are made up for the test."""

import datetime as dt
import random

from ticketflow.operators import double_people
from ticketflow.schemas import PEOPLE


def test_planted_doubles(spark):
    draw = random.Random(7)
    first, last = ([draw.choice("BDKLMNRST") + draw.choice("aeiou") + e for e in ("ra", "lin", "mo", "nek", "sa")] * 8 for _ in range(2))

    def person(i, **other):
        row = {"id": f"p{i:04}", "first_name": draw.choice(first), "last_name": draw.choice(last), "sex": draw.choice("FM"),
               "address": f"{i} Elm St", "phone_number": f"555-{i:04}", "profession": "Baker", "company": "Shop",
               "date_of_birth": dt.date(1940, 1, 1) + dt.timedelta(draw.randrange(25_000))} | other
        return row

    people = [person(i) for i in range(600)]
    doubles = []
    for i in range(0, 200, 10):
        slip = [{"first_name": "Zzz"}, {"phone_number": "(555) %04d" % i, "address": None}, {"date_of_birth": None}, {"address": "9 New St", "phone_number": None}]
        doubles.append(people[i] | {"id": f"q{i:04}"} | slip[i // 10 % 4])
    relatives = [person(1000 + i, last_name=people[i]["last_name"], address=people[i]["address"], phone_number=people[i]["phone_number"], first_name="Other")
                 for i in range(5, 205, 10)]
    # Many entries with one default birth date and name.
    many = [person(2000 + i, first_name="Ana", date_of_birth=dt.date(1900, 1, 1)) for i in range(150)]
    odd = [person(3000) | dict.fromkeys(["sex", "address", "phone_number", "date_of_birth"]), people[0], person(3001) | {"id": None}]
    rows = [tuple(r[c] for c in PEOPLE.names) for r in people + doubles + relatives + many + odd]
    table = spark.createDataFrame(rows, PEOPLE)
    got = {(r["id"], r["other_id"]) for r in double_people.link_double_people(table).collect()}
    expected = {(f"p{i:04}", f"q{i:04}") for i in range(0, 200, 10)}
    assert len(got & expected) >= 0.9 * len(expected), expected - got
    assert len(got - expected) <= 1, got - expected
    assert double_people.link_double_people(table.limit(0)).count() == 0


def test_large_blocks_need_a_third_field(spark):
    fields = double_people.FIELDS
    rows = [(f"{i:03}", "ana", f"l{i // 2}", "f", "19900101", f"a{i}", f"p{i}") for i in range(120)]
    entries = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["id", *fields]))
    twos = {(f"{i:03}", f"{i + 1:03}") for i in range(0, 120, 2)}
    assert {tuple(r) for r in double_people.candidate_pairs(entries).collect()} == twos
    assert double_people.candidate_pairs(entries, large=200).count() == 120 * 119 // 2
