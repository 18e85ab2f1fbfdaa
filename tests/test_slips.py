"""Plate suggestions against comparing every two plates. The plates are made up for the test."""

import random

from ticketflow.operators import slips


def apart(a: str, b: str) -> int:
    """0 if equal, 1 if one slip apart, else 2."""
    if a == b:
        return 0
    letters = set(a + b)
    slipped = {a[:i] + a[i + 1 :] for i in range(len(a))}
    slipped |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in letters for k in (0, 1)}
    slipped |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 1 if b in slipped else 2


def test_equal_to_comparing_all_plates(spark):
    draw = random.Random(2)
    plates = ["", " ", "A", "•1", "aab", "A B•1"] + ["".join(draw.choice("aAB•1 ") for _ in range(draw.randint(2, 6))) for _ in range(300)]
    ticketed, registered = plates[::2] + plates[:40], plates[1::2] + plates[1:9]
    tickets = spark.createDataFrame([(p,) for p in [*ticketed, None]], "license_plate string")
    automobiles = spark.createDataFrame([(p,) for p in [*registered, None]], "license_plate string")
    got = slips.suggest_registered_plates(tickets, automobiles).collect()
    expected = []
    for plate in set(ticketed) - set(registered):
        for other in set(registered):
            distance = apart("".join(plate.split()).upper(), "".join(other.split()).upper())
            if distance < 2:
                expected.append((plate, other, distance, ticketed.count(plate)))
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 100
    assert slips.suggest_registered_plates(tickets.limit(0), automobiles).count() == 0


def test_plates_meet_by_equal_parts(spark):
    table = spark.createDataFrame([("A1",)], "license_plate string")
    plan = slips.suggest_registered_plates(table, table)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "levenshtein" not in plan
