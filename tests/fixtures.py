"""Small hand-checkable tables built by the tests.

All names, ids and plates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ticketflow.schemas import AUTOMOBILES, PEOPLE, TICKET_FIELDS, TICKET_LOAD_FIELDS
from pyspark.sql import types as T

TICKETS = T.StructType(TICKET_FIELDS.fields + TICKET_LOAD_FIELDS.fields)
LOADED = dt.datetime(2025, 1, 2, 3, 4, 5)

# (id, plate, officer, reading, school, speed_limit, time, work)
EDGE_TICKETS = [
    ("e1", "007123", "O1", 10, False, 30, "2020-01-01 00:00:00", False),
    ("e2", "AB•12", "O1", 5, True, 20, "2022-03-04 08:00:00", True),
    ("e3", "CD 34", "O1", 12, True, 20, "2022-03-05 09:00:00", False),
    ("e4", "CD 34", "O2", -3, False, 45, "2024-12-31 23:59:59", True),
    ("e5", "ZZ 99", "O2", 8, False, 30, "not-a-time", False),
    ("e6", "EF 56", "O3", None, False, 30, "2022-11-01 10:00:00", False),
    ("e7", "007123", "O1", 9, False, 30, "2019-12-31 23:59:59", False),
    ("e8", "007123", "O1", 9, False, 30, "2025-01-01 00:00:00", False),
    (None, None, None, None, None, None, None, None),
]

EDGE_PEOPLE = [
    ("O1", "Ann", "Officer", "F", "1 Main St", "555", "Police Officer", "Town Police", dt.date(1980, 1, 1)),
    ("O2", "Bob", "Officer", "M", "2 Main St", "556", "Police Officer", "Town Police", dt.date(1981, 1, 1)),
    ("O2", "Bob", "Officer", "M", "2 Main St", "556", "Police Officer", "Town Police", dt.date(1981, 1, 1)),
    ("O3", "Cy", "Guard", "M", "3 Main St", "557", "Police officer", "Mall Security", dt.date(1982, 1, 1)),
    ("C1", "Dee", "Same", "F", "4 Main St", None, "Baker", "Bakery", dt.date(1990, 1, 1)),
    ("C2", "Dee", "Same", "F", "5 Main St", None, "Cook", "Diner", None),
]

EDGE_AUTOMOBILES = [
    ("C1", "007123", "VIN1", "Red", 2010),
    ("C1", "AB•12", "VIN2", "Blue", 2012),
    ("C2", "CD 34", "VIN3", "Grey", None),
    ("C9", "EF 56", "VIN4", "Black", 2015),
]


def edge_tables(spark):
    tickets = spark.createDataFrame([r + ("f1.json", LOADED) for r in EDGE_TICKETS], TICKETS)
    people = spark.createDataFrame(EDGE_PEOPLE, PEOPLE)
    autos = spark.createDataFrame(EDGE_AUTOMOBILES, AUTOMOBILES)
    return tickets, people, autos
