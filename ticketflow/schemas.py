"""Declared schemas of the three record types and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

TICKET_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("license_plate", T.StringType()),
        T.StructField("officer_id", T.StringType()),
        T.StructField("recorded_mph_over_limit", T.LongType()),
        T.StructField("school_zone_ind", T.BooleanType()),
        T.StructField("speed_limit", T.LongType()),
        T.StructField("ticket_time", T.StringType()),
        T.StructField("work_zone_ind", T.BooleanType()),
    ]
)

# A ticket file is one JSON document: {"speeding_tickets": [ {ticket}, ... ]}.
TICKET_ENVELOPE = T.StructType(
    [T.StructField("speeding_tickets", T.ArrayType(TICKET_FIELDS))]
)

# Load bookkeeping carried by the ticket table next to the eight ticket fields.
TICKET_LOAD_FIELDS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TICKET_COLUMNS = [f.name for f in TICKET_FIELDS] + [f.name for f in TICKET_LOAD_FIELDS]

PEOPLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
    ]
)
PEOPLE_COLUMNS = [f.name for f in PEOPLE]

AUTOMOBILES = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("license_plate", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)
AUTOMOBILE_COLUMNS = [f.name for f in AUTOMOBILES]

# The people register marks issuing officers with exactly this profession.
OFFICER_ROLE = "Police Officer"

# Raw file drops: one row per delivered file with its whole text.
LANDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TICKETS = T.StructType(TICKET_FIELDS.fields + TICKET_LOAD_FIELDS.fields)

# Declared schemas of the stored tables, by table name.
STORED_TABLES = {
    "tickets": TICKETS,
    "people": PEOPLE,
    "automobiles": AUTOMOBILES,
    "landing_files": LANDING_FILES,
}
