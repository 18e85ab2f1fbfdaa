"""Parsing raw landed files: ticket JSON envelopes, people CSV and vehicle XML.

Landed files arrive as rows of ``(file_name, arrived_at, body)``. A file is
routed by a glob on its name, and each name is loaded once, from its earliest
arrival (a re-delivery carries the same body). Bodies are parsed by Spark's
own ``from_json`` and ``from_xml`` against declared schemas, and people lines by
their header, so nothing is inferred: a plate such as ``007123`` stays text, and a field of the
wrong type becomes null while the rest of its record is kept.

Each body is one row, so parsing spreads over files. A single file must fit in
one task's memory, as with any non-splittable JSON or XML document; large
deliveries scale by sending more files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.schemas import AUTOMOBILE_COLUMNS, AUTOMOBILES, PEOPLE_COLUMNS, TICKET_FIELDS

# File-name globs of the three kinds of landed file.
TICKET_FILES = "*speeding_tickets_*.json"
PEOPLE_FILES = "*_people_*.csv"
AUTOMOBILE_FILES = "*_automobiles_*.xml"

KINDS = [("tickets", TICKET_FILES), ("people", PEOPLE_FILES), ("automobiles", AUTOMOBILE_FILES)]

# Ticket fields that must hold a JSON number or boolean.
TYPED_TICKET_FIELDS = ["recorded_mph_over_limit", "school_zone_ind", "speed_limit", "work_zone_ind"]

XML_OPTIONS = {"ignoreSurroundingSpaces": "true", "mode": "PERMISSIVE"}

# A field of a people line with the '|' before it: in double quotes, with '""' for a quote inside, or plain.
PEOPLE_FIELD = r'\|("(?:[^"]++|"")*+"|[^|]*+)'

WHOLE_NUMBER = r"^[+-]?\d+\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def glob_regex(glob: str) -> str:
    """A Java regular expression matching the whole name for a ``*``/``?`` glob."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matches(name: Column, glob: str) -> Column:
    return name.rlike(glob_regex(glob))


def file_kind(name: Column | str = "file_name") -> Column:
    """'tickets', 'people', 'automobiles' or null, by glob on the file name."""
    n = F.col(name) if isinstance(name, str) else name
    expr = F.lit(None).cast("string")
    for kind, glob in reversed(KINDS):
        expr = F.when(matches(n, glob), F.lit(kind)).otherwise(expr)
    return expr


def first_deliveries(landing: DataFrame) -> DataFrame:
    """Each file name once, from its earliest arrival.

    Adds ``first_arrived_at`` and ``deliveries``. The earliest arrival is found
    on names and times only, then joined back to pick the body, so large bodies
    are not dragged through the aggregate; the (name, time) side is small and
    adaptive execution broadcasts it when its measured size allows.

    The files are dealt out by name, because bodies are parsed where they lie
    and stored ones often lie together: one task may read thousands of them.
    """
    firsts = landing.groupBy(F.col("file_name").alias("_name")).agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("deliveries")
    )
    # (file_name, arrived_at) identifies a delivery, so each name joins exactly once. The times are
    # not compared with "=", which would make them a key of the join and deal the bodies out again.
    joined = landing.repartition("file_name").join(
        firsts,
        (F.col("file_name") == F.col("_name")) & (F.col("arrived_at") <= F.col("first_arrived_at")),
    )
    return joined.select("file_name", "first_arrived_at", "deliveries", "body")


def new_arrivals(arrivals: DataFrame, landing: DataFrame) -> DataFrame:
    """Of a stream of landed files those whose name did not come before, with ``first_arrived_at``.

    ``landing`` is the landed table read as a whole. It only rules deliveries out:
    a file that it does not show yet passes.
    """
    firsts = landing.groupBy(F.col("file_name").alias("_name")).agg(F.min("arrived_at").alias("_first"))
    again = (F.col("file_name") == F.col("_name")) & (F.col("arrived_at") > F.col("_first"))
    files = arrivals.join(firsts, again, "left_anti").dropDuplicates(["file_name"])
    return files.select("file_name", F.col("arrived_at").alias("first_arrived_at"), "body")


def _of_kind(files: DataFrame, glob: str) -> DataFrame:
    return files.filter(matches(F.col("file_name"), glob))


# ---------------------------------------------------------------- tickets


def document(body: str = "body") -> Column:
    """The body as JSON text if it is exactly one complete document, else null.

    Between brackets and followed by an end mark, one complete document is the
    first of two array entries; cut or trailing text gives anything else.
    """
    entries = F.from_json(F.concat(F.lit("["), body, F.lit(',"end"]')), "array<string>")
    return F.when((F.size(entries) == 2) & (entries[1] == "end"), entries[0])


def ticket_elements(files: DataFrame, with_faults: bool = False) -> DataFrame:
    """(file_name, first_arrived_at, t[, _fault]) with one typed struct ``t`` per envelope element.

    Each element is parsed on its own, so one that is no object gives null fields
    and leaves the rest of its file alone. With ``with_faults`` the typed fields
    are read a second time as text, and ``_fault`` marks elements where a field
    has text but no typed value, that is a value of the wrong JSON type.
    """
    listed = F.from_json(document(), "speeding_tickets array<string>")["speeding_tickets"]
    elements = files.select("file_name", "first_arrived_at", F.explode(listed).alias("_element"))
    typed = elements.withColumn("t", F.from_json("_element", T.StructType(TICKET_FIELDS.fields)))
    if not with_faults:
        return typed.drop("_element")
    text = F.from_json("_element", ", ".join(f"{f} string" for f in TYPED_TICKET_FIELDS))
    fault = F.lit(False)
    for f in TYPED_TICKET_FIELDS:
        fault = fault | (F.col("_s")[f].isNotNull() & F.col("t")[f].isNull())
    return typed.withColumn("_s", text).withColumn("_fault", F.coalesce(fault, F.lit(False))).drop("_element", "_s")


def _ticket_columns() -> list[Column]:
    return [F.col("t")[f.name].alias(f.name) for f in TICKET_FIELDS]


def read_tickets_json(landing: DataFrame) -> DataFrame:
    """One flat row per ticket element of each ticket file, with its ``file_name``.

    Missing keys, JSON nulls and values of the wrong JSON type give null
    fields; extra keys are ignored. A truncated body or a null or empty array
    gives no rows.
    """
    files = _of_kind(first_deliveries(landing), TICKET_FILES)
    return ticket_elements(files).select(*_ticket_columns(), "file_name")


def landed_tickets(landing: DataFrame) -> DataFrame:
    """Landed ticket elements in the stored ticket table's shape.

    ``source_file`` is the file name and ``loaded_at`` its earliest arrival.
    """
    return loaded_tickets(_of_kind(first_deliveries(landing), TICKET_FILES))


def loaded_tickets(files: DataFrame) -> DataFrame:
    """The ticket elements of files ``(file_name, first_arrived_at, body)`` in the stored ticket table's shape."""
    return ticket_elements(files).select(
        *_ticket_columns(),
        F.col("file_name").alias("source_file"),
        F.col("first_arrived_at").alias("loaded_at"),
    )


# ---------------------------------------------------------------- people


def clean_header(name: Column) -> Column:
    """A column name without byte-order mark, double quotes and surrounding white space."""
    return F.trim(F.regexp_replace(name, '["\ufeff]', ""))


def line_fields(line: Column | str) -> Column:
    """The fields of a people line, however many: an empty one is null, an empty quoted one is empty text."""
    raw = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(PEOPLE_FIELD), F.lit(1))

    def value(field: Column) -> Column:
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inside).when(field != "", field)

    return F.transform(raw, value)


def birth_date(text: Column) -> tuple[Column, Column]:
    """The date if the text is a real ``yyyy-MM-dd`` one, and whether it is a text but no such date."""
    date = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return date, F.coalesce((text != "") & date.isNull(), F.lit(False))


def people_lines(files: DataFrame) -> DataFrame:
    """(file_name, first_arrived_at, header, line) for every non-empty line after the header.

    LF and CRLF line ends read alike.
    """
    lines = files.select(
        "file_name", "first_arrived_at", F.split(F.col("body"), r"\r?\n").alias("_lines")
    )
    header = F.transform(F.split(F.element_at("_lines", 1), r"\|"), clean_header)
    return (
        lines.select("file_name", "first_arrived_at", header.alias("header"),
                     F.posexplode("_lines").alias("pos", "line"))
        .filter((F.col("pos") > 0) & (F.col("line") != ""))
        .drop("pos")
    )


def _field_count(line: Column) -> Column:
    """Number of '|'-separated fields, ignoring '|' inside quoted values."""
    return F.size(F.split(F.regexp_replace(line, r'"[^"]*"', ""), r"\|", -1))


def people_records(files: DataFrame) -> DataFrame:
    """Parsed people lines with ``file_name``, ``first_arrived_at`` and a ``_fault`` flag.

    Values belong to the first column of their name in the file's own header;
    a name that the header lacks gives nulls. ``_fault`` marks a line whose field
    count is not nine or whose non-empty birth date is not a real ``yyyy-MM-dd`` date.
    """
    # One row per line as a generator, so that the fields are cut once and not per column.
    named = people_lines(files).withColumn("_v", F.explode(F.array(line_fields("line"))))
    values = {c: F.get("_v", (F.array_position("header", c) - 1).cast("int")) for c in PEOPLE_COLUMNS}
    dob, bad_date = birth_date(values["date_of_birth"])
    return named.select(
        *[values[c].alias(c) for c in PEOPLE_COLUMNS[:-1]],
        dob.alias("date_of_birth"),
        "file_name",
        "first_arrived_at",
        ((_field_count(F.col("line")) != len(PEOPLE_COLUMNS)) | bad_date).alias("_fault"),
    )


def read_people_csv(landing: DataFrame) -> DataFrame:
    """One row per non-empty line after the header of each people file, with its ``file_name``.

    Values are kept exactly as quoted. ``date_of_birth`` is null unless it is
    a real ``yyyy-MM-dd`` date; a short line keeps its leading fields and the
    rest are null.
    """
    files = _of_kind(first_deliveries(landing), PEOPLE_FILES)
    return people_records(files).select(*PEOPLE_COLUMNS, "file_name")


# ---------------------------------------------------------------- automobiles

AUTOMOBILE_TEXTS = ", ".join(f"{f.name} string" for f in AUTOMOBILES)
_XML_TEXT_SCHEMA = f"automobile array<struct<{AUTOMOBILE_TEXTS}>>"


def automobile_records(files: DataFrame) -> DataFrame:
    """Parsed ``<automobile>`` elements with ``file_name``, ``first_arrived_at`` and ``_fault``.

    Element text is entity-decoded and trimmed; a missing element is null.
    ``_fault`` marks a year that is present but not a whole number; that year
    reads as null while the row stays.
    """
    doc = F.from_xml("body", _XML_TEXT_SCHEMA, XML_OPTIONS)
    return typed_automobiles(files.select("file_name", "first_arrived_at", F.explode(doc["automobile"]).alias("a")))


def typed_automobiles(elements: DataFrame, broken: Column | None = None) -> DataFrame:
    """The columns of elements ``a`` read as text, with ``file_name``, ``first_arrived_at`` and ``_fault``.

    Elements for which ``broken`` holds are faulty, besides those with a wrong year.
    """
    a = F.col("a")
    year = a["year"]
    return elements.select(
        a["person_id"].alias("person_id"),
        a["license_plate"].alias("license_plate"),
        a["vin"].alias("vin"),
        a["color"].alias("color"),
        F.when(year.rlike(WHOLE_NUMBER), year.try_cast("bigint")).alias("year"),
        "file_name",
        "first_arrived_at",
        ((year.isNotNull() & ~year.rlike(WHOLE_NUMBER)) | (F.lit(False) if broken is None else broken)).alias("_fault"),
    )


def read_automobiles_xml(landing: DataFrame) -> DataFrame:
    """One row per ``<automobile>`` element of each vehicle file, with its ``file_name``.

    Plates stay text: ``007123`` keeps its zeros and characters such as ``•``
    are kept.
    """
    files = _of_kind(first_deliveries(landing), AUTOMOBILE_FILES)
    return automobile_records(files).select(*AUTOMOBILE_COLUMNS, "file_name")


# ---------------------------------------------------------------- quarantine


def quarantine_bad_records(landing: DataFrame) -> DataFrame:
    """Landed files and records the loaders cannot read cleanly, with reason and count.

    Reasons: ``no_kind`` (the name matches no loader), ``unreadable_file`` (a
    ticket body that is not one complete JSON document) and ``bad_record``
    (a ticket value of the wrong JSON type, a people line with a field count
    other than nine or an unreadable birth date, or a vehicle year that is not
    a whole number). Missing keys, extra keys and empty arrays are not faults.
    """
    files = first_deliveries(landing)
    no_kind = files.filter(file_kind("file_name").isNull()).select(
        "file_name", F.lit("no_kind").alias("reason"), F.lit(None).cast("long").alias("bad_records")
    )
    tickets = _of_kind(files, TICKET_FILES)
    unreadable = tickets.filter(document().isNull()).select(
        "file_name", F.lit("unreadable_file").alias("reason"), F.lit(None).cast("long").alias("bad_records")
    )
    faults = (
        ticket_elements(tickets, with_faults=True).select("file_name", "_fault")
        .unionByName(people_records(_of_kind(files, PEOPLE_FILES)).select("file_name", "_fault"))
        .unionByName(automobile_records(_of_kind(files, AUTOMOBILE_FILES)).select("file_name", "_fault"))
        .filter("_fault")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_records"))
        .select("file_name", F.lit("bad_record").alias("reason"), "bad_records")
    )
    return no_kind.unionByName(unreadable).unionByName(faults)


# What to do with faults: keep faulty records, drop them, or refuse every file that has one.
MODES = ("permissive", "dropmalformed", "failfast")


def unreadable() -> Column:
    """True for ticket files whose body is not one complete JSON document."""
    return (file_kind() == "tickets") & document().isNull()


def records_by_kind(files: DataFrame) -> dict[str, DataFrame]:
    """The records of each kind of file, with ``file_name``, ``first_arrived_at`` and ``_fault``.

    A kind without files is an empty table with its usual columns.
    """
    tickets = ticket_elements(_of_kind(files, TICKET_FILES), with_faults=True)
    return {
        "tickets": tickets.select(*_ticket_columns(), "file_name", "first_arrived_at", "_fault"),
        "people": people_records(_of_kind(files, PEOPLE_FILES)),
        "automobiles": automobile_records(_of_kind(files, AUTOMOBILE_FILES)),
    }


def load_in_mode(landing: DataFrame, mode: str = "permissive") -> dict[str, DataFrame]:
    """The three loaders' rows, with faults handled by ``mode`` (one of ``MODES``).

    A fault is what ``quarantine_bad_records`` lists. A refused file gives no rows
    and does not stop the others.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode}")
    loaded = {}
    for kind, rows in records_by_kind(first_deliveries(landing)).items():
        if mode == "dropmalformed":
            rows = rows.where("NOT coalesce(_fault, false)")
        elif mode == "failfast":
            rows = rows.join(rows.where("_fault").select("file_name").distinct(), "file_name", "left_anti")
        columns = [c for c in rows.columns if c not in ("file_name", "first_arrived_at", "_fault")]
        loaded[kind] = rows.select(*columns, "file_name")
    return loaded


def clean_records(landing: DataFrame) -> dict[str, DataFrame]:
    """The three loaders' rows without the records ``quarantine_bad_records`` counts as bad."""
    return load_in_mode(landing, "dropmalformed")
