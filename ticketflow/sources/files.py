"""Reading a folder of delivered files.

A delivery folder holds people files (``*_people_*.csv``), ticket envelope
files (``*speeding_tickets_*.json``) and vehicle-register files
(``*_automobiles_*.xml``); other files are ignored. Nothing is inferred, so a
plate such as ``007123`` stays text.

People and vehicle files of any size are read by several tasks each: people
files line by line, vehicle files record by record. A ticket file is one JSON
document and must fit in one task.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.schemas import AUTOMOBILE_COLUMNS, PEOPLE, PEOPLE_COLUMNS, TICKET_FIELDS
from ticketflow.sources import landing
from ticketflow.sources.tables import TicketTables

# '|' separated, '"' quoted with '""' for a quote inside a value. An empty field is null and an empty
# quoted one is empty text: nullValue is a character that never occurs, so no text is taken for null.
PEOPLE_CSV = {"sep": "|", "quote": '"', "escape": '"', "nullValue": "\u0000", "header": "true", "columnNameOfCorruptRecord": "_broken"}
AUTOMOBILE_XML = {**landing.XML_OPTIONS, "rowTag": "automobile", "columnNameOfCorruptRecord": "_broken"}


def _bodies(spark: SparkSession, path: str, name_glob: str | None = None) -> DataFrame:
    """Whole files as rows ``file_name, first_arrived_at, body``; with ``name_glob``, those of a folder with such names.

    A folder without any such file gives an empty table.
    """
    return spark.read.text(path, wholetext=True, pathGlobFilter=name_glob).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("timestamp").alias("first_arrived_at"),
        F.col("value").alias("body"),
    )


def _strict(rows: DataFrame, mode: str) -> DataFrame:
    """Rows with a ``_fault`` flag by mode: keep all, drop the faulty ones, or fail on the first."""
    if mode == "DROPMALFORMED":
        rows = rows.where("NOT _fault")
    elif mode == "FAILFAST":
        fail = F.raise_error(F.concat(F.lit("faulty record in "), F.col("file_name"))).cast("boolean")
        rows = rows.where(F.when(F.col("_fault"), fail).otherwise(True))
    elif mode != "PERMISSIVE":
        raise ValueError(f"unknown mode {mode}")
    return rows


def read_ticket_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE", name_glob: str | None = None) -> DataFrame:
    """Ticket rows of every envelope file at ``path``, with ``file_name``.

    A value of the wrong JSON type makes that field null and keeps the element; a
    truncated file gives no rows. ``mode`` can be ``DROPMALFORMED`` to leave
    faulty elements out, or ``FAILFAST`` to stop on one or on a truncated file.
    """
    bodies = _bodies(spark, path, name_glob)
    if mode == "FAILFAST":
        bodies = _strict(bodies.withColumn("_fault", landing.document("body").isNull()), mode).drop("_fault")
    rows = _strict(landing.ticket_elements(bodies, with_faults=True), mode)
    return rows.select(*[F.col("t")[f.name].alias(f.name) for f in TICKET_FIELDS], "file_name")


def people_layouts(spark: SparkSession, path: str, name_glob: str | None = None) -> dict[tuple[str, ...], list[str]]:
    """Paths of the people files by the column names in their first line, cleaned; empty files are left out.

    A file's first line is the first row of its first block, which one task reads
    in order. One line per file comes to the driver, which holds the list of files anyway.
    """
    lines = spark.read.text(path, pathGlobFilter=name_glob).where("_metadata.file_block_start = 0")
    firsts = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("header"))
    names = F.transform(F.split("header", r"\|", -1), landing.clean_header)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in firsts.select("file", names.alias("names")).orderBy("file").toLocalIterator():
        layouts.setdefault(tuple(row["names"]), []).append(row["file"])
    return layouts


def read_people_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE", name_glob: str | None = None) -> DataFrame:
    """People rows of every pipe-delimited file at ``path``, with ``file_name``.

    Values are matched to columns by each file's own header line: columns may
    stand in any order among others, which may be unnamed or share a name. Of
    several columns of a wanted name the first counts, and a missing one is null.
    Files of one layout are read together by Spark's CSV reader, which cuts large
    files into several tasks. Modes as in ``read_ticket_files``; a line is
    faulty if it has more or fewer fields than its header or no real birth date.
    """
    found = spark.createDataFrame([], T.StructType([*PEOPLE.fields, T.StructField("file_name", T.StringType())]))
    for names, paths in people_layouts(spark, path, name_glob).items():
        fields = [f"_c{i}" for i in range(len(names))]
        schema = ", ".join(f"{f} string" for f in [*fields, "_broken"])
        # Spark counts a line's fields only if it reads all of them.
        rows = spark.read.schema(schema).options(**PEOPLE_CSV, columnPruning=mode == "PERMISSIVE").csv([unquote(p) for p in paths])
        value = {c: F.col(fields[names.index(c)]) if c in names else F.lit(None).cast("string") for c in PEOPLE_COLUMNS}
        dob, bad_date = landing.birth_date(value["date_of_birth"])
        # A line is never shorter than its first field. Spark refuses queries that use nothing but the broken line.
        broken = F.coalesce(F.length("_broken") >= F.coalesce(F.length("_c0"), F.lit(0)), F.lit(False))
        rows = rows.select(
            *[value[c].alias(c) for c in PEOPLE_COLUMNS[:-1]],
            dob.alias("date_of_birth"),
            F.col("_metadata.file_name").alias("file_name"),
            (broken | bad_date).alias("_fault"),
        )
        found = found.union(_strict(rows, mode).drop("_fault"))
    return found


def read_automobile_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE", name_glob: str | None = None) -> DataFrame:
    """One row per ``<automobile>`` element of every file at ``path``, with ``file_name``; modes as above.

    Files are cut behind each closing tag, so a large one is read by several
    tasks. An element that is no well-formed XML is faulty, and its row has nulls.
    """
    records = spark.read.text(path, lineSep="</automobile>", pathGlobFilter=name_glob)
    element = F.regexp_extract("value", r"(?s)<automobile(?:\s[^>]*)?>.*", 0)
    records = records.select(F.col("_metadata.file_name").alias("file_name"), element.alias("element")).where("element != ''")
    parsed = F.from_xml(F.concat("element", F.lit("</automobile>")), f"{landing.AUTOMOBILE_TEXTS}, _broken string", AUTOMOBILE_XML)
    records = records.select("file_name", F.lit(None).cast("timestamp").alias("first_arrived_at"), parsed.alias("a"))
    broken = F.col("a")["_broken"].isNotNull()
    rows = landing.typed_automobiles(records, broken)
    return _strict(rows, mode).select(*AUTOMOBILE_COLUMNS, "file_name")


def load_folder(spark: SparkSession, folder: str, mode: str = "PERMISSIVE") -> TicketTables:
    """The three tables of a delivery folder, routed by file-name glob.

    Tickets keep ``file_name`` as ``source_file``; people and vehicles drop
    it. Files that match no glob are not read; a kind without files is an empty
    table.
    """
    tickets = read_ticket_files(spark, folder, mode, landing.TICKET_FILES)
    return TicketTables(
        tickets=tickets.withColumnRenamed("file_name", "source_file"),
        people=read_people_files(spark, folder, mode, landing.PEOPLE_FILES).drop("file_name"),
        automobiles=read_automobile_files(spark, folder, mode, landing.AUTOMOBILE_FILES).drop("file_name"),
    )
