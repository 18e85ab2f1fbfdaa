"""Reading corpus tables, writing intermediate ones, and linked components."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ticketflow
from ticketflow.plans.workspace import new_work_dir


#: Rows sent to Python at once: texts are long, and every task holds a few such batches.
BATCH_ROWS = 1000
#: Bytes sent to Python at once, about, for rows that hold many values each.
BATCH_BYTES = 32 << 20
#: Bits of a filter of row numbers at most (16 MB), and its bits per number.
FILTER_BITS, BITS_PER_ROW = 1 << 27, 16
SALTS = 16


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session, for the tasks that run Python, in batches fit for texts."""
    if any("ticketflow" in name for name in spark.sparkContext._python_includes):
        return
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    root = Path(ticketflow.__file__).parent
    target = os.path.join(tempfile.mkdtemp(prefix="ticketflow-code-"), "ticketflow")
    spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", root.parent, root.name))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table of that name, with this package at hand on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, not from a
    plan that would have to run again.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, copy: bool = False) -> DataFrame:
    """``df`` with a ``_row_id`` of its own for each row, whatever ids the rows bear.

    Rows read from Parquet files are numbered by file and place there, which stay
    the same however often and in what splits they are read. Other rows, and those
    of which a ``copy`` is wanted, are written with their number: computed again, they
    could get another one.
    """
    df = df.drop("_row_id")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    except AnalysisException:
        copy = True
    if copy:
        return written(df.withColumn("_row_id", F.monotonically_increasing_id()), "numbered")
    # One short entry per file: the driver holds such a list of any table it reads.
    files = sorted(r["_file"] for r in placed.select("_file").distinct().collect())
    files = df.sparkSession.createDataFrame(list(enumerate(files)), "_file_number long, _file string")
    row_id = F.shiftleft("_file_number", 36) + F.col("_place")
    return placed.join(F.broadcast(files), "_file").select(*df.columns, row_id.alias("_row_id"))


def likely_among(rows: DataFrame, column: str) -> Callable[[str], Column]:
    """A test for numbers in ``column`` of ``rows``: never wrong about those that are there, rarely about others.

    It sifts large rows ahead of an exact join, so that few of them are shuffled.
    Its size follows the number of rows up to a limit, beyond which it lets more pass.
    """
    size = min(FILTER_BITS, 1 << max(13, (rows.count() * BITS_PER_ROW).bit_length()))

    def places(numbers: np.ndarray) -> list[np.ndarray]:
        mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        return [(mixed * np.uint64(odd) >> np.uint64(20)) % np.uint64(size) for odd in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]

    def mark(batches):
        bits = np.zeros(size, dtype=bool)
        for batch in batches:
            for at in places(batch.column(0).to_numpy()):
                bits[at] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    parts = rows.select(F.col(column).cast("long")).mapInArrow(mark, "bits binary").rdd.map(lambda r: np.frombuffer(r["bits"], dtype=np.uint8))
    bits = parts.treeAggregate(np.zeros(size // 8, dtype=np.uint8), np.bitwise_or, np.bitwise_or)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def seen(numbers: pa.Array) -> pa.Array:
        hits = [shared.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1 for at in places(numbers.to_numpy(zero_copy_only=False))]
        return pa.array((hits[0] & hits[1]).astype(bool))

    return seen


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has a row per ``key``; null where it has none.

    The table is repeated under a few salts, so that the rows of a frequent key
    go to several tasks. Rows are dealt out by ``_row_id``.
    """
    salted = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64("_row_id"), F.lit(SALTS)).cast("int"))
    return rows.join(salted, [key, "_salt"], "left").drop("_salt")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts that have a label, with it, for fitting a model; ``labels`` has ``doc_id`` and a column that is mostly 0 or 1.

    Filters tell the labels where the texts lie, so that texts are not moved for them.
    Ids for which the filters are wrong, and the few that cannot be told from those, go through a join.
    """
    label = next(c for c in labels.columns if c != "doc_id")
    key = F.col("doc_id").cast("long")
    some, positive = likely_among(labels, "doc_id"), likely_among(labels.where(F.col(label) == 1), "doc_id")
    texts = documents.select("doc_id", "text").where(some(key))
    told = positive(key).cast(labels.schema[label].dataType)
    truth = labels.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"), F.max(label).alias("_label"))
    checked = texts.select("doc_id", told.alias("_told")).join(truth, "doc_id", "left")
    wrong = written(checked.where("_n IS NULL OR _n > 1 OR NOT _told <=> _label").select("doc_id"), "untold")
    doubtful = likely_among(wrong, "doc_id")
    joined = texts.where(doubtful(key)).join(labels, "doc_id").select("doc_id", "text", label)
    return written(texts.where(~doubtful(key)).select("doc_id", "text", told.alias(label)).union(joined), "labelled")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node in ``links(a, b)``: rows ``(node, component)``.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are tied to the smallest neighbour. The number of
    links never grows and falls to one per node. Nodes without links to another
    node are not returned.
    """
    pairs = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    pairs = written(pairs.where("hi > lo").distinct(), "links")
    state = None
    while True:
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        down = up.groupBy("hi").agg(F.min("lo").alias("m"))
        tied = up.join(down, "hi")
        pairs = written(
            tied.select("hi", F.col("m").alias("lo"))
            .union(tied.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
            .distinct(),
            "links",
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
