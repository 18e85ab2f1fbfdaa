"""Mixing sources to target weights.

Each source gets a share of the words in proportion to its weight; a source that
is too small for its share is repeated up to a limit, and what it cannot give is
shared among the others. Which documents are taken is decided by a hash: a source
takes all documents whose hash lies below its threshold. The threshold is found
in a histogram of words by hash bucket. Only the bucket in which the target falls
is cut into finer buckets, until it holds one document; nothing is sorted.

Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def count_words(text: str = "text") -> Column:
    """Runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _weighted(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with a ``weight``: the weights are dealt out in order of the source's name, null last, and repeat.

    Places are counted within the slices of a distributed sort, so that no task
    needs all sources.
    """
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("_at", F.monotonically_increasing_id())
    ordered = written(ordered, "sources").withColumn("_slice", F.shiftright("_at", 33))
    slices = ordered.groupBy("_slice").count()
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.array(*[F.lit(float(w)) for w in weights])[(place % len(weights)).cast("int")]
    return ordered.join(slices, "_slice").select(*sources.columns, weight.alias("weight"))


def set_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources(source, source_size)`` with a ``target`` number of words each.

    The targets add up to ``share`` of all words. A target stops at ``most`` times
    the source's size, and the excess goes to the others by weight.
    """
    sources = written(_weighted(sources, weights), "weighted_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * level
        row = sources.agg(
            F.count(F.when(capped, 1)).alias("full"),
            F.sum(F.when(capped, F.col("source_size") * most).otherwise(0.0)).alias("given"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full:
            break
        full, level = row["full"], (total * share - row["given"]) / row["open"] if row["open"] else float("inf")
    target = F.least(F.col("source_size") * float(most), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _digits() -> list[Column]:
    """The hash of a row in parts, the leading one first; the last parts tell rows apart that are alike."""
    parts = range(64 - BUCKET_BITS, 0, -BUCKET_BITS)
    return [F.shiftrightunsigned(h, at).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)) for h in ("_hash", "_row_hash") for at in parts]


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Threshold of each source for ``budgets(source, budget)``: ``_source, path, whole``.

    Rows whose digits come before ``path`` are taken, and the row at ``path`` too
    if ``whole``: if the source is then nearer to its budget.
    """
    state = budgets.select(
        F.col("source").alias("_source"), "budget", F.lit(0).cast("long").alias("before"), F.array().cast("array<long>").alias("path")
    )
    inside = rows.select("source", "size", "_hash", "_row_hash")
    for digit in _digits():
        buckets = inside.groupBy("source", digit.alias("digit")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        reached = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        buckets = buckets.withColumn("reached", reached).join(state, F.col("source").eqNullSafe(F.col("_source")))
        # Rounding can leave a budget a hair above all words: then the last bucket holds it.
        short = F.col("before") + F.col("reached") < F.col("budget")
        found = F.min(F.struct(short.alias("short"), F.when(short, -F.col("digit")).otherwise(F.col("digit")).alias("near"), "digit", "reached", "words", "n"))
        cut = buckets.groupBy("_source", "budget", "before", "path").agg(found.alias("at"))
        cut = cut.select(
            "_source",
            "budget",
            (F.col("before") + F.col("at.reached") - F.col("at.words")).alias("before"),
            F.concat("path", F.array("at.digit")).alias("path"),
            "at.words",
            "at.n",
            "at.digit",
        )
        cut = written(cut, "thresholds")
        if (cut.agg(F.max("n")).first()[0] or 0) <= 1:
            break
        state = cut.drop("words", "n", "digit")
        here = inside.withColumn("_digit", digit).join(cut.select("_source", "digit"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_digit") == F.col("digit")))
        inside = written(here.select(*inside.columns), "boundary")
    nearer = 2 * (F.col("budget") - F.col("before")) > F.col("words")
    return cut.select("_source", "path", nearer.alias("whole"))


def plan_mix(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",), weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2
) -> DataFrame:
    """What the mix takes of each document: ``row, size, source_size, target, taken``.

    ``row`` holds the columns to ``keep``. ``size`` counts the document's words,
    ``taken`` those that the mix takes: the document in whole, up to ``most`` times.
    A source's taken words differ from its ``target`` by half of one document at
    most. Which documents are taken depends on ``doc_id``, source and size alone;
    of several rows alike in these, any may be the one taken. A null text has no
    words, a null source is a source of its own, and an empty table gives an
    empty one.
    """
    rows = documents.select(F.struct(*keep).alias("row"), "doc_id", "source", count_words().alias("size"))
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    rows = rows.select("row", "source", "size", F.xxhash64("doc_id", "source", "size").alias("_hash"), row_hash.alias("_row_hash"))
    rows = written(rows, "measured")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(set_targets(sources, weights, share, most), "targets")
    # Thresholds are nested: so many copies of every document, and one more of those below the threshold.
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("copies", copies).withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
    cuts = _thresholds(rows, targets)
    plan = written(targets.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "budget"), "mix")
    depth = plan.agg(F.max(F.size("path"))).first()[0] or 1
    digits = F.array(*_digits()[:depth])
    below = (digits < F.col("path")) | ((digits == F.col("path")) & F.col("whole"))
    taken = F.col("size") * (F.col("copies") + below.cast("long"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed documents with all their columns, each as often as the mix takes it; those without words are left out."""
    plan = plan_mix(documents, documents.columns, weights, share, most).where("taken > 0")
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))).select("row.*")
