"""Near copies among texts by weighted MinHash.

A text is its five-word shingles, each weighted by its frequency there times its
rarity in the corpus, so boilerplate that many texts share counts less. Improved
consistent weighted sampling draws shingles so that two texts draw the same one
with a chance equal to their weighted Jaccard similarity. Texts that agree on all
draws of a band are candidates; candidates are grouped, and within each group
the exact similarity of every two texts decides.

Exact copies are reduced to one text before any of this.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import components, likely_among, looked_up, numbered, written

WORDS = 5
BANDS, DRAWS = 12, 3
#: Draws of all bands on which two texts of a band must agree to be candidates: a pair of
#: similarity 0.8 falls below with a chance under 1 in 100,000.
AGREE = 16
RARITY_BITS = 16
#: Shingles and texts of a group that one task takes at most, and twice as many where two tiles meet.
GROUP_SHINGLES = 1_000_000
GROUP_TEXTS = 5000
BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for texts of up to 2**bits characters."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    ones = np.ones(1 << bits, dtype=np.uint64)
    ones[0], up, down = 1, ones.copy(), ones.copy()
    up[1:], down[1:] = BASE, inverse
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """A hash of every run of five words, in order; a shorter text is one shingle, an empty one none."""
    folded = " ".join((text or "").lower().split())
    if not folded:
        return np.zeros(0, dtype=np.uint64)
    codes = np.frombuffer(f" {folded} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    up, down = _powers(max(16, len(codes).bit_length()))
    sums = np.cumsum(codes * up[: len(codes)], dtype=np.uint64)
    gaps = np.flatnonzero(codes == 32)
    span = min(WORDS, len(gaps) - 1)
    found = (sums[gaps[span:]] - sums[gaps[:-span]]) * down[gaps[:-span]]
    found ^= found >> np.uint64(32)
    return found * BASE


@functools.cache
def _variates() -> tuple[np.ndarray, np.ndarray]:
    """Random terms of the sampling scheme, looked up by hash, and a hash multiplier per draw.

    With gamma variates ``r`` and ``c`` and a uniform ``b``, a shingle of weight
    ``w`` stands at ``step = floor(ln w / r + b)``, and the smallest
    ``ln c - r * (step - b + 1)`` is drawn.
    """
    draw = np.random.default_rng(11)
    size = 1 << 16
    r, c, b = draw.gamma(2, 1, size), draw.gamma(2, 1, size), draw.random(size)
    odd = draw.integers(1 << 62, size=BANDS * DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([1 / r, b, r, np.log(c) + r * (b - 1)], axis=1).astype(np.float32), odd


def signature(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 32-bit draw per hash function from distinct shingles in ascending order."""
    terms, odd = _variates()
    logs = np.log(weights).astype(np.float32)
    drawn = []
    together = max(1, 16384 // len(found))
    for low in range(0, len(odd), together):
        multipliers = odd[low : low + together]
        at = terms.take(((found * multipliers[:, None]) >> np.uint64(48)).astype(np.intp), axis=0)
        steps = np.floor(logs * at[..., 0] + at[..., 1])
        best = (at[..., 3] - at[..., 2] * steps).argmin(axis=1)
        step = steps[np.arange(len(best)), best].astype(np.int64).astype(np.uint64)
        drawn.append((found[best] ^ (step * BASE)) * multipliers >> np.uint64(32))
    return np.concatenate(drawn).astype(np.uint32)


def rarity(documents: DataFrame) -> np.ndarray:
    """Weight of a shingle by its hashed bucket, between 1 (in every text) and 2.

    Counts cover all texts. The number of buckets is fixed, so the counts have
    the same size for any corpus; they are summed in a tree.
    """

    def count(batches):
        seen = np.zeros((1 << RARITY_BITS) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                buckets = np.unique(shingles(text.as_py()) >> np.uint64(64 - RARITY_BITS))
                seen[buckets] += 1
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()])], ["seen"])

    parts = documents.select("text").mapInArrow(count, "seen binary").rdd
    empty = np.zeros((1 << RARITY_BITS) + 1, dtype=np.int64)
    sums = parts.map(lambda row: np.frombuffer(row["seen"], dtype=np.int64)).treeAggregate(empty, np.add, np.add)
    total = max(1, sums[-1])
    return (1 + np.log((1 + total) / (1 + sums[:-1])) / np.log(1 + total)).astype(np.float32)


def _weights(found: np.ndarray, rare: np.ndarray) -> np.ndarray:
    return rare[found >> np.uint64(64 - RARITY_BITS)]


def _signatures(documents: DataFrame, rare) -> DataFrame:
    def sign(batches):
        for batch in batches:
            keys, drawn = [], []
            for text in batch.column(1):
                every = shingles(text.as_py())
                found, counts = np.unique(every, return_counts=True)
                keys.append(hashlib.blake2b(every.tobytes(), digest_size=16).digest() if len(every) else None)
                drawn.append(signature(found, counts * _weights(found, rare.value)).tobytes() if len(every) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(drawn, pa.binary())],
                ["_row_id", "doc_id", "text_key", "drawn"],
            )

    rows = documents.select("_row_id", "text", F.col("doc_id").cast("long"))
    return rows.mapInArrow(sign, "_row_id long, doc_id long, text_key binary, drawn binary")


def tied(count: int, near) -> np.ndarray:
    """For each of ``count`` items the first item it is linked with, directly or through others; itself if with none.

    ``near(one, others)`` tells which of the others, in ascending order, are linked
    with one. Every item is asked about, but only against those not yet reached,
    so a group in which all are linked takes a single look.
    """
    label, left = np.arange(count), np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        ahead = [first]
        while ahead and len(left):
            hit = near(ahead.pop(), left)
            label[left[hit]] = first
            ahead.extend(left[hit])
            left = left[~hit]
    return label


def _met(members: DataFrame, group: str, tiles: DataFrame) -> DataFrame:
    """The members with ``i, j``: a group of several ``tiles`` is cut, and every two tiles meet in a task of their own."""
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda i: (i != F.col("tile")) | (F.col("tiles") == 1))
    met = members.join(tiles, group).withColumn("tile", tile).withColumn("other", F.explode(others))
    return met.select(*members.columns, F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))


def _agreeing(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that tie together the texts of a band that agree on enough draws."""
    rows = rows.sort_values("doc_id")
    ids = rows["doc_id"].to_numpy()
    drawn = np.frombuffer(b"".join(rows["drawn"]), dtype=np.uint32).reshape(len(ids), -1)
    first = tied(len(ids), lambda one, others: (drawn[others] == drawn[one]).sum(axis=1) >= AGREE)
    links = pd.DataFrame({"a": ids, "b": ids[first]})
    return links[links.a != links.b]


def _candidates(texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that tie together all texts that share a band and agree on enough draws.

    Each text is compared with the smallest one of its band. Where all agree with
    that one, the band is settled; in any other band every two texts count.
    """
    width = 4 * DRAWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("drawn", 1 + i * width, width)) for i in range(BANDS)])
    banded = texts.select("doc_id", F.explode(bands).alias("band"))
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    pairs = banded.join(centres, "band").where("doc_id > centre").groupBy("doc_id", "centre")
    pairs = pairs.agg(F.collect_list(F.struct("band", "size")).alias("bands"))
    other = texts.select(F.col("doc_id").alias("centre"), F.col("drawn").alias("drawn_there"))
    both = pairs.join(texts.select("doc_id", "drawn"), "doc_id").join(other, "centre")
    same = [
        (F.substring("drawn", 1 + 4 * k, 4) == F.substring("drawn_there", 1 + 4 * k, 4)).cast("int")
        for k in range(BANDS * DRAWS)
    ]
    agree = functools.reduce(lambda a, b: a + b, same) >= AGREE
    compared = written(both.select("doc_id", "centre", "bands", agree.alias("agree")), "compared")
    open_bands = compared.where("not agree").select(F.explode("bands").alias("one")).where("one.size > 2")
    tiles = open_bands.select("one.band", (1 + F.col("one.size") / GROUP_TEXTS).cast("long").alias("tiles")).distinct()
    members = banded.join(tiles.select("band"), "band", "left_semi").join(texts.select("doc_id", "drawn"), "doc_id")
    further = _met(members, "band", tiles).groupBy("band", "i", "j").applyInPandas(_agreeing, "a long, b long")
    return compared.where("agree").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).union(further)


def similar(found: list[np.ndarray], weights: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each text the first text it is linked with, directly or through others; itself if with none.

    ``found`` holds the shingles of each text, at least one, the repeats of one
    made distinct. One text at a time is laid over the others, so the memory
    needed grows with the shingles and not with the pairs of texts.
    """
    sizes = np.array([len(x) for x in found])
    starts = np.cumsum(sizes) - sizes
    totals = np.array([w.sum(dtype=np.float64) for w in weights])
    values, at = np.unique(np.concatenate(found), return_inverse=True)
    mark = np.zeros(len(values))
    laid = np.arange(len(found)), at, starts

    def near(one: int, others: np.ndarray) -> np.ndarray:
        nonlocal laid
        if 2 * len(others) <= len(laid[0]):
            begins = np.cumsum(sizes[others]) - sizes[others]
            places = np.repeat(starts[others] - begins, sizes[others]) + np.arange(sizes[others].sum())
            laid = others, at[places], begins
        texts, shingles_there, begins = laid
        own = at[starts[one] : starts[one] + sizes[one]]
        mark[own] = weights[one]
        overlap = np.add.reduceat(mark[shingles_there], begins)[np.searchsorted(texts, others)]
        mark[own] = 0
        return overlap >= threshold * (totals[one] + totals[others] - overlap) - 1e-4

    return tied(len(found), near)


def _verified(documents: DataFrame, groups: DataFrame, rare, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that tie together the texts of each candidate group that are similar enough."""

    def weigh(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                every = np.sort(shingles(batch.column("text")[row].as_py()))
                starts = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
                repeat = np.arange(len(every)) - np.repeat(starts, np.diff(np.append(starts, len(every))))
                values = every + repeat.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
                columns = [pa.array([x]) for x in (values.tobytes(), _weights(every, rare.value).tobytes())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row : row + 1], batch.column("group")[row : row + 1], *columns, pa.array([len(every)])],
                    ["doc_id", "group", "found", "weights", "n"],
                )

    schema = "doc_id long, group long, found binary, weights binary, n long"
    grouped = likely_among(groups, "doc_id")
    texts = documents.where(grouped("doc_id")).join(groups, "doc_id").mapInArrow(weigh, schema)
    texts = written(texts, "shingles")
    most = F.greatest(F.sum("n") / GROUP_SHINGLES, F.count("*") / GROUP_TEXTS)
    tiles = texts.groupBy("group").agg((1 + most).cast("long").alias("tiles"))
    met = _met(texts.drop("n"), "group", tiles)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        found = [np.frombuffer(x, dtype=np.uint64) for x in rows["found"]]
        weights = [np.frombuffer(x, dtype=np.float32) for x in rows["weights"]]
        ids = rows["doc_id"].to_numpy()
        links = pd.DataFrame({"a": ids, "b": ids[similar(found, weights, threshold)]})
        return links[links.a != links.b]

    return met.groupBy("group", "i", "j").applyInPandas(compare, "a long, b long")


def _classes(rows: DataFrame, threshold: float) -> DataFrame:
    """Class of each row: ``_row_id, doc_id, class_id, class_size, kept``; works by ``_row_id`` alone."""
    by_row = rows.select(F.col("_row_id").alias("doc_id"), "text")
    rare = rows.sparkSession.sparkContext.broadcast(rarity(by_row))
    signed = written(_signatures(rows, rare), "signatures")
    first = signed.where("text_key is not null").groupBy("text_key")
    first = first.agg(F.min("_row_id").alias("text_id"), F.first("drawn").alias("drawn"), F.count("*").alias("copies"))
    texts = written(first, "texts")
    groups = components(_candidates(texts.select(F.col("text_id").alias("doc_id"), "drawn")))
    groups = written(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "groups")
    linked = components(_verified(by_row, groups, rare, threshold))
    # Texts without a copy of any kind are their own class and need no look-up.
    known = texts.join(linked.withColumnRenamed("node", "text_id"), "text_id", "left").where("copies > 1 or component is not null")
    known = known.select("text_key", F.coalesce("component", "text_id").alias("class"))
    classes = looked_up(signed.select("_row_id", "doc_id", "text_key"), known, "text_key")
    classes = written(classes.select("_row_id", "doc_id", F.coalesce("class", "_row_id").alias("class")), "classes")
    # The smallest id is kept; rows without one come last.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row_id")
    sizes = classes.groupBy("class").agg(F.min(order).alias("first"), F.count("*").alias("class_size")).where("class_size > 1")
    return looked_up(classes, sizes, "class").select(
        "_row_id",
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"),
        F.coalesce(F.col("_row_id") == F.col("first._row_id"), F.lit(True)).alias("kept"),
    )


def group_copies(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of each document: ``doc_id, class_id, class_size, kept``, one row per row of ``documents``.

    Documents are in one class if they are equal in their words, or linked by a
    similarity of at least ``threshold``, directly or through others.
    ``class_id`` is the smallest ``doc_id`` of the class, and one document of that
    id is ``kept``. Null and empty texts are each a class of their own. Ids may be
    null or repeated.
    """
    return _classes(numbered(documents.select("doc_id", "text")), threshold).drop("_row_id")


def one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that ``group_copies`` keeps."""
    rows = numbered(documents)
    dropped = written(_classes(rows, threshold).where("not kept").select("_row_id"), "dropped")
    doubtful = likely_among(dropped, "_row_id")("_row_id")
    return rows.where(~doubtful).union(rows.where(doubtful).join(dropped, "_row_id", "left_anti").select(*rows.columns)).select(*documents.columns)
