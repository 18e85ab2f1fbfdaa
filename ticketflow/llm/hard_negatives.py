"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of whole numbers. Scoring every row for every anchor is
avoided by a spanning tree over the anchors of one label: if two anchors are ``e``
apart, a row of norm ``r`` scores within ``e * r`` of each other at both. So the
scores at an anchor bound those at its children, and only rows whose bounds reach
into the wanted range are scored there.

Anchors are broadcast in parts of bounded size, and every part meets all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.tables import written

#: Anchors of one tree, anchors of one broadcast part, and rows scored at once.
TREE, PART, ROWS = 500, 20_000, 4096
USABLE = "vec_id long, label long, is_anchor boolean, vector binary"


def _usable(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Rows that take part, each component ``x`` as ``floor(scale * x)``; shorter vectors are filled up with zeros."""
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def convert(batches):
        for batch in batches:
            raw = []
            for value in batch.column(3):
                vector = np.array(value.as_py() if value.is_valid else [], dtype=np.float64)
                good = len(vector) and np.isfinite(vector).all()
                raw.append(np.pad(np.floor(scale * vector), (0, size - len(vector))).tobytes() if good else None)
            columns = [*batch.columns[:3], pa.array(raw, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "is_anchor", "vector"])

    rows = vectors.where("vec_id is not null and label is not null")
    rows = rows.select("vec_id", F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)), "embedding")
    return written(rows.mapInArrow(convert, USABLE).where("vector is not null"), "usable_vectors")


def _matrix(raw) -> np.ndarray:
    return np.frombuffer(b"".join(raw), dtype=np.float64).reshape(len(raw), -1)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Shortest tree over the points: ``(point, parent, length of the edge)``, parents first; the root's parent is -1."""
    apart, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    out, left, nxt = [], np.ones(len(points), dtype=bool), 0
    for _ in range(len(points)):
        out.append((nxt, int(parent[nxt]), float(apart[nxt]) if parent[nxt] >= 0 else 0.0))
        left[nxt] = False
        gaps = np.sqrt(((points - points[nxt]) ** 2).sum(axis=1))
        closer = left & (gaps < apart)
        apart[closer], parent[closer] = gaps[closer], nxt
        nxt = int(np.where(left, apart, np.inf).argmin())
    return out


def _trees(rows: DataFrame) -> DataFrame:
    """Anchors in trees: ``tree, place, parent, edge, vec_id, label, vector``; a label with many anchors has several trees."""
    anchors = rows.where("is_anchor").drop("is_anchor")
    sizes = anchors.groupBy("label").agg((1 + F.count("*") / TREE).cast("long").alias("trees"))
    dealt = anchors.join(sizes, "label").withColumn("part", F.pmod(F.xxhash64("vec_id"), "trees"))

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        order, parents, edges = map(list, zip(*spanning_tree(_matrix(group["vector"])), strict=True))
        place = {point: i for i, point in enumerate(order)}
        out = group.loc[order, ["vec_id", "label", "vector"]]
        tree = f"{group['label'].iloc[0]}-{group['part'].iloc[0]}"
        return out.assign(tree=tree, place=range(len(order)), parent=[place.get(p, -1) for p in parents], edge=edges)

    schema = "tree string, place long, parent long, edge double, vec_id long, label long, vector binary"
    grown = dealt.select("label", "part", "vec_id", "vector").groupBy("label", "part").applyInPandas(grow, schema)
    return written(grown.withColumn("anchor", F.monotonically_increasing_id()), "anchor_trees")


@dataclass
class Anchor:
    """An anchor, its place in its tree, and the scores wanted there: for each positive ``(number, lowest, highest)``."""

    number: int
    vec_id: int
    label: int
    vector: np.ndarray
    parent: int
    edge: float
    ranges: list[tuple[int, float, float]]


class Search:
    """Best rows of each range of each anchor of a tree, over all rows shown to it."""

    def __init__(self, tree: list[Anchor], same_label: bool, most: int) -> None:
        self.tree, self.same_label, self.most = tree, same_label, most
        none = np.zeros(0), np.zeros(0, dtype=np.int64)
        self.best = [[none] * len(a.ranges) for a in tree]

    def _lowest(self, k: int) -> float:
        """The score that a row must reach to enter one of the anchor's lists."""
        full = [best[0][-1] if len(best[0]) == self.most else -np.inf for best in self.best[k]]
        return min(max(low, worst) for (_, low, _), worst in zip(self.tree[k].ranges, full, strict=True))

    def show(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
        """Take in further rows; returns how many scores it took."""
        norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9)
        bounds: list[tuple[np.ndarray, np.ndarray]] = []
        scored = 0
        for k, anchor in enumerate(self.tree):
            if anchor.parent < 0:
                low = vectors @ anchor.vector
                high = low.copy()
                scored += len(ids)
            else:
                reach = anchor.edge * norms + 1e-6
                low, high = bounds[anchor.parent][0] - reach, bounds[anchor.parent][1] + reach
            bounds.append((low, high))
            if not anchor.ranges:
                continue
            fits = (labels == anchor.label) == self.same_label
            fits &= (ids != anchor.vec_id) & (high >= self._lowest(k)) & (low <= max(r[2] for r in anchor.ranges))
            at = np.flatnonzero(fits)
            if not len(at):
                continue
            if anchor.parent >= 0:
                low[at] = high[at] = vectors[at] @ anchor.vector
                scored += len(at)
            self._keep(k, np.rint(low[at]), ids[at])
        return scored

    def _keep(self, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort([ids, -scores])
        scores, ids = scores[order], ids[order]
        for i, (_, low, high) in enumerate(self.tree[k].ranges):
            first, end = np.searchsorted(-scores, -high, side="left"), np.searchsorted(-scores, -low, side="right")
            new = slice(first, min(end, first + self.most))
            both = np.append(self.best[k][i][0], scores[new]), np.append(self.best[k][i][1], ids[new])
            top = np.lexsort([both[1], -both[0]])[: self.most]
            self.best[k][i] = both[0][top], both[1][top]

    def found(self):
        for anchor, lists in zip(self.tree, self.best, strict=True):
            for (number, _, _), (scores, ids) in zip(anchor.ranges, lists, strict=True):
                yield from ((anchor.number, number, int(i), int(s)) for s, i in zip(scores, ids, strict=True))


def _best_rows(rows: DataFrame, trees: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows per anchor and range: ``anchor, number, vec_id, score, rank``.

    ``trees`` has a column ``ranges``. The anchors come to the driver in parts of
    about ``PART``, however many there are.
    """
    parts = 1 + trees.count() // PART
    spark = rows.sparkSession

    def search(part: int) -> DataFrame:
        here = trees.where(F.pmod(F.xxhash64("tree"), F.lit(parts)) == part).orderBy("tree", "place").collect()
        grown: dict[str, list[Anchor]] = {}
        for r in here:
            ranges = [(x["number"], x["low"], x["high"]) for x in r["ranges"] or []]
            anchor = Anchor(r["anchor"], r["vec_id"], r["label"], np.frombuffer(r["vector"]), r["parent"], r["edge"], ranges)
            grown.setdefault(r["tree"], []).append(anchor)
        shared = spark.sparkContext.broadcast(list(grown.values()))

        def run(batches):
            searches = [Search(tree, same_label, most) for tree in shared.value]
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    ids, labels, _, raw = batch.slice(at, ROWS).columns
                    shown = ids.to_numpy(), labels.to_numpy(), _matrix(raw.to_pylist())
                    for each in searches:
                        each.show(*shown)
            found = [row for each in searches for row in each.found()]
            columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "number", "vec_id", "score"])

        return rows.mapInArrow(run, "anchor long, number long, vec_id long, score long")

    found = reduce(DataFrame.union, map(search, range(parts)))
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0
) -> DataFrame:
    """Hard negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``. An anchor's positives are the
    ``positives`` best rows of its label; its hard negatives for a positive are the
    ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``least_percent`` of that. Ties go to the smaller ``vec_id``.

    Rows whose id, label or vector is null or empty, or that have a component which
    is null or not finite, take no part. Scores are exact up to 2**53. Rows that repeat an
    id count one by one, but never as positives or negatives of that id.
    """
    rows = _usable(vectors, is_anchor, scale)
    trees = _trees(rows)
    unbounded = F.array(F.struct(F.lit(0).cast("long").alias("number"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _best_rows(rows, trees.withColumn("ranges", unbounded), True, positives)
    best = written(best.select("anchor", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score") * least_percent / 100.0)
    span = F.struct(F.col("rank").cast("long").alias("number"), low.cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
    ranges = best.where(F.col("positive_score") >= 0).groupBy("anchor").agg(F.collect_list(span).alias("ranges"))
    near = _best_rows(rows, trees.join(ranges, "anchor", "left"), False, negatives)
    near = near.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    best = best.withColumnRenamed("rank", "number").join(trees.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    return near.join(best, ["anchor", "number"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
