"""Quality of a text, learned from pairs of which one text is the better.

Bradley-Terry model: the chance that text A is preferred to text B is the
logistic function of the difference of their scores, and a score is a weighted
sum of features of the text's form. The weights are fitted on feature
differences of preference pairs. A quantile of the scores parts good from bad.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import written

CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MARKS = re.compile(r"[^\w\s.,]")
DIGITS = re.compile(r"\d")


def features(text: str | None) -> list[float]:
    """Shares and means that describe the form of a text; all are 0 for an empty one but the first."""
    text = text or ""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * 9
    counts = Counter(words)
    chars = len(text)
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        0.0,
        np.log(len(words)),
        np.log(chars / len(words)),
        sum(map(len, CAPITALS.findall(text))) / chars,
        min(1.0, len(MARKS.findall(text)) / len(words)),
        len(DIGITS.findall(text)) / chars,
        len(counts) / len(words),
        max(counts.values()) / len(words),
        repeats / len(words),
        min(1.0, text.count("\n") / len(words)),
    ]


@dataclass(frozen=True)
class Ranking:
    """Feature weights, the score that parts good from bad, and the spread of scores."""

    mean: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float


def _expand(x: np.ndarray) -> np.ndarray:
    """Features with their squares, so that both too little and too much of one can count against a text."""
    return np.hstack([x, x**2])


def _measured(documents: DataFrame, key: str) -> DataFrame:
    def measure(batches):
        for batch in batches:
            rows = pa.array([features(text.as_py()) for text in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], [key, "features"])

    return documents.select(F.col(key).cast("long"), "text").mapInArrow(measure, f"{key} long, features array<double>")


def _pairs(rows: DataFrame, mean: np.ndarray, scale: np.ndarray) -> DataFrame:
    """Feature differences of a good and a bad text, as blocks of rows: ``gaps``.

    Every text is in a pair. Those of the rarer label are used in turn until all
    of the other have a partner.
    """
    # Ordered by a hash of the features, partners are mixed, and the same in every run.
    mixed = rows.orderBy(F.xxhash64("features"), "features")
    numbered = [mixed.where(F.col("quality") == k).select("features").rdd.zipWithIndex() for k in (1, 0)]
    numbered = [n.map(lambda r: (r[1], r[0]["features"])).toDF("number long, features array<double>") for n in numbered]
    counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    good, bad = (
        n.select((F.col("number") % min(counts.values())).alias("turn"), F.col("features").alias(name))
        for n, name in zip(numbered, ("good", "bad"), strict=True)
    )

    def subtract(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = ((_expand(np.array(c.to_pylist())) - mean) / scale for c in batch.columns)
                yield pa.RecordBatch.from_arrays([pa.array([(x - y).tobytes()])], ["gaps"])

    return good.join(bad, "turn").select("good", "bad").mapInArrow(subtract, "gaps binary")


def _weigh(pairs: DataFrame, size: int, ridge: float) -> np.ndarray:
    """Weights of the least mean logistic loss over all pairs, by Newton steps."""
    weights = np.zeros(size)
    blocks = pairs.rdd.map(lambda r: np.frombuffer(r["gaps"]).reshape(-1, size))
    for _ in range(25):

        def slopes(gap: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            curvature = (gap * (lost * (1 - lost))[:, None]).T @ gap
            return np.vstack([curvature, gap.T @ lost, np.full(size, len(gap))])

        total = blocks.map(slopes).treeAggregate(np.zeros((size + 2, size)), np.add, np.add)
        count = total[-1, 0]
        step = np.linalg.solve(total[:size] / count + ridge * np.eye(size), ridge * weights - total[size] / count)
        weights = weights - step
        if np.abs(step).max() < 1e-12:
            break
    return weights


def learn(labelled: DataFrame, ridge: float = 1e-3) -> Ranking:
    """Ranking from all rows ``text, quality`` (1 good, 0 bad).

    With labels of only one kind there are no pairs: all weights are 0 and every
    text is judged like the labelled ones.
    """
    rows = written(_measured(labelled.where("quality is not null"), "quality"), "features")
    each = [F.col("features")[i] for i in range(10)]
    each += [x * x for x in each]
    found = rows.agg(F.count("*"), F.avg("quality"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    count, good = found[:2]
    if not count:
        return Ranking(np.zeros(20), np.zeros(20), 0.0, 1.0)
    mean, scale = np.array(found[2:22]), np.array(found[22:]) + 1e-6
    weights = np.zeros(20)
    if 0 < good < 1:
        weights = _weigh(written(_pairs(rows, mean, scale), "pairs"), 20, ridge) / scale
    scores = rows.select(sum(((x - float(m)) * float(w) for x, m, w in zip(each, mean, weights, strict=True)), F.lit(0.0)).alias("score"))
    # As many labelled texts lie below the threshold as are labelled bad.
    place = (count - 1) * (1 - good)
    low = int(place)
    around = scores.orderBy("score").rdd.zipWithIndex().filter(lambda r: low <= r[1] <= low + 1).map(lambda r: r[0]["score"]).collect()
    threshold = around[0] + (around[-1] - around[0]) * (place - low) - (1e-9 if good == 1 else 0)
    return Ranking(mean, weights, threshold, scores.agg(F.stddev_pop("score")).first()[0] / 4 + 1e-6)


def score(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """Per document: ``doc_id, score, predicted``; a score of 0.5 lies at the threshold.

    A null text counts as an empty one.
    """

    def judge(batches):
        for batch in batches:
            x = np.array([features(text.as_py()) for text in batch.column(1)]).reshape(-1, 10)
            above = ((_expand(x) - ranking.mean) @ ranking.weights - ranking.threshold) / ranking.spread
            scores = 1 / (1 + np.exp(-np.clip(above, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return documents.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double, predicted int")
