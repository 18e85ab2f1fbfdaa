"""Hard negatives against scoring every row for every anchor."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, anchor string"


@pytest.fixture(autouse=True)
def code(spark):
    from ticketflow.llm import tables

    tables.ship_package(spark)


def by_scoring_all(rows, every):
    rows = [(i, k, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int)) for i, k, v in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, k) for i, k, v in rows if i != anchor)
        for less, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 80 * -less <= 100 * -x[0] <= 100 * -less][:5]
            out += [(anchor, positive, n, i, -less, -s) for n, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize(("tree", "part"), [(500, 20_000), (4, 10)])
def test_equal_to_scoring_all_rows(spark, monkeypatch, tree, part):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "PART", part)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(i % 7 % 3), (centres[i % 6] + draw.normal(size=8) * 0.4).tolist()) for i in range(300)]
    rows += [(300 + i, i % 3, rows[i][2]) for i in range(20)]  # ties
    odd = [(400, None, rows[0][2]), (405, 1, None), (410, 1, [float("nan")] * 8), (415, 1, [None] * 8), (420, 1, []), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], SCHEMA)
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == by_scoring_all(rows, 5)


def test_bounds_save_scoring(monkeypatch):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16)) * 100
    points = np.rint(np.repeat(centres, 10, axis=0) + draw.normal(size=(200, 16)))
    rows = np.rint(centres[draw.integers(20, size=5000)] + draw.normal(size=(5000, 16)))
    tree = hard_negatives.spanning_tree(points)
    place = {p: i for i, (p, _, _) in enumerate(tree)}
    anchors = [
        hard_negatives.Anchor(i, -1 - p, 0, points[p], place.get(parent, -1), edge, [(0, -np.inf, np.inf)])
        for i, (p, parent, edge) in enumerate(tree)
    ]
    search = hard_negatives.Search(anchors, True, 5)
    ids, labels = np.arange(5000), np.zeros(5000, dtype=int)
    scored = sum(search.show(ids[i : i + 500], labels[i : i + 500], rows[i : i + 500]) for i in range(0, 5000, 500))
    assert scored < 0.3 * 200 * 5000
    for anchor, lists in zip(anchors, search.best, strict=True):
        scores = rows @ anchor.vector
        assert lists[0][1].tolist() == np.lexsort([ids, -scores])[:5].tolist()


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
