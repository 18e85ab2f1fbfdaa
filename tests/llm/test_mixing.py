"""Source mixes against targets worked out one by one."""

import random
from collections import Counter

import pytest

from ticketflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int, row int"


def targets(sizes, share=1.5, most=2):
    """Water-filling over the sources in order of their names, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, out, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= most * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in free}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


@pytest.fixture
def rows():
    draw = random.Random(7)
    out = [(i, "w " * draw.choice([0, 1, 5, 30, 400]), draw.choice(["b", "b", "b", "a", None, "é", "d", "c"])) for i in range(600)]
    return out + [(700, None, "a"), (701, "only one\x0btwo", "z"), (702, "", "empty"), *[(800, "same words here", "same")] * 50]


def test_taken_words_meet_the_targets(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    plan = mixing.plan_mix(docs).select("row.doc_id", "size", "source_size", "target", "taken")
    got = [tuple(r) for r in plan.collect()]
    assert sorted(got) == sorted(map(tuple, mixing.plan_mix(docs.repartition(7)).select("row.doc_id", "size", "source_size", "target", "taken").collect()))
    size = {i: 2 if i == 701 else len((t or "").split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(size[i] for i, _, other in rows if other == s) for s in set(source.values())}
    wanted = targets(sizes)
    assert len(got) == len(rows)
    for name in sizes:
        here = [r for r in got if source[r[0]] == name]
        assert all(r[1] == size[r[0]] and r[2] == sizes[name] and r[3] == pytest.approx(wanted[name]) for r in here)
        assert all(r[4] in (0, r[1], 2 * r[1]) for r in here)
        assert abs(sum(r[4] for r in here) - wanted[name]) <= max(r[1] for r in here) / 2 + 1e-6


def test_mixed_rows_are_whole(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    mixed = mixing.mix(docs)
    taken = sum(r.taken for r in mixing.plan_mix(docs).collect())
    assert mixed.columns == docs.columns
    assert sum(len(r.text.replace(" ", "").split()) for r in mixed.collect()) == taken


def test_shares_above_the_limit_and_no_rows(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    assert all(r.taken == 2 * r.size for r in mixing.plan_mix(docs, share=3).collect())
    assert mixing.plan_mix(docs.limit(0)).count() == 0 and mixing.mix(docs.limit(0)).count() == 0
