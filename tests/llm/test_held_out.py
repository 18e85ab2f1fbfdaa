"""Models of texts never see the labels of the documents set aside, and are right about them.

All texts and labels here are made up for the tests.
"""

import random
import zlib

import numpy as np
import pytest

from ticketflow.llm import jobs, quality

WORDS = {
    "en": "the quick brown fox jumps over that lazy dog while seven wizards quietly watch from their tower".split(),
    "fr": "le renard brun saute par dessus un chien paresseux pendant que sept sorciers regardent depuis leur tour".split(),
}


def text(i: int, bad: bool) -> str:
    draw = random.Random(i)
    words = [draw.choice(WORDS["fr" if i % 2 else "en"]) for _ in range(60)]
    if bad:
        words[10], words[30] = "grobnik", "GROBNIK!!!!"
    return " ".join(words)


@pytest.mark.parametrize(
    ("job", "parts", "part", "found", "label"),
    [
        (jobs.score_toxicity, 5, 0, "predicted", "toxic"),
        (jobs.score_quality, 3, 1, "predicted", "quality"),
        (jobs.identify_languages, 4, 2, "lang_pred", "lang"),
    ],
)
def test_labels_of_held_out_documents_do_not_matter(spark, tmp_path, job, parts, part, found, label):
    held = {i: zlib.crc32(str(i).encode()) % parts == part for i in range(400)}
    bad = {i: i % 3 == 0 for i in held}
    truth = {i: {"toxic": int(bad[i]), "quality": int(not bad[i]), "lang": "fr" if i % 2 else "en"} for i in held}
    wrong = {"toxic": 1, "quality": 0, "lang": "xx"}
    results = []
    for name, false in (("true", False), ("false", True)):
        told = {i: wrong if false and held[i] else truth[i] for i in held}
        rows = [(i, text(i, bad[i]), told[i]["lang"], "src") for i in held]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows = [(i, told[i]["toxic"], told[i]["quality"]) for i in held]
        spark.createDataFrame(rows, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        answer = job(spark, f"{tmp_path}/{name}")
        assert answer.columns[:2] == ["doc_id", "held_out"]
        results.append({r.doc_id: (r.held_out, r[found], r.score) for r in answer.collect()})
    assert {i: r[0] for i, r in results[0].items()} == held
    assert {i: r[1] for i, r in results[0].items()} == {i: t[label] for i, t in truth.items()}
    assert {i: r[:2] for i, r in results[0].items()} == {i: r[:2] for i, r in results[1].items()}
    assert all(abs(r[2] - results[1][i][2]) < 1e-9 for i, r in results[0].items())


@pytest.mark.parametrize(("job", "model", "parts", "part"), [(jobs.score_toxicity, jobs.toxicity, 5, 0), (jobs.score_quality, jobs.quality, 3, 1)])
def test_models_learn_from_every_other_label(spark, tmp_path, monkeypatch, job, model, parts, part):
    rows = spark.range(15_000).withColumnRenamed("id", "doc_id")
    rows.selectExpr("doc_id", "concat('text ', doc_id) AS text", "'en' AS lang").write.parquet(f"{tmp_path}/documents.parquet")
    labels = rows.where("doc_id % 10 > 0").selectExpr("doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    learn, seen = model.learn, []
    monkeypatch.setattr(model, "learn", lambda labelled: seen.append(sorted(r.text for r in labelled.collect())) or learn(labelled))
    assert job(spark, str(tmp_path)).count() == 15_000
    assert seen == [sorted(f"text {i}" for i in range(15_000) if i % 10 and zlib.crc32(str(i).encode()) % parts != part)]


def test_every_labelled_text_is_in_a_pair(spark):
    rows = [(int(i % 4 > 0), [float(i)] * 10) for i in range(50)]
    pairs = quality._pairs(spark.createDataFrame(rows, "quality int, features array<double>"), np.zeros(20), np.ones(20))
    gaps = np.concatenate([np.frombuffer(r.gaps).reshape(-1, 20) for r in pairs.collect()])
    # The difference and the difference of squares give both texts back.
    apart, squares = gaps[:, 0], gaps[:, 10]
    better, worse = (squares / apart + apart) / 2, (squares / apart - apart) / 2
    assert sorted(better.round().tolist()) == [i for i in range(50) if i % 4]
    assert set(worse.round().tolist()) == {i for i in range(50) if i % 4 == 0}
