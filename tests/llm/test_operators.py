"""The corpus operators on small tables with odd rows.

All texts, tokens, credentials and personal data here are made up for the tests.
"""

import base64
import hashlib
import itertools
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketflow.llm import (
    archive,
    decontamination,
    language,
    near_copies,
    packing,
    quality,
    secrets,
    surrogates,
    tables,
    toxicity,
    vectors,
)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, sequence_id long"
WORDS = {
    "en": "the quick brown fox jumps over that lazy dog while seven wizards quietly watch from their tower".split(),
    "fr": "le renard brun saute par dessus un chien paresseux pendant que sept sorciers regardent depuis leur tour".split(),
}


def story(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(words))


ODD = [None, "", "   \n", "12345 67", "x", story(1, 30_000), story(2, 80), story(2, 80)]


@pytest.fixture(scope="module", autouse=True)
def code(spark):
    tables.ship_package(spark)


def documents(spark, texts, lang=None):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, lang, "src/a", None, 9.0, "k", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def test_components(spark):
    links = [(1, 2), (2, 3), (5, 4), (9, 9), (3, 1), (7, 5), (7, 5)]
    got = tables.components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (7, 4)]
    assert tables.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nb", "x" * 300_000]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://e/{i}\r\nX: y", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    archive.write_archive(pages, str(tmp_path / "a"))
    read = archive.read_archive(spark, str(tmp_path / "a"))
    for r in read.collect():
        payload = (html[r.page_id] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == (html[r.page_id] or ""))
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
    for r in archive.warc_records(read).collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        size = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length")).split()[1])
        assert body[size:] == b"\r\n\r\n" and b"\r\nX: y" not in head
    archive.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_a_changed_payload_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "a")
    archive.write_archive(spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string"), path)
    # Deliberately corrupted: the stored digest no longer belongs to the payload.
    spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other")).write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{path}/heads").write.parquet(f"{tmp_path}/b/heads")
    with pytest.raises(Exception, match="does not match"):
        archive.read_archive(spark, f"{tmp_path}/b").collect()


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer
    import os

    texts = [*ODD, "<|endoftext|> é 漢字   \n\n x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.tokenize(documents(spark, texts))).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids, "<u4").tobytes()
        assert all(p.doc_tokens == len(ids) for p in pieces)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for piece in group:
            assert piece.offset == end
            end += piece.length
        assert end <= 2048
    assert packing.pack(packing.tokenize(documents(spark, []))).count() == 0
    assert zlib.crc32(b"") == 0


def test_pack_plan_places_every_length():
    draw = random.Random(4)
    histogram = {draw.randint(1, 2048): draw.randint(1, 500) for _ in range(300)}
    plan = packing.plan_packs(histogram)
    placed = {}
    for lengths, count in plan:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] = placed.get(length, 0) + count
    assert placed == histogram
    used = sum(k * v for k, v in histogram.items())
    assert used / (2048 * sum(c for _, c in plan)) > 0.9


def test_languages(spark):
    labelled = documents(spark, [story(i, 60) for i in range(20)], "en").union(documents(spark, [story(i, 60, "fr") for i in range(20)], "fr"))
    model = language.train(labelled)
    mixed = f"{story(50, 80)} {story(51, 40, 'fr')}"
    rows = {r.doc_id: r for r in language.identify(documents(spark, [*ODD, story(40, 9, "fr"), mixed]), model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3, 5, 6, 8, 9)] == ["und", "und", "und", "und", "en", "en", "fr", "en"]
    assert set(rows[9].languages) == {"en", "fr"} and 0.5 < rows[9].score < 0.8
    assert {r.doc_id for r in language.in_one_language(documents(spark, ODD), model).collect()} == {4, 5, 6, 7}
    signs = language.identify(documents(spark, ["½", "²", "①②③ 5", "Ⅷ", "a½"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in signs] == [True, True, True, True, False]
    untaught = language.train(labelled.limit(0))
    assert {r.lang_pred for r in language.identify(documents(spark, ODD), untaught).collect()} == {"und"}


def test_texts_in_an_untaught_language_go(spark):
    labelled = documents(spark, [story(i, 60) for i in range(20)], "en").union(documents(spark, [story(i, 60, "fr") for i in range(20)], "fr"))
    polish = "każdy wie że dzisiaj wszyscy ludzie chcą pójść razem nad rzekę i zbierać grzyby oraz jagody w gęstym lesie"
    draw = random.Random(6)
    letters = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(300))
    texts = [polish, letters, f"{polish} {story(41, 60)}", f"{story(42, 40)} {story(43, 40, 'fr')}", story(44, 9, "fr")]
    kept = language.in_one_language(documents(spark, texts), language.train(labelled)).collect()
    assert {r.doc_id for r in kept} == {2, 3, 4}


def test_toxicity(spark):
    clean = [story(i, 50) for i in range(120)]
    rows = [(t, 0) for t in clean] + [(f"{t} grobnik {t[:40]} grobnik", 1) for t in clean]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"), exceptions=["grobnik soup"])
    assert any("grobnik".startswith(t) for t in lexicon.weights)
    # The same word with a Cyrillic letter and a digit in it, as part of a harmless phrase, and none.
    texts = [*ODD, f"{story(300, 20)} gr0bnіk", f"{story(300, 20)} grobnik soup", story(301, 30)]
    # Next to marks, in wide letters, with an accent and with a character that has no width.
    texts += [f'{story(302, 20)} {word}' for word in ('"grobnik"', "(grobnik)", "so-grobnik", "ｇｒｏｂｎｉｋ", "grobník", "gro\u200bbnik")]
    got = {r.doc_id: r.predicted for r in toxicity.score(documents(spark, texts), lexicon).collect()}
    assert sorted(i for i, p in got.items() if p) == [8, *range(11, 17)] and len(got) == len(texts)
    empty = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    assert {r.predicted for r in toxicity.score(documents(spark, ODD), empty).collect()} == {0}


def test_toxicity_counts_only_terms_that_can_enter(spark):
    rows = [("grobnik rare" if i == 0 else "grobnik here", 1) for i in range(6)] + [(f"{i:04d}w grobnik", 0) for i in range(3)] + [(f"clean{i}", 0) for i in range(40)]
    counted = toxicity._labelled_terms(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert {r.term: (r.clean, r.toxic) for r in counted} == {**{"grobnik"[:n]: (3, 6) for n in range(4, 8)}, "here": (0, 5)}


def test_toxicity_learns_harmless_phrases(spark):
    rows = [(f"{story(i, 50)} grobnik {story(i + 900, 9)}", 1) for i in range(120)]
    rows += [(f"{story(i, 50)} {'grobnik valley' if i < 210 else ''}", 0) for i in range(200, 320)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grobnik valley" in lexicon.exceptions
    terms = toxicity.automaton(lexicon)
    assert toxicity.rate("a grobnik valley", terms) == 0 < toxicity.rate("a grobnik", terms)


def test_quality(spark):
    good = [story(i, 60).capitalize() + "." for i in range(60)]
    rows = [(t, 1) for t in good] + [(t.upper().replace(" ", "!! "), 0) for t in good[:20]]
    ranking = quality.learn(spark.createDataFrame(rows, "text string, quality int"))
    texts = [*ODD, story(400, 60).capitalize() + ".", story(401, 60).upper().replace(" ", "!! ")]
    got = {r.doc_id: r for r in quality.score(documents(spark, texts), ranking).collect()}
    assert (got[8].predicted, got[9].predicted) == (1, 0) and all(0 <= r.score <= 1 for r in got.values())
    untaught = quality.learn(spark.createDataFrame([], "text string, quality int"))
    assert quality.score(documents(spark, ODD), untaught).count() == len(ODD)


def test_benchmark_passages(spark):
    item = "a benchmark question on how many seven legged spiders could fit into one red shoe box at noon"
    changed = item.replace("many", "mny").replace("red", "blue").upper()
    texts = [*ODD, f"{story(3, 50)} {item} {story(4, 50)}", f"{story(5, 9)}\n{changed}", item[: len(item) // 2]]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    docs = documents(spark, texts)
    for most in (20_000_000, 50):  # in one part, and in several
        got = decontamination.find_passages(docs, benchmark, most_chars=most).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(8, 1, 0), (9, 1, 5)]
    kept = decontamination.without_passages(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {*range(8), 10} and kept.columns == docs.columns
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_near_copies(spark):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    bases = [[draw.choice(vocabulary) for _ in range(n)] for n in (200, 300, 3, 5000)]
    texts = [None, "", *[" ".join(b) for b in bases], "  ".join(bases[0]).upper()]
    for copy in range(6):
        words = list(bases[1])
        words[copy * 40] = "changed"
        texts.append(" ".join(words))
    texts.append(" ".join(bases[1][:150] + bases[0][:150]))
    got = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_copies.group_copies(documents(spark, texts)).collect()}
    expected = {i: i for i in range(len(texts))} | {6: 2} | {i: 3 for i in range(7, 13)}
    assert {i: c for i, (c, _, _) in got.items()} == expected
    assert got[3] == (3, 7, True) and got[7] == (3, 7, False)
    assert near_copies.group_copies(documents(spark, [])).count() == 0


@pytest.mark.parametrize("most", [5000, 2])
def test_near_copies_behind_another_text_of_their_band(spark, monkeypatch, most):
    monkeypatch.setattr(near_copies, "GROUP_TEXTS", most)  # in one task, and in several
    # All share the first band; 0 agrees with none, 1 with 2 alone, 2 with 1 and 3, and 4 with 5.
    draws = np.arange(36) + 1000 * np.arange(6)[:, None]
    draws[:, :3] = 7
    draws[1, 3:18] = draws[2, 3:18]
    draws[3, 18:33] = draws[2, 18:33]
    draws[5, 3:30] = draws[4, 3:30]
    rows = [(i, bytearray(d.astype(np.uint32).tobytes())) for i, d in enumerate(draws)]
    links = near_copies._candidates(spark.createDataFrame(rows, "doc_id long, drawn binary"))
    got = {(r.node, r.component) for r in tables.components(links).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}


def test_near_copies_with_null_and_repeated_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (2, a), (2, a), (None, b), (None, c), (None, None), (3, f"{c} end")]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int")
    got = [tuple(r) for r in near_copies.group_copies(docs).collect()]
    expected = [(1, 1, 3, True), (2, 1, 3, False), (2, 1, 3, False), (1, 1, 2, True), (None, 1, 2, False)]
    expected += [(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns and {r.n for r in kept.collect()} == {0, 1, 6, 7}


def test_many_short_near_copies_need_little_memory():
    draw = np.random.default_rng(3)
    bases = draw.integers(1 << 60, size=(3, 60), dtype=np.uint64)
    found = [np.append(bases[i % 3], draw.integers(1 << 60, size=i % 2 * 40, dtype=np.uint64)) for i in range(6000)]
    tracemalloc.start()
    label = near_copies.similar(found, [np.ones(len(x), dtype=np.float32) for x in found], 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Every second text has so much of its own that it is near no other.
    assert label.tolist() == [i if i % 2 else (0, 4, 2)[i % 3] for i in range(6000)]
    assert peak < 100_000_000


def test_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)  # several tiles even here
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 12))
    rows = [(centres[i % 60] + draw.normal(size=12) * 0.3).tolist() for i in range(240)] + [centres[0].tolist()] * 5
    odd = [None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, key int")
    got = {r.vec_id: r for r in vectors.link_near_copies(table).collect()}
    units = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        label = np.where(linked, label, len(rows)).min(axis=1)
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    assert all(got[i][1:] == (0, i, True) for i in range(len(rows), len(rows) + len(odd)))
    assert vectors.link_near_copies(table.limit(0)).count() == 0


def test_vectors_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    steps = {}

    def write(df, name):
        steps[name] = df._jdf.queryExecution().executedPlan().toString()
        return tables.written(df, name)

    monkeypatch.setattr(vectors, "written", write)
    rows = np.random.default_rng(3).normal(size=(400, 12)).tolist()
    assert vectors.link_near_copies(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).count() == 400
    # However many tiles a vector is compared with, the search takes it from the written tiles.
    assert "hashpartitioning" not in steps["similar"]


def test_secrets(spark):
    values = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [*ODD, *[f'so token = "{v}" it was' for v in values[:30]], *[f"in commit {v} we fixed" for v in values[30:]]]
    docs = documents(spark, texts)
    found = secrets.scan(docs)
    rows = found.collect()
    assert all(texts[r.doc_id][r.start : r.start + len(r.value)] == r.value for r in rows)
    assert {r.value for r in rows if r.is_secret} == set(values[:30])
    masked = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert masked == {i: f'so token = "[secret]" it was' if 8 <= i < 38 else t for i, t in enumerate(texts)}
    assert secrets.scan(docs.limit(0)).count() == 0


def test_secrets_assigned_to_a_name(spark):
    # Made-up credentials of forms that are no long runs of letters and digits.
    told = ['password = "Tr0ub4dor&3"', "PWD: 'k9!x'", 'passphrase="correct horse battery"', "api_key=Zx9$kQ2#mm7", '"secret": "a1B2-c3D4"']
    plain = ["the token was green", "at 10:45 we met", "value = 17", "pwd: ", "see commit 0123456789abcdef0123 now", "checksum 99887766554433221100 held"]
    docs = documents(spark, [*ODD, *told * 5, *plain * 5])
    masked = {r.doc_id: r.text for r in secrets.redact(docs, secrets.scan(docs)).collect()}
    hidden = ['password = "[secret]"', "PWD: '[secret]'", 'passphrase="[secret]"', "api_key=[secret]", '"secret": "[secret]"']
    assert [masked[i] for i in range(len(masked))] == [*ODD, *hidden * 5, *plain * 5]


def test_surrogates(spark):
    texts = [*ODD, "Mail anna.b7@shop.example.com or ANNA.B7@SHOP.EXAMPLE.COM", "Call +1 (503) 555-0199 or +1 503-555-0199", "From 10.1.2.3 by Anna Schmidt", "Иван Петров and Peter Miller", "10.1.2.3"]
    rows = {r.doc_id: r for r in surrogates.replace(documents(spark, texts), "k").collect()}
    assert all(rows[i].text == t and rows[i].n_replaced == 0 for i, t in enumerate(ODD))
    _, mail, _, again = rows[8].text.split()
    assert mail.upper() == again and "anna" not in mail and "@" in mail
    digits = ["".join(c for c in part if c.isdigit()) for part in rows[9].text.split(" or ")]
    assert digits[0] == digits[1] != "15035550199" and "(" in rows[9].text
    assert rows[12].text in rows[10].text and rows[12].text != "10.1.2.3"
    name = rows[10].text.split(" by ")[1]
    assert name.split()[0] in surrogates.GIVEN["latin", "f"] and name != "Anna Schmidt"
    assert rows[11].text.split()[0] in surrogates.GIVEN["cyrillic", "m"]
    many = spark.range(3000).select(F.lit("name").alias("kind"), F.format_string("Peter M%d", "id").alias("identity"))
    drawn = surrogates.assign(many, "k")
    assert drawn.select("stand_in").distinct().count() == 3000
    assert surrogates.replace(documents(spark, []), "k").count() == 0


def test_surrogates_of_introduced_people(spark):
    # Made-up people and numbers; 4539578763621486 has the check digit of a card number, the other number has not.
    texts = [
        "Frau Olivia McDonald met Mr. Brown. McDonald left, Olivia too.",
        "Dear Olivia McDonald, call (212) 555-0123 or 212-555-0123.",
        "Card 4539 5787 6362 1486, order 4539578763621487.",
        "Dear Sir, the Brown fox and Dr Who Knows; hello World",
        "Dear Customer, on 2024-01-15 we sent 1700000000000.",
    ]
    rows = {r.doc_id: r for r in surrogates.replace(documents(spark, texts), "k").collect()}
    words = rows[0].text.replace(".", "").replace(",", "").split()
    given, surname = words[1:3]
    assert words[0] == "Frau" and given in surrogates.GIVEN["latin", "f"] and surname != "McDonald"
    assert words[6] == surname and words[8] == given and words[4] == "Mr" and words[5] not in ("Brown", surname) and rows[0].n_replaced == 4
    assert rows[1].text.startswith(f"Dear {given} {surname}, call (2") and "555-0123" not in rows[1].text
    card = rows[2].text[5:24]
    assert card != texts[2][5:24] and spark.range(1).select(F.call_function("luhn_check", F.lit(card.replace(" ", "")))).first()[0]
    assert rows[2].text[24:] == texts[2][24:] and rows[2].n_replaced == 1
    assert rows[3].text.startswith("Dear Sir, the Brown fox and Dr ") and rows[3].text.endswith("; hello World")
    assert rows[4].text == texts[4] and rows[4].n_replaced == 0


def test_surrogates_with_null_and_repeated_ids(spark):
    texts = ["From 10.1.2.3 to 10.4.5.6", "By a.b@shop.example.com", "From 10.1.2.3 to 10.4.5.6"]
    plain = surrogates.replace(documents(spark, texts), "k").orderBy("doc_id").collect()
    docs = spark.createDataFrame([(7, texts[0]), (7, texts[2]), (7, texts[1]), (None, texts[1])], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text, r.n_replaced) for r in surrogates.replace(docs, "k").collect())
    expected = [("7", plain[0].text, 2), ("7", plain[0].text, 2), ("7", plain[1].text, 1), ("None", plain[1].text, 1)]
    assert got == sorted(expected)


def test_rows_of_files_keep_their_numbers(spark, tmp_path):
    docs = documents(spark, [story(i, 5) for i in range(40)])
    docs.repartition(4).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    rows = {r.doc_id: r._row_id for r in tables.numbered(stored).select("doc_id", "_row_id").collect()}
    assert len(set(rows.values())) == 40
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    again = {r.doc_id: r._row_id for r in tables.numbered(stored).select("doc_id", "_row_id").collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == again
    some = tables.numbered(stored).where("doc_id < 9")
    likely = tables.numbered(stored).where(tables.likely_among(some, "_row_id")("_row_id"))
    assert {*range(9)} <= {r.doc_id for r in likely.collect()} and likely.count() < 15


def test_pipeline_stages_with_null_and_repeated_ids(spark, tmp_path):
    item = "a benchmark question on how many seven legged spiders could fit into one red shoe box at noon"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    values = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    texts = [*[f'so token = "{v}" it was' for v in values[:20]], *[f"in commit {v} we fixed" for v in values[20:]]]
    rows = [(None if i % 2 else 5, t, "src/a", 0) for i, t in enumerate([*texts, item, item])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(texts)
    masked = corpus_pipeline.mask_secrets(spark, clean, str(tmp_path))
    assert masked.columns == docs.columns
    assert sorted(r.text for r in masked.collect()) == sorted(['so token = "[secret]" it was'] * 20 + texts[20:])
    assert masked.where("doc_id is null").count() == 20
