"""Toxicity of a text by a weighted lexicon.

Terms are word beginnings, so inflected forms and marks stuck to a word still
match. Texts are folded first: look-alike letters of other scripts and digits or
signs that stand for letters become the plain letter. One Aho-Corasick automaton
finds all terms and exception phrases in a single pass; a term inside an
exception phrase does not count. The summed weights are divided by the length of
the text, so a long text needs more of them.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import likely_among, written

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁһαβεικνορτυχ", "abekmhopctyxijsdhabeikvoptux", strict=True))
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
#: Accents, soft hyphens and characters without width, which can hide a word.
UNSEEN = dict.fromkeys([0xAD, 0xFEFF, *range(0x300, 0x370), *range(0x200B, 0x2010), *range(0x2060, 0x2065)])
FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES) | UNSEEN
MARKS = re.compile(r"[\W_]+")
SHORTEST, LONGEST = 4, 12
#: Terms that a task counts before it passes the counts on.
TERMS_HELD = 300_000
#: Toxic texts that must hold a term before it can enter the lexicon.
LEAST_TOXIC = 5


def fold(text: str) -> str:
    """Lower-case letters without accents, one per look-alike, words parted by one space, with a space at either end."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return MARKS.sub(" ", f" {text.lower().translate(FOLD)} ")


@dataclass(frozen=True)
class Lexicon:
    """Weights by term, phrases that excuse a term, and the logistic curve from rate to score."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    middle: float = 1.0


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        found.add_word(f" {term}", (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def rate(text: str | None, terms: ahocorasick.Automaton) -> float:
    """Summed weight of the terms outside exception phrases, per hundred words."""
    folded = fold(text or "")
    if not len(terms):
        return 0.0
    hits, excused = [], []
    for end, (length, weight) in terms.iter(folded):
        if weight is None:
            excused.append((end - length, end))
        else:
            hits.append((end - length + 1, weight))
    total = sum(w for at, w in hits if not any(a <= at < b for a, b in excused))
    return 100 * total / (folded.count(" ") + 20)


def _terms(texts: DataFrame) -> DataFrame:
    """``term, texts``: in how many of the texts a term begins a word, in one or more rows per term."""

    def counts(texts: Counter) -> pa.RecordBatch:
        columns = [pa.array(texts.keys(), pa.string()), pa.array(texts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["term", "texts"])

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            if len(found) > TERMS_HELD:
                yield counts(found)
                found = Counter()
            for text in batch.column(0):
                words = set(fold(text.as_py() or "").split())
                found.update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        yield counts(found)

    return texts.select("text").mapInArrow(count, "term string, texts long")


def _labelled_terms(labelled: DataFrame) -> DataFrame:
    """``term, clean, toxic``: in how many clean and toxic texts each term begins a word that could enter the lexicon.

    Most words are rare. Terms of clean texts are sifted by those that enough toxic texts
    hold, so that only their counts are moved.
    """
    toxic = _terms(labelled.where("toxic <> 0")).groupBy("term").agg(F.sum("texts").alias("toxic"))
    toxic = written(toxic.where(F.col("toxic") >= LEAST_TOXIC), "toxic-terms")
    shared = likely_among(toxic.select(F.xxhash64("term").alias("hash")), "hash")
    clean = _terms(labelled.where("toxic = 0")).where(shared(F.xxhash64("term")))
    clean = clean.groupBy("term").agg(F.sum("texts").alias("clean"))
    return toxic.join(clean, "term", "left").select("term", F.coalesce("clean", F.lit(0)).alias("clean"), "toxic")


def _surprise(toxic: np.ndarray, clean: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """How far a term's share among toxic texts lies from chance (log-likelihood ratio)."""
    inside, total = toxic + clean, all_toxic + all_clean
    out = np.zeros(len(toxic))
    for seen, row, column in (
        (toxic, inside, all_toxic),
        (clean, inside, all_clean),
        (all_toxic - toxic, total - inside, all_toxic),
        (all_clean - clean, total - inside, all_clean),
    ):
        expected = row * column / total
        out += np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return 2 * out


def harmless_phrases(labelled: DataFrame, terms: Iterable[str], least: int = 3) -> set[str]:
    """Two-word phrases with one of the terms that stand in at least ``least`` clean texts and in no toxic one."""
    begins = frozenset(terms)
    lengths = sorted({len(t) for t in begins})

    def pairs(batches):
        for batch in batches:
            found = []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = fold(text.as_py() or "").split()
                telling = {w for w in set(words) if any(w[:n] in begins for n in lengths)}
                near = {f"{a} {b}" for a, b in pairwise(words) if a in telling or b in telling}
                found += [(phrase, int(bool(toxic))) for phrase in near]
            columns = [pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["phrase", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(pairs, "phrase string, toxic long").groupBy("phrase")
    counts = counts.agg(F.count("*").alias("n"), F.max("toxic").alias("toxic"))
    return {r["phrase"] for r in counts.where((F.col("toxic") == 0) & (F.col("n") >= least)).collect()}


def learn(labelled: DataFrame, exceptions: Iterable[str] = (), least: float = 40.0) -> Lexicon:
    """Lexicon and score curve from rows ``text, toxic`` (0 or 1).

    A term enters if its surprise among toxic texts is at least ``least``; of terms
    that begin alike only the most telling one enters. ``exceptions`` are
    phrases in which a term is harmless, besides those that the clean texts show. Labels of only one kind give an empty
    lexicon, with which every text scores near 0.
    """
    rows = labelled.where("toxic is not null").select("text", "toxic")
    excused = frozenset(fold(x).strip() for x in exceptions)
    sizes = rows.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") != 0).alias("toxic")).first()
    if not sizes["toxic"] or not sizes["clean"]:
        return Lexicon({}, excused, 1.0, 10.0)
    all_toxic, all_clean = sizes["toxic"], sizes["clean"]

    def telling(parts):
        for part in parts:
            part["surprise"] = _surprise(part.toxic.to_numpy(float), part.clean.to_numpy(float), all_toxic, all_clean)
            yield part[part.surprise >= least]

    # Only terms fit for the lexicon come to the driver.
    lift = F.col("toxic") * float(all_clean) > 2 * F.col("clean") * float(all_toxic)
    seen = _labelled_terms(rows).where(lift)
    seen = seen.mapInPandas(telling, "term string, clean long, toxic long, surprise double").toPandas()
    weights: dict[str, float] = {}
    for row in seen.sort_values(["surprise", "term"], ascending=[False, True]).itertuples():
        kin = [t for t in weights if t.startswith(row.term) or row.term.startswith(t)]
        longer = [t for t in kin if row.surprise == weights[t] and row.term.startswith(t)]
        if not kin or longer:
            for t in longer:
                del weights[t]
            weights[row.term] = row.surprise
    ratio = {r.term: np.log((r.toxic + 0.5) / (sizes["toxic"] + 1) * (sizes["clean"] + 1) / (r.clean + 0.5)) for r in seen.itertuples()}
    if weights:
        excused |= harmless_phrases(rows, weights)
    plain = Lexicon({t: float(ratio[t]) for t in weights}, excused)
    rates = _rates(rows, plain, "toxic").groupBy("rate")
    rates = rates.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas().sort_values("rate")
    slope, middle = _curve(*(rates[c].to_numpy(float) for c in ("rate", "toxic", "clean")))
    return Lexicon(plain.weights, excused, slope, middle)


def _curve(rates: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """The rate that parts the labels with the fewest errors, and a steepness fit to its size.

    ``rates`` ascend; the others say how many texts of each label have that rate.
    """
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    edges = np.append(np.insert((rates[1:] + rates[:-1]) / 2, 0, rates[0] - 1), rates[-1] + 1)
    middle = max(float(np.median(edges[errors == errors.min()])), 1e-3)
    return 4 / middle, middle


def _rates(documents: DataFrame, lexicon: Lexicon, key: str) -> DataFrame:
    def measure(batches):
        terms = automaton(lexicon)
        for batch in batches:
            rates = pa.array([rate(text.as_py(), terms) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), rates], [key, "rate"])

    rows = documents.select(F.col(key).cast("long"), "text")
    return rows.mapInArrow(measure, f"{key} long, rate double")


def score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per document: ``doc_id, score, predicted``; a null or empty text scores as one without terms."""
    curve = 1 / (1 + F.exp(lexicon.slope * (lexicon.middle - F.col("rate"))))
    scored = _rates(documents, lexicon, "doc_id").select("doc_id", curve.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
