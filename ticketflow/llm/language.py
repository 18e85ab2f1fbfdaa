"""Languages of a text, also of texts in several languages.

A model holds, per language, how likely each character trigram is. A text is
read in short stretches; expectation-maximisation finds the shares of the
languages that make the stretches likeliest. Among the possible sets of
languages, the one with the best likelihood less a penalty per language wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
STRETCH = 40
#: Log-likelihood that a further language must gain.
PENALTY = 12.0
#: Runs of anything but letters: digits, marks and white space say nothing of a language.
NOT_LETTERS = re.compile(r"[\W\d_]+")
WITH_DIGIT = re.compile(r"\b[^\W\d]*+\d\w*")
LETTER = r"\p{L}"


def trigrams(text: str) -> np.ndarray:
    """Bucket of each trigram of the lower-case letters, words parted by one space; none for a text without letters."""
    if not any(map(str.isalpha, text)):  # signs such as a half or a circled one are word characters, too
        return np.zeros(0, dtype=np.uint32)
    codes = np.frombuffer(NOT_LETTERS.sub(" ", f" {text.lower()} ").encode("utf-32-le"), dtype=np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def train(labelled: DataFrame, most: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram likelihoods from rows of ``text, lang``.

    Fitted on about ``most`` rows per language at most, drawn by a hash of the
    text; rows without a language or without letters are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = np.full((len(languages), BUCKETS), 0.5)
    if not languages:
        return languages, counts.astype(np.float32)
    chances = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chances[F.col("lang")] * 1_000_000)
    index = {k: i for i, k in enumerate(languages)}

    def count(batches):
        sums = np.zeros((len(index), BUCKETS), dtype=np.int64)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[index[lang]] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["counts"])

    # A bounded draw in eight parts: eight tables of counts reach the driver at any corpus size.
    for part in drawn.repartition(8).mapInArrow(count, "counts binary").toLocalIterator():
        counts += np.frombuffer(part["counts"], dtype=np.int64).reshape(counts.shape)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def shares(likelihoods: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) over the stretches (rows), and the log-likelihood they reach."""
    top = likelihoods.max(axis=1, keepdims=True)
    scaled = np.exp(likelihoods - top)
    share = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(rounds):
        weighted = scaled * share
        share = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
    return share, float((np.log(scaled @ share) + top[:, 0]).sum())


def mixture(likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """The chosen languages and their shares; a language joins if it gains more than ``penalty``."""
    totals = likelihoods.sum(axis=0)
    chosen, share, best = [int(totals.argmax())], np.ones(1), float(totals.max())
    # A stretch can gain no more than its likeliest language gives it.
    while likelihoods.max(axis=1).sum() - best > penalty and len(chosen) < likelihoods.shape[1]:
        tried = []
        for other in set(range(likelihoods.shape[1])) - set(chosen):
            found, reached = shares(likelihoods[:, [*chosen, other]])
            tried.append((reached, other, found))
        reached, other, found = max(tried, key=lambda x: x[:2])
        if reached - best <= penalty:
            break
        chosen, share, best = [*chosen, other], found, reached
    return dict(zip(chosen, share.tolist(), strict=True))


def _languages(text: str | None, known: list[str], table: np.ndarray, penalty: float = PENALTY) -> list[tuple[str, float]]:
    """Languages of a text and their shares, largest first; none for a text without letters."""
    grams = trigrams(text or "")
    if not len(grams) or not known:
        return []
    stretches = np.add.reduceat(table[grams], np.arange(0, len(grams), STRETCH), axis=0, dtype=np.float64)
    return sorted(((known[k], v) for k, v in mixture(stretches, penalty).items()), key=lambda x: (-x[1], x[0]))


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray], penalty: float = PENALTY) -> DataFrame:
    """Per document: ``doc_id, lang_pred, score, languages``.

    ``languages`` maps each language found to its share of the text;
    ``lang_pred`` has the largest share, which is ``score``. A text that is
    null or has no letters gives ``und``, score 0 and no languages, and so does
    every text if the model knows no language.
    """
    known, likelihoods = model
    shared = documents.sparkSession.sparkContext.broadcast(np.ascontiguousarray(likelihoods.T))
    schema = "doc_id long, lang_pred string, score double, languages map<string,double>"

    def guess(batches):
        for batch in batches:
            out = [_languages(text.as_py(), known, shared.value, penalty) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([x[0][0] if x else "und" for x in out]),
                    pa.array([min(1.0, x[0][1]) if x else 0.0 for x in out], pa.float64()),
                    pa.array(out, pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    return documents.select("doc_id", "text").mapInArrow(guess, schema)


def lowest_fit(likelihoods: np.ndarray) -> float:
    """Log-likelihood per trigram below which a stretch is in none of the languages (rows).

    It lies midway between what a language gives its own trigrams and what the
    other languages or chance would give them.
    """
    seen = np.exp(likelihoods.astype(np.float64))
    seen -= seen.min(axis=1, keepdims=True)  # what each trigram has without having been met
    fits = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1e-12) @ likelihoods.T
    own = fits.diagonal().copy()
    np.fill_diagonal(fits, -np.log(BUCKETS))
    return float(((own + np.maximum(fits.max(axis=1), -np.log(BUCKETS))) / 2).min())


def _main_share(text: str | None, table: np.ndarray, lowest: float) -> float:
    """The largest share that a language has of a text, of which other parts may be in none.

    Words with digits, such as keys, do not count, unless there are no others.
    """
    grams = trigrams(WITH_DIGIT.sub(" ", text or ""))
    grams = grams if len(grams) else trigrams(text or "")
    if not len(grams) or not table.shape[1]:
        return 0.0
    starts = np.arange(0, len(grams), STRETCH)
    sizes = np.diff(np.append(starts, len(grams)))
    stretches = np.add.reduceat(table[grams], starts, axis=0, dtype=np.float64)
    spoken = stretches.max(axis=1) >= lowest * sizes - PENALTY
    if not spoken.any():
        return 0.0
    return max(mixture(stretches[spoken], PENALTY).values()) * sizes[spoken].sum() / len(grams)


def in_one_language(documents: DataFrame, model: tuple[list[str], np.ndarray], least: float = 0.3) -> DataFrame:
    """The documents, with all their columns, of which one language of the model fills at least ``least``.

    Null and empty texts and texts without letters go, and so do texts in other
    languages and random letters.
    """
    known, likelihoods = model
    lowest = lowest_fit(likelihoods) if known else 0.0
    shared = documents.sparkSession.sparkContext.broadcast(np.ascontiguousarray(likelihoods.T))

    @F.arrow_udf("boolean")
    def known_enough(texts: pa.Array) -> pa.Array:
        return pa.array([_main_share(text.as_py(), shared.value, lowest) >= least - 1e-9 for text in texts], pa.bool_())

    return documents.where(known_enough("text"))
