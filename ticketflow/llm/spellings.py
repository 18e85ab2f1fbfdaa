"""Spelling variants: words one typing slip away from a far more frequent word.

Two words within one edit share all letter pairs that the edit does not touch. Of
each word's rarest pairs, two that do not overlap are chosen by dynamic
programming: its pivots. One edit leaves at least one of them, which then stands
among the rarest pairs of the other word, as far from the start or from the end as
before. The letters on the untouched side are the same in both words, so words are
looked up by them, and only words that meet so are compared.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import written

LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST = 6
#: Letter pairs among which pivots are chosen: any three hold two that do not overlap, more leave a choice.
RAREST = 4
PAIR_BITS, PART_BITS = 16, 18


def words_in(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every word of at least ``shortest`` letters in the texts, A to Z in lower case: ``doc_id, word``.

    Null and empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{shortest},}}+"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def letter_pairs(word: str) -> np.ndarray:
    """Each two neighbouring letters as one of 65,536 numbers."""
    codes = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
    mixed = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    return mixed * np.uint32(0xC2B2AE3D) >> np.uint32(32 - PAIR_BITS)


def choose_pivots(places: list[int], left_costs: list[int], right_costs: list[int]) -> tuple[int, int]:
    """A left and a right one of the ascending ``places``, at least two apart, with the smallest sum of costs.

    Goes through the places once, with the cheapest left pivot up to each.
    """
    best, pair, cheapest, ahead = float("inf"), (places[0], places[-1]), 0, 0
    for right, cost in zip(places, right_costs, strict=True):
        while places[ahead] + 2 <= right:
            cheapest = ahead if left_costs[ahead] < left_costs[cheapest] else cheapest
            ahead += 1
        if ahead and cost + left_costs[cheapest] < best:
            best, pair = cost + left_costs[cheapest], (places[cheapest], right)
    return pair


def _bucket(part: str) -> int:
    return zlib.crc32(part.encode()) & ((1 << PART_BITS) - 1)


def parts_of(word: str) -> tuple[list[str], list[str]]:
    """The beginnings and the ends of a word by where they are cut."""
    return [f"{word[:i]}<" for i in range(len(word) + 1)], [f">{word[i:]}" for i in range(len(word) + 1)]


def keys(word: str, order: np.ndarray, sharing: np.ndarray) -> tuple[int, list[str], list[str]]:
    """How rare the word's rarest pairs are at least, the keys it is sought by and those it is found under.

    ``order`` ranks letter pairs, the rarest first; ``sharing`` counts the words with the same beginning or end.
    """
    ranks = order[letter_pairs(word)]
    last = int(np.sort(ranks)[min(RAREST, len(ranks)) - 1])
    places = np.flatnonzero(ranks <= last).tolist()
    begins, ends = parts_of(word)
    left, right = choose_pivots(places, [sharing[_bucket(ends[p + 2])] for p in places], [sharing[_bucket(begins[p])] for p in places])
    # A slip lies in or before the left pivot, in or behind the right one, or between them.
    sought = [ends[left + 2], begins[right], begins[left + 2] + ends[right]]
    found = [*ends[: places[-1] + 1], *begins[places[0] + 2 :]]
    return last, sought, found + [begins[a + 2] + ends[b] for a in places for b in places if b - a >= 2]


def _summed(vocabulary: DataFrame, buckets: int, of_word: Callable[[str], Iterable[int]]) -> np.ndarray:
    """How many words have each of ``buckets``, a number that is the same for any vocabulary."""

    def count(batches):
        sums = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                sums[list(set(of_word(word)))] += 1
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["counts"])

    parts = vocabulary.select("word").mapInArrow(count, "counts binary").rdd
    sums = parts.map(lambda row: np.frombuffer(row["counts"], dtype=np.int64))
    return sums.treeAggregate(np.zeros(buckets, dtype=np.int64), np.add, np.add)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs of words of ``vocabulary(word, n)`` exactly one edit apart: ``word, n, other, other_n``.

    Words are distinct and have at least four letters.
    """
    counts = _summed(vocabulary, 1 << PAIR_BITS, letter_pairs)
    order = np.empty(len(counts), dtype=np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    sharing = _summed(vocabulary, 1 << PART_BITS, lambda word: map(_bucket, itertools.chain(*parts_of(word))))
    shared = vocabulary.sparkSession.sparkContext.broadcast((order, sharing))

    def index(batches):
        for batch in batches:
            found = [keys(word, *shared.value) for word in batch.column(0).to_pylist()]
            last, pivots, places = zip(*found, strict=True) if found else ((), (), ())
            text = pa.list_(pa.string())
            columns = [pa.array(last, pa.int64()), pa.array(pivots, text), pa.array(places, text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["word", "n", "last", "sought", "found"])

    schema = "word string, n long, last long, sought array<string>, found array<string>"
    indexed = written(vocabulary.select("word", "n").mapInArrow(index, schema), "letter_pairs")
    sought = indexed.select("word", "n", "last", F.explode("sought").alias("key"))
    there = indexed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"), F.explode("found").alias("key"))
    met = sought.join(there, "key").where(
        (F.col("last") <= F.col("other_last"))
        & (F.abs(F.length("word") - F.length("other")) <= 1)
        & (F.levenshtein("word", "other", 1) == 1)
    )
    met = met.select("word", "n", "other", "other_n")
    return met.union(met.select("other", "other_n", "word", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word of ``forms(word, form)`` leads in the end: ``word, root``; each step leaps twice as far."""
    leaps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = leaps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = leaps.join(ahead, "root", "left")
        further = written(further.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        leaps = further.drop("moved")
        if further.where("moved").isEmpty():
            return leaps


def group_variants(words: DataFrame, shortest: int = SHORTEST, least: int = 5, times: int = 5) -> DataFrame:
    """Usual form of each word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row per occurrence. Words of at least ``shortest`` letters and
    ``least`` occurrences (``n``) are compared. ``n_near`` counts the words one
    inserted, deleted or replaced letter away; ``form`` is the most frequent of
    them, the first in code-point order among equals, if it occurs at least
    ``times`` as often as the word. ``root`` is where the forms lead in the end, the
    word itself if it has none. Null words do not count.
    """
    if shortest < 4 or times < 2:
        raise ValueError("words need four letters to be compared, and a form must be more frequent than its variant")
    vocabulary = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = written(vocabulary, "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= F.col("n") * times
    near = near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"))
    near = written(near, "near_words")
    found = vocabulary.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    n_near = F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", n_near, "form_n")
