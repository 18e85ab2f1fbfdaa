"""Benchmark passages in documents, also with small changes.

A passage with at most ``k`` edits still shares ``n - q + 1 - k * q`` of the
item's q-grams with it, and they lie on neighbouring diagonals (position in the
text less position in the item). Shared q-grams are counted in overlapping bands
of diagonals; a band that meets the bound is aligned with the item, and counts as
a match if it takes at most ``k`` edits. Texts are compared in lower case with
single spaces.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 20


def normalize(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def grams(text: str) -> np.ndarray:
    """Eight characters from each position on as one number; rare letters share a code."""
    codes = np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)
    if len(codes) < Q:
        return np.zeros(0, dtype=np.uint64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(codes, Q)).view("<u8")[:, 0]


def _slot(values: np.ndarray) -> np.ndarray:
    return (values * MIX) >> np.uint64(64 - TABLE_BITS)


@dataclass
class Index:
    """Items with their edit budgets and bounds, and where each of their q-grams stands."""

    ids: list[int]
    texts: list[str]
    budgets: np.ndarray
    bounds: np.ndarray
    table: np.ndarray
    values: np.ndarray
    first: np.ndarray
    item: np.ndarray
    position: np.ndarray


def build_index(items: list[tuple[int, str]], error_rate: float) -> Index:
    """Items shorter than eight characters are left out: they are no evidence."""
    items = [(i, t) for i, t in ((i, normalize(t)) for i, t in items) if len(t) >= Q]
    sizes = np.array([len(t) for _, t in items], dtype=np.int64)
    # Short items get as many edits as still leave one shared q-gram.
    budgets = np.minimum((sizes * error_rate).astype(np.int64), (sizes - Q) // Q)
    found = [grams(t) for _, t in items]
    every = np.concatenate([np.zeros(0, np.uint64), *found])
    order = np.argsort(every, kind="stable")
    values, first = np.unique(every[order], return_index=True)
    table = np.zeros(1 << TABLE_BITS, dtype=bool)
    table[_slot(values)] = True
    item = np.repeat(np.arange(len(items)), [len(x) for x in found])[order]
    position = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in found)])[order]
    bounds = sizes - Q + 1 - budgets * Q
    first = np.append(first, len(every))
    return Index([i for i, _ in items], [t for _, t in items], budgets, bounds, table, values, first, item, position)


def align(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn some part of ``text`` into ``item``, and where that part ends; None if over budget."""
    at = text.find(item)
    if at >= 0:
        return 0, at + len(item)
    a, b = (np.frombuffer(x.encode("utf-32-le"), dtype=np.uint32) for x in (item, text))
    steps = np.arange(len(b) + 1)
    row = np.zeros(len(b) + 1, dtype=np.int64)
    for i, letter in enumerate(a, 1):
        nxt = np.empty_like(row)
        nxt[0] = i
        nxt[1:] = np.minimum(row[:-1] + (b != letter), row[1:] + 1)
        row = np.minimum.accumulate(nxt - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min()), int(row.argmin())


def passages(text: str | None, index: Index) -> list[tuple[int, int, int]]:
    """Items found in a text: ``(item_id, edits, end in the normalized text)``, each item once at its best."""
    folded = normalize(text)
    if not len(index.values):
        return []
    seen = grams(folded)
    at = np.flatnonzero(index.table[_slot(seen)])
    if len(at) < index.bounds.min():
        return []
    where = np.minimum(np.searchsorted(index.values, seen[at]), len(index.values) - 1)
    real = index.values[where] == seen[at]
    at, where = at[real], where[real]
    many = index.first[where + 1] - index.first[where]
    entry = np.repeat(index.first[where] - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
    item, diagonal = index.item[entry], np.repeat(at, many) - index.position[entry]
    step = index.budgets[item] + 1
    band = (diagonal + len(folded) + (1 << 20)) // step  # shifted to be positive
    keys = np.concatenate([(item << 40) + band, (item << 40) + band - 1])
    keys, counts = np.unique(keys, return_counts=True)
    best: dict[int, tuple[int, int]] = {}
    for key in keys[counts >= index.bounds[keys >> 40]].tolist():
        i, low = key >> 40, (key & ((1 << 40) - 1))
        budget, wanted = int(index.budgets[i]), index.texts[i]
        start = max(0, low * (budget + 1) - len(folded) - (1 << 20) - budget)
        region = folded[start : start + 4 * (budget + 1) + len(wanted)]
        found = align(wanted, region, budget)
        if found and found[0] <= budget and (i not in best or found[0] < best[i][0]):
            best[i] = (found[0], start + found[1])
    return [(index.ids[i], edits, end) for i, (edits, end) in sorted(best.items())]


def _indexes(benchmark: DataFrame, error_rate: float, most_chars: int):
    """Indexes over parts of the benchmark, each of about ``most_chars`` characters at most."""
    items = benchmark.where("text is not null").select("item_id", "text")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // most_chars
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(build_index([tuple(r) for r in rows], error_rate))


def find_passages(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, most_chars: int = 20_000_000
) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, edits, end``.

    An item matches with at most ``error_rate`` edits per character. A larger
    benchmark than ``most_chars`` is searched for in parts, one pass each. Null
    and empty texts match nothing.
    """

    def search(index):
        def run(batches):
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(d, *p) for d, t in zip(ids, batch.column(1), strict=True) for p in passages(t.as_py(), index.value)]
                columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "end"])

        return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits long, end long")

    return reduce(DataFrame.union, map(search, _indexes(benchmark, error_rate, most_chars)))


def without_passages(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, most_chars: int = 20_000_000
) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""

    def clean(index) -> Column:
        @F.arrow_udf("boolean")
        def none_found(texts: pa.Array) -> pa.Array:
            return pa.array([not passages(text.as_py(), index.value) for text in texts], pa.bool_())

        return none_found("text")

    for index in _indexes(benchmark, error_rate, most_chars):
        documents = documents.where(clean(index))
    return documents
