"""Packing documents into training sequences of fixed length.

Documents are tokenized and cut into pieces of at most ``size`` tokens. The
pieces are packed by their length histogram alone: lengths are placed longest
first, each into the emptiest kind of pack that is open, and only the number of
packs of each kind is kept. The histogram has at most ``size`` entries at any
corpus size, so the plan is made in the driver; every piece then finds its
place in the plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.llm.tables import written

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
#: Texts that are one token wherever they stand.
SPECIAL = {"<|endoftext|>": 50256}
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


@functools.cache
def _encoder(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def tokenize(documents: DataFrame, ranks_file: str | None = None, size: int = 2048) -> DataFrame:
    """Pieces of at most ``size`` token ids: ``doc_id, start, length, doc_tokens, ids``.

    ``ids`` holds unsigned 32-bit little-endian ids. Each document ends with id
    1, so a null or empty text gives one piece of one id. ``ranks_file`` defaults to
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches):
        encoder = _encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                doc, start, length, total, ids = [], [], [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    found = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                    for at in range(0, len(found), size):
                        piece = found[at : at + size]
                        doc.append(doc_id)
                        start.append(at)
                        length.append(len(piece))
                        total.append(len(found))
                        ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (doc, start, length, total)] + [pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE)


def plan_packs(histogram: dict[int, int], size: int = 2048) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of pack and how many of each: ``[(lengths, count)]``.

    Every piece of the histogram is placed once and no pack holds more than
    ``size`` tokens. Each length adds at most two kinds.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, kinds in open_packs.items() if kinds), default=0)
            if room < length:
                open_packs[size - length].append(((length,), left))
                break
            lengths, count = open_packs[room].pop()
            used = min(count, left)
            if used < count:
                open_packs[room].append((lengths, count - used))
            open_packs[room - length].append(((*lengths, length), used))
            left -= used
    return [kind for room in sorted(open_packs) for kind in open_packs[room]]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By length and first rank: the first sequence id and the offset there."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            rows.append(((length << 48) + taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows) or [(0, 0, 0)], dtype=np.int64)
    return table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()


@F.arrow_udf(T.LongType())
def _nth_of_length(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """How many pieces of the same length the task has had before each piece."""
    seen: dict[int, int] = defaultdict(int)
    for batch in lengths:
        before = []
        for length in batch.to_pylist():
            before.append(seen[length])
            seen[length] += 1
        yield pa.array(before, pa.int64())


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Other columns are kept as they are, so pieces that carry their ids come back
    as ready sequences. The tasks that write the pieces number those of each
    length; with the counts of the other tasks this gives each piece its rank, so no
    pieces are sorted or compared. An empty table gives an empty table.
    """
    numbered = pieces.withColumn("_part", F.spark_partition_id()).withColumn("_nth", _nth_of_length("length"))
    numbered = written(numbered, "pieces")
    counts = written(numbered.groupBy("length", "_part").count(), "piece_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_packs(histogram, size)))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(counts, ["length", "_part"]).withColumn("_rank", F.col("_nth") + F.col("_before"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        first, sequence, offset = places.value
        key = (lengths.to_numpy(zero_copy_only=False) << 48) + ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(first, key, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[at] + key - first[at]), pa.array(offset[at])], ["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")
