"""Near copies among vectors by cosine similarity.

Unit vectors with a cosine of at least ``c`` are at most ``2 - 2c`` apart
(squared), and no farther along any axes. Vectors are laid out in cells along
their principal axes, and the vectors of a cell are packed into tiles: one row
each, with its bounds along the axes. Tiles whose bounds are near enough meet in
a join that reads them where they are stored. So every vector is shuffled and
written once, however many tiles its own is compared with. Pairs found in single
precision are checked in double precision.

Equal vectors are reduced to one before the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ticketflow.llm.tables import components, written

#: Principal axes that cells follow, and those along which tiles have bounds.
CELL_AXES, BOUND_AXES = 3, 8
#: Vectors in a tile, about.
TILE = 6000


def _usable(column: pa.Array, kind: str) -> list[bytes | None]:
    """Vectors as bytes of numbers of that kind; None where nothing can be compared."""
    out = []
    for value in column:
        vector = np.array(value.as_py() if value.is_valid else [], dtype=np.float64) + 0.0
        with np.errstate(over="ignore"):
            good = np.isfinite(vector).all() and 0 < (vector**2).sum() < np.inf
        out.append(vector.astype(kind).tobytes() if good else None)
    return out


def _units(raw: list[bytes], kind: str, count: int | None = None) -> np.ndarray:
    """Unit vectors in double precision, one per row; ``count`` says how many ``raw`` holds if not one per entry."""
    vectors = np.frombuffer(b"".join(raw), dtype=kind).reshape(count or len(raw), -1).astype(np.float64)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, kind: str) -> np.ndarray:
    """The axes along which the unit vectors spread most, as columns, the strongest first."""

    def square(batches):
        for batch in batches:
            raw = [v for v in _usable(batch.column(0), kind) if v is not None]
            if raw:
                units = _units(raw, kind)
                yield pa.RecordBatch.from_arrays([pa.array([(units.T @ units).tobytes()])], ["moments"])

    sums = vectors.select("embedding").mapInArrow(square, "moments binary").rdd
    moments = sums.map(lambda r: np.frombuffer(r["moments"])).treeAggregate(np.zeros(1), np.add, np.add)
    size = int(len(moments) ** 0.5)
    return np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1][:, :BOUND_AXES]


def _keyed(vectors: DataFrame, kind: str, axes: np.ndarray, reach: float) -> DataFrame:
    """Vectors as bytes with a key that equal ones share, and their cell; all null where nothing can be compared."""

    def key(batches):
        for batch in batches:
            raw = _usable(batch.column(1), kind)
            keys = [None if r is None else hashlib.blake2b(r, digest_size=16).digest() for r in raw]
            cells = [None] * len(raw)
            good = [i for i, r in enumerate(raw) if r is not None]
            if good:
                places = np.floor(_units([raw[i] for i in good], kind) @ axes[:, :CELL_AXES] / reach).astype(int)
                for i, place in zip(good, places.tolist(), strict=True):
                    cells[i] = " ".join(map(str, place))
            columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(raw, pa.binary()), pa.array(cells, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "key", "vector", "cell"])

    return vectors.select("vec_id", "embedding").mapInArrow(key, "vec_id long, key binary, vector binary, cell string")


def _packed(keyed: DataFrame, kind: str, axes: np.ndarray) -> DataFrame:
    """Distinct vectors in tiles: ``name, ids, copies, vectors, low, high``, the last two being bounds along the axes."""
    usable = keyed.where("key is not null")
    # A coordinate of a unit vector lies between -1 and 1, so the cells are few at any number of vectors.
    sizes = usable.groupBy("cell").agg(F.ceil(F.approx_count_distinct("key") / TILE).alias("tiles"))
    distinct = usable.groupBy("cell", "key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    dealt = distinct.join(F.broadcast(sizes), "cell").withColumn("tile", F.pmod(F.xxhash64("key"), F.greatest("tiles", F.lit(1))))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        raw = rows["vector"].tolist()
        places = _units(raw, kind) @ axes
        name = f"{rows['cell'].iloc[0]} {rows['tile'].iloc[0]}"
        ids, copies = (rows[c].to_numpy(np.int64).tobytes() for c in ("first_id", "copies"))
        tile = [name, ids, copies, b"".join(raw), places.min(axis=0), places.max(axis=0)]
        return pd.DataFrame([tile], columns=["name", "ids", "copies", "vectors", "low", "high"])

    schema = "name string, ids binary, copies binary, vectors binary, low array<double>, high array<double>"
    return dealt.select("cell", "tile", "first_id", "copies", "vector").groupBy("cell", "tile").applyInPandas(pack, schema)


def _apart(axes: int) -> Column:
    """Squared distance of the bounds of tiles ``x`` and ``y``, which no two of their vectors fall short of."""
    gaps = [
        F.greatest(F.col("x.low")[i] - F.col("y.high")[i], F.col("y.low")[i] - F.col("x.high")[i], F.lit(0.0)) for i in range(axes)
    ]
    return sum((gap * gap for gap in gaps), F.lit(0.0))


def similar_pairs(x: np.ndarray, y: np.ndarray, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of unit vectors of ``x`` and ``y`` of at least that cosine; of the ``same`` ones each pair once."""
    rough_x, rough_y = x.astype(np.float32), y.astype(np.float32)
    least = np.float32(cosine - 1e-7 * (x.shape[1] + 10))  # less than single precision can lose
    for low in range(0, len(x), 512):
        rows, columns = np.nonzero(rough_x[low : low + 512] @ rough_y.T >= least)
        rows += low
        if same:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for at in range(0, len(rows), 50_000):
            i, j = rows[at : at + 50_000], columns[at : at + 50_000]
            good = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
            yield i[good], j[good]


def _tied(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each row reaches over the pairs."""
    label = np.arange(count)
    while True:
        lower = np.minimum(label[i], label[j])
        after = label.copy()
        np.minimum.at(after, i, lower)
        np.minimum.at(after, j, lower)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _links(ids, copies, units, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked vectors of two tiles: id, smallest id reached within the tiles, and number of links."""
    shift = 0 if same else len(ids[0])
    if not same:
        ids, copies = [np.concatenate(ids)], [np.concatenate(copies)]
    ids, copies = ids[0], copies[0]
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)  # Numbered by id, the smallest number reached is that of the smallest id.
    place[order] = np.arange(len(ids))
    links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for i, j in similar_pairs(*units, same, cosine):
        j = j + shift
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        label = _tied(len(ids), np.concatenate([np.arange(len(ids)), place[i]]), np.concatenate([label, place[j]]))
    linked = links > 0
    return ids[linked], ids[order][label[place]][linked], links[linked]


def link_near_copies(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links of each vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors of at least that cosine,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and the vector
    of that id is ``kept``. Vectors that are null, zero or not finite link with
    nothing. All vectors have one length.
    """
    kind = "f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "f8"
    axes = principal_axes(vectors, kind)
    reach = (2 - 2 * cosine) ** 0.5 * (1 + 1e-6)
    keyed = _keyed(vectors, kind, axes, reach)
    tiles = written(_packed(keyed, kind, axes), "tiles")
    near = (F.col("x.name") <= F.col("y.name")) & (_apart(axes.shape[1]) <= reach**2)
    met = tiles.alias("x").join(tiles.alias("y"), near)

    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                names, ids, copies, raw = ([batch.column(c + side)[i].as_py() for side in (0, 1)] for c in (0, 2, 4, 6))
                ids, copies = ([np.frombuffer(v, dtype=np.int64) for v in values] for values in (ids, copies))
                found = _links(ids, copies, [_units([v], kind, len(n)) for v, n in zip(raw, ids, strict=True)], names[0] == names[1], cosine)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b", "links"])

    met = met.select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("name", "ids", "copies", "vectors") for side in "xy"])
    found = written(met.mapInArrow(compare, "a long, b long, links long"), "similar")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "first_id")
    reached = components(found).withColumnRenamed("node", "first_id")
    distinct = keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    merged = distinct.join(links, "first_id", "left").join(reached, "first_id", "left")
    merged = merged.select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    result = keyed.select("vec_id", "key").join(merged, "key", "left")
    result = result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
