"""K-means over vectors that are compressed to a few bits per dimension.

Each dimension is cut into cells of equal width. A vector is kept as its cells
(the VA-file) beside its exact components. For every round a lookup table holds
what each cell adds to the distance from each centroid; its sums give an
interval for every distance. Where the nearest centroid's interval lies below
all others, the cells decide. Only where intervals overlap are the exact
components used.

Distances are taken less the distance to the middle of all centroids. That
changes no comparison, and leaves far narrower intervals, since only the
differences between centroids remain in them.

A centroid is the mean of its vectors, so a round needs only the components of
vectors that change their cluster. Cells tell that as well: a vector whose
cluster they decide, equal for the old and the new centroids, is passed over.
Both columns are read in one scan, as single rows can't be fetched from a
columnar file for less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm.lineage import durable

CELL_BITS = 6
SCALE = 1024
# Distances of larger components would not fit 64 bits.
_LARGEST = 1 << 27
_ROWS_AT_ONCE = 1 << 14


def integers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(1024 * x) of the whole vectors of ``size`` components, and which
    rows they are."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    rows = np.flatnonzero(usable.to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(flat.reshape(-1, size) * SCALE)
    whole = (np.abs(scaled) < _LARGEST).all(axis=1)
    return scaled[whole].astype(np.int64), rows[whole]


def _ranges(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(size, _LARGEST), np.full(size, -_LARGEST)
        for rows in batches:
            vectors, _ = integers(rows.column("vector"), size)
            low, high = np.vstack([vectors, low]).min(axis=0), np.vstack([vectors, high]).max(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(low), pa.array(high)], names=["dimension", "low", "high"]
        )

    return run


class Cells:
    """Cells of equal width between the least and the largest value of each
    dimension."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low = low
        self.width = (high - low) // (1 << CELL_BITS) + 1

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def nearest(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector as far as its cells tell it, or
        else -1."""
        middle = centroids.sum(axis=0) // len(centroids)
        slope = -2 * (centroids - middle)
        begins = self.low[:, None] + self.width[:, None] * np.arange(1 << CELL_BITS)
        ends = begins + self.width[:, None] - 1
        # [dimension, cell, centroid]: the least that a component can add.
        table = np.minimum(begins[..., None] * slope.T[:, None], ends[..., None] * slope.T[:, None])
        low = np.tile((centroids**2).sum(axis=1) - (middle**2).sum(), (len(cells), 1))
        for dimension, entries in enumerate(table):
            low += entries[cells[:, dimension]]
        high = low + (np.abs(slope) * (self.width - 1)).sum(axis=1)
        best = high.argmin(axis=1)
        rows = np.arange(len(cells))
        others = low.copy()
        others[rows, best] = np.iinfo(np.int64).max
        return np.where(high[rows, best] < others.min(axis=1), best, -1)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector from each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _compressed(size: int, cells: Cells):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            vectors, used = integers(rows.column("vector"), size)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("vec_id").take(pa.array(used)),
                    pa.array([c.tobytes() for c in cells.of(vectors)], pa.binary()),
                    pa.array([v.tobytes() for v in vectors.astype(np.int32)], pa.binary()),
                ],
                names=["vec_id", "cells", "vector"],
            )

    return run


def _matrix(column: pa.Array, kind: type, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size)


def _decided(cells: Cells, rows: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return cells.nearest(_matrix(rows.column("cells"), np.uint8, centroids.shape[1]), centroids)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for at in range(0, rows.num_rows, _ROWS_AT_ONCE):
            yield rows.slice(at, _ROWS_AT_ONCE)


def _moves(cells: Cells, old: np.ndarray | None, new: np.ndarray):
    """What the vectors that change their cluster add to the sums of each one;
    dimension -1 counts them."""
    k, size = new.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for rows in _slices(batches):
            now = _decided(cells, rows, new)
            before = np.full(len(now), -1) if old is None else _decided(cells, rows, old)
            unsure = np.flatnonzero((now < 0) | (before != now))
            vectors = _matrix(rows.column("vector").take(pa.array(unsure)), np.int32, size).astype(np.int64)
            for centroids, cluster, sign in ((new, now[unsure], 1), (old, before[unsure], -1)):
                if centroids is None:
                    continue
                overlap = cluster < 0
                cluster[overlap] = distances(vectors[overlap], centroids).argmin(axis=1)
                for c in range(k):
                    sums[c] += sign * vectors[cluster == c].sum(axis=0)
                counts += sign * np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(k), size + 1)),
                pa.array(np.tile(np.arange(-1, size), k)),
                pa.array(np.column_stack([counts, sums]).ravel()),
            ],
            names=["cluster", "dimension", "amount"],
        )

    return run


def _assigned(cells: Cells, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            cluster = _decided(cells, rows, centroids)
            vectors = _matrix(rows.column("vector"), np.int32, centroids.shape[1]).astype(np.int64)
            overlap = cluster < 0
            cluster[overlap] = distances(vectors[overlap], centroids).argmin(axis=1)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    return run


def cluster_vectors(
    vectors: DataFrame, column: str = "embedding", size: int = 64, k: int = 8, rounds: int = 10, seed: int = 3
) -> DataFrame:
    """Group vectors around ``k`` centroids: vec_id, cluster, distance (squared,
    from its centroid), cluster_inertia and inertia (distances summed over the
    cluster and over all) and centroid_sha256 (of the centroid's components,
    joined by commas).

    ``vectors`` needs vec_id and ``column``, an array of numbers; other columns
    are ignored. A component x counts as the integer floor(1024 * x), so all
    sums are exact and reruns agree. The first centroids are the vectors with
    the smallest sha256 of "<seed>:<vec_id>"; each round replaces a centroid by
    the floor of its vectors' mean, or leaves it if it has none. Ties go to the
    centroid with the smaller number.

    Vectors that are null, have not exactly ``size`` components, or hold one
    that is null, not finite or beyond 131,000 are left out. Repeated rows count
    each time; with fewer than ``k`` vectors there are fewer clusters. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))
    ranges = given.mapInArrow(_ranges(size), "dimension long, low long, high long")
    ranges = ranges.groupBy("dimension").agg(F.min("low"), F.max("high")).orderBy("dimension").collect()
    low, high = (np.array([r[i] for r in ranges], np.int64).reshape(-1) for i in (1, 2))
    if not len(low) or low[0] > high[0]:
        return spark.createDataFrame(
            [],
            "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string",
        )
    cells = Cells(low, high)
    kept = durable(given.mapInArrow(_compressed(size, cells), "vec_id long, cells binary, vector binary"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    firsts = kept.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    new = np.stack([np.frombuffer(r.vector, np.int32) for r in firsts]).astype(np.int64)
    old, sums, counts = None, np.zeros(new.shape, object), np.zeros(len(new), object)
    for _ in range(rounds):
        moves = kept.mapInArrow(_moves(cells, old, new), "cluster long, dimension long, amount long")
        for cluster, dimension, amount in (
            moves.groupBy("cluster", "dimension").agg(F.sum(F.col("amount").cast("decimal(38,0)"))).collect()
        ):
            if dimension < 0:
                counts[cluster] += int(amount)
            else:
                sums[cluster, dimension] += int(amount)
        old, new = new, new.copy()
        for c in np.flatnonzero(counts):
            new[c] = [s // counts[c] for s in sums[c]]
        if (new == old).all():
            break
    found = durable(kept.mapInArrow(_assigned(cells, new), "vec_id long, cluster int, distance long"))
    totals = found.groupBy("cluster").agg(F.sum("distance")).collect()  # one row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in new]
    inertia = sum(t[1] for t in totals)
    about = spark.createDataFrame(
        [(c, own, inertia, digests[c]) for c, own in totals],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
