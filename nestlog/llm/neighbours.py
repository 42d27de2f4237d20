"""Nearest neighbours through an inverted multi-index.

Vectors are cut into two halves, and each half is quantised with centroids of
its own; a pair of centroids is a cell. For a query, cells are visited in order
of the summed distance of their two centroids, with a heap, until they hold
enough vectors. Those are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.llm.lineage import durable

CENTROIDS = 32
SAMPLE_VECTORS = 20_000
# Embeddings have few near neighbours in any one region, so much is looked at.
CANDIDATE_SHARE = 0.6
PACKED_ROWS = 512


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centroids of the points."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(3).permutation(len(points))[:k]]
    for _ in range(rounds):
        own = distances(points, centres).argmin(axis=1)
        used = np.unique(own)
        centres = np.stack([points[own == i].mean(axis=0) for i in used])
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def visited(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by summed distance until they hold ``enough`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half. Both are sorted; a pair enters the heap once its left or upper
    neighbour has left it, so only pairs near the front are ever looked at.
    """
    a, b = np.argsort(first), np.argsort(second)
    heap, seen, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i] * len(second) + b[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def _placed(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                own = [
                    distances(half, centres).argmin(axis=1)
                    for half, centres in zip(_halves(_matrix(rows.column("vector"))), index.value, strict=True)
                ]
                cell = own[0] * len(index.value[1]) + own[1]
                yield rows.append_column("cell", pa.array(cell, pa.int32()))

    return run


def _routed(index, sizes, enough: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                halves = _halves(_matrix(rows.column("vector")))
                near = [distances(half, c) for half, c in zip(halves, index.value, strict=True)]
                cells = [visited(a, b, sizes.value, enough) for a, b in zip(*near, strict=True)]
                query = np.repeat(np.arange(rows.num_rows), [len(c) for c in cells])
                found = rows.take(pa.array(query))
                yield found.append_column("cell", pa.array([x for c in cells for x in c], pa.int32()))

    return run


def _ranked(k: int):
    """The nearest ``k`` vectors of a pack for each query of another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for entries, queries in zip(rows.column("entries"), rows.column("queries"), strict=True):
                ids = entries.values.field("vec_id").to_numpy()
                vectors = _matrix(entries.values.field("vector"))
                out = []
                for q, vector in zip(
                    queries.values.field("vec_id").to_pylist(), _matrix(queries.values.field("vector")), strict=True
                ):
                    score = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
                    best = np.lexsort((ids, score))[: k + 1]
                    best = best[ids[best] != q][:k]
                    out.append((np.full(len(best), q), ids[best], score[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["query_id", "vec_id", "score"]
                )

    return run


def _packed(rows: DataFrame, name: str, parts) -> DataFrame:
    """Rows of a cell in lists of about PACKED_ROWS."""
    return (
        rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
        .groupBy("cell", "part")
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))
        .drop("part")
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, centroids: int = CENTROIDS, candidate_share: float = CANDIDATE_SHARE
) -> DataFrame:
    """The ``k`` vectors found nearest to each query, itself left out.

    Both inputs need vec_id and embedding (an array of numbers); other columns
    are ignored. Nearness is the Euclidean distance in double precision.
    Returns query_id, rank (from 1), vec_id and score (the distance), nearest
    first and ties by vec_id. Vectors that are null, all zero, or hold a null
    or non-finite component take no part, nor do those of another length than
    most. The centroids are fitted on about 20,000 vectors; all vectors are
    indexed. Of equal vectors only the k + 1 with the smallest ids can be among
    the nearest, so no more are kept. For each query the cells that hold the
    nearest ``candidate_share`` of all vectors are searched.
    """
    usable = """embedding IS NOT NULL AND vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"""
    clean = lambda df: df.withColumn("vector", F.col("embedding").cast("array<double>")).where(usable).select(
        F.col("vec_id").cast("long"), "vector"
    )
    lengths = clean(vectors).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    same = F.size("vector") == (lengths.length if lengths else 0)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = durable(
        clean(vectors).where(same).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    )
    queries = clean(queries).where(same)
    n = entries.count()
    schema = "query_id long, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE_VECTORS / n)
    sample = entries.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) <= share * 1_000_000)
    context = vectors.sparkSession.sparkContext
    index = context.broadcast([k_means(h, centroids) for h in _halves(_matrix(sample.select("vector").toArrow()["vector"].combine_chunks()))])
    entries = durable(entries.mapInArrow(_placed(index), "vec_id long, vector array<double>, cell int"))
    sizes = np.zeros(len(index.value[0]) * len(index.value[1]), np.int64)
    counts = entries.groupBy("cell").agg(F.count("*").alias("size"))
    for row in counts.collect():  # one row for each cell
        sizes[row.cell] = row["size"]
    routed = queries.mapInArrow(
        _routed(index, context.broadcast(sizes), max(int(candidate_share * n), 100 * k)), "vec_id long, vector array<double>, cell int"
    )
    packs = _packed(entries.join(F.broadcast(counts), "cell"), "entries", F.expr(f"1 + size div {PACKED_ROWS}"))
    asked = _packed(routed, "queries", F.lit(1 + queries.count() // PACKED_ROWS))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        packs.join(asked, "cell")
        .select("entries", "queries")
        .mapInArrow(_ranked(k), schema)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
