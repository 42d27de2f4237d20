"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm.lineage import durable


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours.

    The minimum is aggregated before it is joined back, so the edges of a
    node with very many neighbours are never gathered in one place.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _min_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _min_neighbour(edges)
    moved = hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(hung.select("u", F.col("m").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of an edge.

    ``edges`` has the columns u and v with u > v. The component is the
    smallest node that can be reached. Alternates large-star and small-star
    steps, which hang every node under ever smaller ones until each component
    is one star; the number of steps grows with the logarithm of its size.
    """
    edges, before = durable(edges.distinct()), None
    while True:
        edges = durable(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return durable(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots))
