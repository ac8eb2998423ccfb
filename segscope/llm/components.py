"""Connected components of a large graph, as alternating star contractions.

Each round is a few joins and aggregates over the edge table, and the number
of rounds grows with the logarithm of the longest chain, so neither the
driver nor a single task ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.session import cut_lineage


def _written(least: DataFrame) -> DataFrame:
    """Written before it is joined, so that Spark can split the neighbours of one node among many tasks."""
    return cut_lineage(least)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _written(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _written(down.groupBy("u").agg(F.min("v").alias("m")))
    moved = down.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another one.

    ``edges`` holds two columns of one orderable type, in any direction and
    with repeats; loops and nulls are ignored.  ``component`` is the smallest
    node reachable.  An empty table gives an empty result.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct()
    edges = cut_lineage(edges)
    state = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges).where("u <> v").distinct()).where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
