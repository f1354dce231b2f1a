"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").filter("v <> m").select("v", "m")
    return moved.union(least.select("u", "m")).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node that has an edge, with the smallest node it can reach:
    ``node``, ``root``. ``edges`` has two columns of one ordered type, no nulls.

    Large-star and small-star steps alternate until the edges are stars, which
    takes a number of steps logarithmic in the longest chain. Each step is
    written to the checkpoint folder, and no node's neighbours are gathered.
    """
    edges = edges.toDF("a", "b").filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            break
        before = mark
        edges = _small_star(_large_star(edges)).checkpoint()
    nodes = edges.toDF("node", "root")
    return nodes.union(nodes.select("root", "root").distinct())
