"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.storage import kept


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its smallest reachable node.

    Links are turned into stars around ever smaller nodes, in two alternating steps:
    each node's larger neighbours, then its smaller ones, are linked to the smallest
    node it knows. The number of rounds grows with the logarithm of the longest path.
    Every step is a join and a grouping by partial minimum, so a node with very many
    links needs no task of its own. Nulls and links of a node to itself are left out.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = kept(edges.where("high is not null and low is not null and high != low").distinct(), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        edges = kept(small_star(large_star(edges)), "links")
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots.select("low", "low"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among its neighbours and itself."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    joined = edges.join(smallest, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    joined = edges.join(smallest, F.col("high") == F.col("node")).where("low != least")
    return joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionAll(smallest.select("node", "least")).distinct()
