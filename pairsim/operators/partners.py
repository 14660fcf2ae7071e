"""How many neighbours linked nodes have, and how many they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.operators.skew import FREQUENT_SHARE, join_uneven
from pairsim.storage import kept


def partner_counts(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per two linked nodes: ``low``, ``high``, their numbers of partners, and ``shared``.

    Repeated links and their direction play no part. A node is no partner of its own; if it
    is linked to itself, it shares all its partners. Links with a null are left out.
    ``links`` counts the rows that hold the link.

    Each link points from the node with fewer partners to the one with more, so that at
    most sqrt(2 * links) point away from any node. Three nodes that are all linked are then found
    once, as a path of two links whose ends are linked as well, and count for each of their links.
    """
    found = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    found = kept(found.groupBy("low", "high").agg(F.count(F.lit(1)).alias("links")), "node_links")
    edges = found.where("low != high")
    number = edges.count()
    degrees = edges.select(F.explode(F.array("low", "high")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("partners"))
    degrees = kept(degrees, "node_partners")
    frequent = F.col("partners") > 2 * number * FREQUENT_SHARE
    for side in ("low", "high"):
        own = degrees.select(F.col("node").alias(side), "partners")
        edges = join_uneven(edges, own, side, frequent).withColumnRenamed("partners", f"{side}_partners")
    edges = kept(edges, "links_with_partners")

    ends = [F.struct(F.col(f"{side}_partners").alias("partners"), F.col(side).alias("node")) for side in ("low", "high")]
    pointed = edges.select(F.least(*ends).alias("f"), F.greatest(*ends).alias("t"))
    pointed = pointed.select(F.col("f.node").alias("start"), F.col("t.node").alias("end"), F.col("f.partners").alias("partners"))
    # Fewer than 1,000 nodes have that many partners, and their links point to each other alone.
    hubs = F.col("partners") > 2 * number / 1000
    onward = pointed.select(F.col("start").alias("middle"), "end", "partners")
    paths = join_uneven(pointed.select("start", F.col("end").alias("middle")), onward, "middle", hubs)
    closed = paths.select("start", "middle", "end").join(pointed.select("start", "end"), ["start", "end"])
    sides = F.explode(F.array(*[
        F.struct(F.least(x, y).alias("low"), F.greatest(x, y).alias("high"))
        for x, y in (("start", "middle"), ("middle", "end"), ("start", "end"))
    ]))
    shared = closed.select(sides.alias("s")).groupBy("s.low", "s.high").agg(F.count(F.lit(1)).alias("shared"))
    between = edges.join(shared, ["low", "high"], "left")
    own = found.where("low = high").join(degrees, F.col("low") == F.col("node"), "left").select(
        "low", "high", "links", *[F.col("partners").alias(c) for c in ("low_partners", "high_partners", "shared")]
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("low_partners", "high_partners", "shared")]
    return between.unionByName(own).select("low", "high", "links", *counts)
