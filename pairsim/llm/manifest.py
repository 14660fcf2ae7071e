"""A hash tree over a data set: one digest that stands for every row, and a proof for each.

Every row has a digest, a leaf. Within a group, leaves are in order, and every run of
``FAN`` digests is hashed into one of the next level until one is left. The groups'
last digests are hashed in the same way into the root. Whoever knows the root can check
a single row with its proof: the digests beside it on the way up.

Each node is labelled with the interval of leaf places that it covers. A node belongs
to the node of the next level whose interval contains its own, which is looked up by
the bucket of that level's width. Its siblings are what is left of the parent's interval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsim.storage import kept

FAN = 16
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values, each led by its length in UTF-8 bytes; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def number_in_order(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``_place``, the row's place in its group from 0, and ``_size``, the group's number of rows.

    Rows are sorted over all tasks and numbered by where they lie, so no group has to
    fit in one task. Rows that are equal in ``order`` are placed in any order. Nulls come first.
    """
    at = F.monotonically_increasing_id()
    # Written once: the rows' numbers must not change between the two uses.
    ordered = kept(df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn("_at", at), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    runs = ordered.groupBy("_part", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    # One row per task that holds rows of the group.
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"_of_{c}") for c in ("_part", *group)], "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("_size")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ("_part", *group)]
    place = (F.col("_at") - F.col("_first") + F.col("_before")).alias("_place")
    return ordered.join(runs, same).select(*df.columns, place, "_size")


def hash_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of all groups, one level at a time.

    ``leaves`` has ``tree``, ``size`` (leaves of that tree), ``place``, ``digest`` and
    ``row``, which comes back with the proofs. Returns the runs of each level with their
    nodes in ``children``, and ``tree`` and ``digest`` of the tops. A tree of one leaf has
    a single run, whose digest is the leaf's own.
    """
    nodes = leaves.select("tree", "size", F.struct(F.col("place").alias("low"), F.col("place").alias("high"), "digest", "row").alias("node"))
    levels, tops, width = [], [], FAN
    most = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        runs = nodes.groupBy("tree", "size", F.floor(F.col("node.low") / width).alias("bucket")).agg(F.array_sort(F.collect_list("node")).alias("children"))
        first, last = F.col("children")[0], F.element_at("children", -1)
        digest = F.when(F.col("size") == 1, first["digest"]).otherwise(F.sha2(F.array_join("children.digest", ""), 256))
        runs = kept(runs.select("tree", "size", first["low"].alias("low"), last["high"].alias("high"), digest.alias("digest"), "children"), "tree_level")
        levels.append(runs)
        tops.append(runs.where(F.col("size") <= width).select("tree", "digest"))
        if width >= most:
            return levels, reduce(DataFrame.union, tops)
        nodes = runs.where(F.col("size") > width).select("tree", "size", F.struct("low", "high", "digest").alias("node"))
        width *= FAN


def beside(children: Column, low: Column, high: Column) -> Column:
    """A parent's interval without one node's own: the digests to the left and to the right of it."""
    joined = lambda keep: F.array_join(F.transform(F.filter(children, keep), lambda c: c["digest"]), "")
    return F.array(F.struct(joined(lambda c: c["high"] < low).alias("left"), joined(lambda c: c["low"] > high).alias("right")))


def proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row``, ``digest``, ``path`` and ``top`` of each leaf, from the top down.

    ``above`` has for each tree the path of its top and, in ``top``, what all its leaves share. Paths grow while they are few: a level
    has a sixteenth of the rows of the one below it, and leaves get theirs last.
    """
    parents = None
    for depth in range(len(levels), 0, -1):
        runs, width = levels[depth - 1], FAN**depth
        tops = runs.where(F.col("size") <= width).join(above, "tree").select(*runs.columns, "top", "path")
        if parents is not None:
            wider = parents.select(
                F.col("tree").alias("_tree"), F.floor(F.col("low") / (width * FAN)).alias("_bucket"), F.col("low").alias("_low"), F.col("high").alias("_high"),
                F.col("children").alias("_nodes"), F.col("path").alias("_path"), "top",
            )
            inside = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / (width * FAN)) == F.col("_bucket"))
            inside = inside & (F.col("low") >= F.col("_low")) & (F.col("high") <= F.col("_high"))
            path = F.concat(beside(F.col("_nodes"), F.col("low"), F.col("high")), "_path")
            tops = tops.union(runs.where(F.col("size") > width).join(wider, inside).select(*runs.columns, "top", path.alias("path")))
        parents = tops
    leaves = parents.select("size", "children", "top", "path", F.explode("children").alias("leaf"))
    own = F.concat(beside(F.col("children"), F.col("leaf.low"), F.col("leaf.high")), "path")
    return leaves.select("leaf.row", "leaf.digest", "top", F.when(F.col("size") == 1, F.col("path")).otherwise(own).alias("path"))


def hash_tree(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its ``order`` and ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``columns`` are what the leaf covers. ``path`` lists, from the leaf's run up to the
    root, the joined digests to the left and right of the row's own branch. Null groups
    form one, the first. Rows with equal or null ``order`` follow one another, ordered by
    their digest; repeated rows are leaves each. An empty table has no root and no rows.
    """
    rows = docs.select(F.struct(F.col(group).alias("group")).alias("tree"), F.struct(order, *carry).alias("row"), digest_of(*columns).alias("digest"))
    # A struct is never null itself, and structs with equal nulls are equal.
    placed = number_in_order(rows.withColumn("_by", F.col(f"row.{order}")), ["tree"], ["_by", "digest"])
    levels, tops = hash_levels(placed.select("tree", F.col("_size").alias("size"), F.col("_place").alias("place"), "digest", "row"))
    groups = number_in_order(tops, [], ["tree"])
    outer, root = hash_levels(groups.select(F.lit(0).alias("tree"), F.col("_size").alias("size"), F.col("_place").alias("place"), "digest", F.col("tree").alias("row")))
    start = root.select("tree", F.col("digest").alias("top"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = proofs(outer, start).select(F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return proofs(levels, above).select("row.*", F.col("digest").alias("leaf"), "top.*", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; it equals the data set's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def check_received_texts(docs: DataFrame) -> DataFrame:
    """Hold every document as it was received against the hash tree of the originals.

    ``docs`` has the columns of documents and ``received_text``, the text that arrived
    somewhere else. A document is ``verified`` if its digest leads to the root by the
    original's proof. ``proof_sha256`` is the digest of that proof: all digests beside the
    document's branch, from its leaf up to the root.
    """
    received = digest_of(*DOCUMENT_COLUMNS[:-1], "received_text")
    proven = hash_tree(docs.withColumn("_received", received), DOCUMENT_COLUMNS, carry=("_received",))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    out = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("_received"), F.col("path")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
