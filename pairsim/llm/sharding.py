"""Dealing documents into shards that are alike in bytes, words and rows at once.

Equal texts form a group. Groups that are large against a shard are placed one by
one; there can be only a few thousand of them, whatever the corpus. All others are
placed in bundles. Each goes where the dot product of its sizes with the shard's
remaining room is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.tables import number_within, read
from pairsim.storage import kept

SIZES = ("size", "words", "rows")
#: Groups of at least this part of a shard are placed alone; there are so many bundles to a shard.
FINENESS = 1024


def place(units: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each unit (rows of sizes), and the shards' loads as parts of their fair share."""
    fair = np.maximum(units.sum(0), 1) / shards
    parts = units / fair
    room = np.ones((shards, units.shape[1]))
    chosen = np.zeros(len(units), int)
    for i in np.argsort(-parts.max(1), kind="stable"):
        chosen[i] = np.argmax(room @ parts[i])
        room[chosen[i]] -= parts[i]
    return chosen, 1 - room


def split_groups(sizes: np.ndarray, groups: int, shards: int, tolerance: float) -> np.ndarray:
    """How many pieces each of the first ``groups`` units needs for shards of near-equal size.

    Groups stay whole if the shards can be balanced so. Else those above a limit are
    cut, and the limit is halved until no shard is off by more than ``tolerance``.
    """
    fair = np.maximum(sizes.sum(0), 1) / shards
    share = (sizes[:groups] / fair).max(1)
    pieces, limit = np.ones(groups, int), 1.0
    while limit > 1 / FINENESS:
        cut = np.concatenate([np.repeat(sizes[:groups] / pieces[:, None], pieces, axis=0), sizes[groups:]])
        if np.abs(place(cut, shards)[1][:, 0] - 1).max() <= tolerance:
            break
        pieces = np.minimum(np.where(share > limit, np.ceil(8 * share / limit), 1), np.maximum(sizes[:groups, 2], 1)).astype(int)
        limit /= 2
    return pieces


def balanced_shards(docs: DataFrame, shards: int = 8, tolerance: float = 0.002, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; shards are near equal in it, and
    about equal in words and rows. Slots count each shard's documents from 0. Equal
    texts share a shard unless they are too many for that. Null texts have no bytes
    and form a group with checksum 0; repeated rows get slots of their own; an empty
    table gives no rows; other columns are left out.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    n_bytes = F.octet_length(text)
    spaces = n_bytes - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    measured = kept(
        docs.select(
            F.col(id_column).alias("id"),
            (n_bytes + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            (spaces + 1).cast("long").alias("words"),
            F.xxhash64(text, n_bytes).alias("text_hash"),
        ),
        "document_sizes",
    )
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.sum("rows").alias("rows")]
    groups = kept(measured.withColumn("rows", F.lit(1)).groupBy("text_hash").agg(*sums), "text_groups")
    totals = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first()
    bundles = shards * FINENESS
    alone = F.greatest(*[F.col(c) * F.lit(bundles) >= F.lit(max(1, totals[c])) for c in SIZES])
    # By their least size, at most three times as many groups as bundles are placed alone.
    large = groups.where(alone).orderBy("text_hash").collect()
    bundle = F.pmod("text_hash", F.lit(bundles))
    small = groups.where(~alone).groupBy(bundle.alias("unit")).agg(*sums).orderBy("unit").collect()

    sizes = np.array([[row[c] for c in SIZES] for row in [*large, *small]], float).reshape(-1, 3)
    pieces = split_groups(sizes, len(large), shards, tolerance)
    units = [(row["text_hash"], p) for row, n in zip(large, pieces) for p in range(n)] + [(row["unit"], -1) for row in small]
    cut = np.concatenate([np.repeat(sizes[: len(large)] / pieces[:, None], pieces, axis=0), sizes[len(large) :]])
    placed = [(int(u), int(p), int(s)) for (u, p), s in zip(units, place(cut, shards)[0])]
    plan = F.broadcast(spark.createDataFrame(placed, "unit long, piece long, shard int"))
    counts = F.broadcast(
        spark.createDataFrame([(row["text_hash"], int(n)) for row, n in zip(large, pieces)], "text_hash long, pieces int")
    )

    known = measured.join(counts, "text_hash", "left")
    divided = number_within(known.where("pieces > 1"), ["text_hash"], ["id", "size"], "rank")
    keyed = (
        known.where("pieces is null or pieces = 1")
        .withColumn("piece", F.when(F.col("pieces").isNull(), -1).otherwise(0).cast("long"))
        .unionByName(divided.withColumn("piece", F.col("rank") % F.col("pieces")).drop("rank"))
        .withColumn("unit", F.when(F.col("piece") < 0, bundle).otherwise(F.col("text_hash")))
    )
    dealt = keyed.join(plan, ["unit", "piece"]).select("id", "size", "text_crc32", "shard")
    return number_within(dealt, ["shard"], ["id", "text_crc32"], "slot").withColumnRenamed("id", id_column)


def documents_in_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return balanced_shards(read(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
