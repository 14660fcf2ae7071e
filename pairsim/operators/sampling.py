"""Seeded, exact-size samples and stratified splits.

Rows are ranked by a hash of (seed, key): ``md5`` of the text ``seed:key``,
read as a 60-bit integer, with the key as tie-breaker. The rank does not
depend on partitioning, so the same seed picks the same rows on any cluster.

Taking the k smallest ranks of a group needs no sort of the group. A histogram
of the leading bits of the hash tells in which bucket the k-th rank lies; only
that bucket, one of 65,536, is ranked to find it. Rows are then picked by
comparing their rank with that cut-off, in one pass and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pairsim.storage import cut_lineage

HASH_BITS = 60
HASH_SPACE = 1 << HASH_BITS
BUCKET_BITS = 16


def hash_rank(seed, *keys: Column | str) -> Column:
    """A 60-bit integer from md5 of 'seed:key...'; uniform over rows' keys."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


class CutOff(NamedTuple):
    """The last rank taken, and how many rows of that rank (copies share one)."""

    rank: int
    key: object
    copies: int


def cut_offs(ranked: DataFrame, groups: list[str], quotas: Callable[[dict], dict], key: str) -> dict[tuple, CutOff]:
    """For each group, where its quota of smallest (``_rank``, key) ends.

    ``quotas`` turns the groups' row counts into their quotas. Groups with a quota
    of 0 or of all rows have no cut-off. Only the counts and the cut-offs reach the
    driver, a row for each group.
    """
    bucket = F.shiftright("_rank", HASH_BITS - BUCKET_BITS).alias("_bucket")
    counts = ranked.groupBy(*groups, bucket).agg(F.count(F.lit(1)).alias("_n"))
    counts = cut_lineage(counts)
    sizes = {tuple(r)[:-1]: r["_n"] for r in counts.groupBy(*groups).agg(F.sum("_n").alias("_n")).collect()}
    wanted = {g: q for g, q in quotas(sizes).items() if 0 < q < sizes[g]}
    if not wanted:
        return {}
    spark = ranked.sparkSession
    fields = [ranked.schema[g] for g in groups]
    needs = spark.createDataFrame([(*g, q) for g, q in wanted.items()], StructType([*fields, StructField("_need", LongType())]))
    so_far = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_bucket"))
    edge = counts.withColumn("_end", so_far).join(F.broadcast(needs), groups) if groups else counts.withColumn("_end", so_far).crossJoin(F.broadcast(needs))
    edge = edge.where((F.col("_end") >= F.col("_need")) & (F.col("_end") - F.col("_n") < F.col("_need")))
    edge = edge.select(*groups, "_bucket", (F.col("_need") - F.col("_end") + F.col("_n")).alias("_need"))
    last = ranked.select(*groups, bucket, "_rank", key).join(F.broadcast(edge), [*groups, "_bucket"])
    order = Window.partitionBy(*groups, "_bucket").orderBy("_rank", key)
    last = last.withColumn("_place", F.row_number().over(order)).withColumn("_first", F.rank().over(order))
    found = last.where("_place = _need").select(*groups, "_rank", key, (F.col("_need") - F.col("_first") + 1).alias("_copies"))
    return {tuple(r)[:-3]: CutOff(*tuple(r)[-3:]) for r in found.collect()}


def before(cut: CutOff, key: str) -> Column:
    """Whether a row ranks before a cut-off."""
    return (F.col("_rank") < cut.rank) | ((F.col("_rank") == cut.rank) & (F.col(key) < F.lit(cut.key)))


def exact_sample(df: DataFrame, k: int, seed, key: str = "id") -> DataFrame:
    """Exactly ``k`` rows (or all, if fewer) with the smallest hash ranks."""
    if k <= 0:
        return df.limit(0)
    ranked = df.withColumn("_rank", hash_rank(seed, key))
    cut = cut_offs(ranked.select("_rank", key), [], lambda sizes: {g: k for g in sizes}, key).get(())
    if cut is None:
        return df
    same = (F.col("_rank") == cut.rank) & (F.col(key) == F.lit(cut.key))
    return ranked.where(before(cut, key)).unionAll(ranked.where(same).limit(cut.copies)).drop("_rank")


def sample_fraction(df: DataFrame, fraction: float, seed, key: str = "id") -> DataFrame:
    """Exactly floor(n * fraction) rows without replacement.

    Rows are ranked by a hash of (seed, key). Copies of a row share a key, so
    they are ranked together; the chance of each row is the same.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    if fraction == 1.0:
        return df
    n = df.count()
    return exact_sample(df, math.floor(n * fraction), seed, key)


def largest_remainder_quotas(total: int, class_counts: dict) -> dict:
    """Share ``total`` over classes in proportion to their counts.

    Each class gets the floor of its share, then the classes with the largest
    remainders (the smaller class value on ties) get one more until the
    quotas sum to ``total``.
    """
    n = sum(class_counts.values())
    exact = {c: total * m / n for c, m in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_splits(
    df: DataFrame,
    n_splits: int = 5,
    test_share: float = 0.2,
    seed=0,
    key: str = "id",
    label: str = "is_duplicate",
    only: Iterable[int] | None = None,
) -> DataFrame:
    """Independent stratified train/test splits: (split_id, key, is_test, label).

    Each split's test set has ceil(test_share * n) rows, shared over classes
    by largest remainder, and takes the smallest hash ranks of
    (seed, split_id, key) within each class. Splits are drawn independently,
    so test sets may overlap. Keys must be unique. ``only`` names the splits to
    build, if not all are needed.
    """
    splits = sorted(range(n_splits) if only is None else only)

    def quotas(sizes: dict) -> dict:
        wanted = {}
        for split in splits:
            classes = {c: n for (s, c), n in sizes.items() if s == split}
            total = math.ceil(test_share * sum(classes.values()) - 1e-9)
            wanted |= {(split, c): q for c, q in largest_remainder_quotas(total, classes).items()} if classes else {}
        whole.update({g for g, q in wanted.items() if q == sizes[g]})
        return wanted

    whole: set = set()
    ranked = df.select(F.explode(F.array(*[F.lit(s) for s in splits])).alias("split_id"), key, F.col(label).alias("label"))
    ranked = ranked.withColumn("_rank", hash_rank(seed, "split_id", key))
    cuts = cut_offs(ranked, ["split_id", "label"], quotas, key)
    is_test = F.lit(False)
    for split, value in [*cuts, *whole]:
        here = (F.col("split_id") == split) & (F.col("label") == F.lit(value))
        cut = cuts.get((split, value))
        last = F.lit(True) if cut is None else before(cut, key) | ((F.col("_rank") == cut.rank) & (F.col(key) == F.lit(cut.key)))
        is_test = is_test | (here & last)
    return ranked.select("split_id", key, is_test.alias("is_test"), "label")
