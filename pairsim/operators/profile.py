"""Profiling operators: counts, class balance, question ids and histograms.

Every operator is a grouped aggregation that Spark plans with a partial
(map-side) aggregate, so a hot key such as the most repeated question ships
one row per map task. Statistics needed by a later step (minimum, maximum,
quartiles) are one-row aggregates joined back with a broadcast of that single
row, which has a fixed size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsim.functions.text import is_missing_text


def table_shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
    )


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """SQL NULLs per column and, for text columns, NULL/empty/marker values."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = is_missing_text(c) if isinstance(f.dataType, T.StringType) else c.isNull()
        aggs += [F.count_if(c.isNull()).alias(f"n__{f.name}"), F.count_if(miss).alias(f"m__{f.name}")]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n__{f.name}").alias("nulls"),
                    F.col(f"m__{f.name}").alias("missing"),
                )
                for f in df.schema.fields
            ]
        )
    )
    return wide.select(rows.alias("r")).select(F.lit(name).alias("table_name"), "r.*")


def duplicate_rows(df: DataFrame, columns, label: str) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (NULLs compare equal)."""
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.sum("n").cast("long").alias("rows"), (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicates")
    ).select(F.lit(label).alias("column_set"), "rows", "duplicates")


def class_balance(df: DataFrame, label: str = "is_duplicate") -> DataFrame:
    """Count and percentage per label value, largest first."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("pairs"))
    # The window runs over the handful of grouped rows, not the input.
    total = F.sum("pairs").over(_whole())
    return counts.select(label, "pairs", (F.col("pairs") * 100.0 / total).alias("pct")).orderBy(
        F.desc("pairs"), label
    )


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def question_ids(df: DataFrame) -> DataFrame:
    """The bag of question ids: qid1 and qid2 of every row, in one scan."""
    return df.select(F.explode(F.array("qid1", "qid2")).alias("qid"))


def id_occurrences(df: DataFrame) -> DataFrame:
    """Occurrences of each distinct question id in the bag."""
    return question_ids(df).groupBy("qid").agg(F.count(F.lit(1)).alias("c"))


def question_id_counts(df: DataFrame) -> DataFrame:
    occ = id_occurrences(df)
    return occ.agg(
        F.sum("c").cast("long").alias("slots"),
        F.count(F.lit(1)).alias("unique_questions"),
        F.count_if(F.col("c") > 1).alias("repeated_questions"),
        F.max("c").cast("long").alias("max_occurrences"),
    )


def bin_edge(i: Column, lo: Column, hi: Column, k: Column) -> Column:
    """The lower edge of bin ``i`` of k equal bins over [lo, hi]."""
    return lo + (hi - lo) * i / k


def _bin_index(v: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Bin of ``v``: bins hold their lower edge, and the last one its upper edge too.

    The quotient can fall just short of an edge, so the bin is checked against the
    edges as they are reported.
    """
    guess = F.floor((v - lo) / (hi - lo) * k)
    moved = guess + (v >= bin_edge(guess + 1, lo, hi, k)).cast("int") - (v < bin_edge(guess, lo, hi, k)).cast("int")
    return F.greatest(F.lit(0), F.least(moved, k - 1)).cast("int")


def equal_width_histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Histogram of one numeric column with ``bins`` equal-width bins.

    A constant column uses [v - 0.5, v + 0.5]. Empty bins are included.
    """
    stats = values.agg(F.min(value).cast("double").alias("lo0"), F.max(value).cast("double").alias("hi0"))
    stats = stats.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    k = F.lit(bins)
    binned = (
        values.select(value)
        .crossJoin(F.broadcast(stats))
        .select(_bin_index(F.col(value).cast("double"), F.col("lo"), F.col("hi"), k).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = values.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    edge = lambda i: bin_edge(i, F.col("lo"), F.col("hi"), k)
    return (
        all_bins.join(binned, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lo"),
            edge(F.col("bin") + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def long_format(df: DataFrame, features, keep=()) -> DataFrame:
    """One row per input row and feature: (keep..., feature, value as double)."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("kv"),
    ).select(*keep, "kv.feature", "kv.value")


def length_summary(df: DataFrame, features) -> DataFrame:
    """Minimum, maximum and floor of the mean per feature."""
    long = long_format(df, features)
    return long.groupBy("feature").agg(
        F.min("value").cast("int").alias("min"),
        F.max("value").cast("int").alias("max"),
        F.floor(F.avg("value")).cast("long").alias("mean"),
    )


def auto_histogram(df: DataFrame, features, by_label: str | None = None, cap: int | None = None,
                   rule: str = "min_sturges_fd", density: bool = False) -> DataFrame:
    """Histogram per feature (and label) with an automatic bin count.

    ``rule='min_sturges_fd'``: width is the smaller of Sturges and
    Freedman-Diaconis (Sturges when the IQR is 0). ``rule='fd'``: k = 1 for
    n < 2, int(sqrt(n)) when the FD width is 0, else ceil(range / width);
    capped at ``cap``. Quartiles are exact, linearly interpolated.
    """
    keys = ["feature"] + ([by_label] if by_label else [])
    long = long_format(df, features, keep=[by_label] if by_label else [])
    if by_label:
        long = long.withColumnRenamed(by_label, "label")
        keys = ["feature", "label"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile("value", 0.25).alias("q1"),
        F.percentile("value", 0.75).alias("q3"),
    )
    n, r = F.col("n"), F.col("vmax") - F.col("vmin")
    iqr = F.col("q3") - F.col("q1")
    fd = 2.0 * iqr * F.pow(n, -1.0 / 3.0)
    if rule == "min_sturges_fd":
        sturges = r / (F.log2(n) + 1.0)
        width = F.when(iqr == 0, sturges).otherwise(F.least(sturges, fd))
        k = F.when(r == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(r / width)))
    else:
        k = (
            F.when(n < 2, F.lit(1))
            .when(fd == 0, F.floor(F.sqrt(n)))
            .otherwise(F.ceil(r / fd))
        )
    if cap is not None:
        k = F.least(k, F.lit(cap))
    stats = stats.select(
        *keys,
        "n",
        k.cast("int").alias("k"),
        F.when(r == 0, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(r == 0, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    )
    # One stats row per feature and label: a small, fixed-size broadcast.
    binned = (
        long.join(F.broadcast(stats), keys)
        .select(*keys, _bin_index(F.col("value"), F.col("lo"), F.col("hi"), F.col("k")).alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    edge = lambda i: bin_edge(i, F.col("lo"), F.col("hi"), F.col("k"))
    out = grid.join(binned, keys + ["bin"], "left").select(
        *keys,
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("n"),
        F.col("n").alias("total"),
        width.alias("width"),
    )
    if density:
        out = out.select(
            *keys, "bin", "lo", "hi", (F.col("n") / (F.col("total") * F.col("width"))).alias("density")
        )
    else:
        out = out.select(*keys, "bin", "lo", "hi", "n")
    return out


def class_density(df: DataFrame, features, label: str = "is_duplicate", points: int = 200) -> DataFrame:
    """Gaussian kernel density per feature and class on an evenly spaced grid.

    Values are first reduced to (value, count) per feature and class, then
    each distinct value meets the fixed grid of that feature and class.
    """
    long = long_format(df, features, keep=[label]).withColumnRenamed(label, "label")
    keys = ["feature", "label"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    )
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2)).where(
        (F.col("n") >= 2) & (F.col("h") > 0)
    )
    grid = stats.select(
        *keys,
        "n",
        "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "vmin",
        "vmax",
    ).select(
        *keys,
        "n",
        "h",
        "point",
        (
            F.col("vmin") - 3 * F.col("h")
            + F.col("point") * ((F.col("vmax") + 3 * F.col("h")) - (F.col("vmin") - 3 * F.col("h"))) / (points - 1)
        ).alias("x"),
    )
    values = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("w"))
    # The grid has `points` rows per feature and class: fixed size, broadcast.
    joined = values.join(F.broadcast(grid), keys)
    kern = F.col("w") * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.pow(F.col("h"), 2)))
    summed = joined.groupBy(*keys, "point", "x", "n", "h").agg(F.sum(kern).alias("k"))
    return summed.select(
        *keys,
        "point",
        "x",
        (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def feature_pair_grid(df: DataFrame, groups: dict, label: str = "is_duplicate", bins: int = 20) -> DataFrame:
    """Joint counts per class of every feature pair within each group, on a bins x bins grid.

    Each feature is cut over its own [min, max] across all rows; a constant
    feature puts every row in bin 0.
    """
    feats = sorted({f for g in groups.values() for f in g})
    stats = df.agg(
        *[F.min(f).cast("double").alias(f"lo__{f}") for f in feats],
        *[F.max(f).cast("double").alias(f"hi__{f}") for f in feats],
    )
    k = F.lit(bins)

    def bin_of(f):
        lo, hi = F.col(f"lo__{f}"), F.col(f"hi__{f}")
        return F.when(hi == lo, F.lit(0)).otherwise(_bin_index(F.col(f).cast("double"), lo, hi, k))

    binned = df.crossJoin(F.broadcast(stats)).select(F.col(label).alias("label"), *[bin_of(f).alias(f) for f in feats])
    pairs = []
    for members in groups.values():
        for i, fx in enumerate(members):
            for fy in members[i + 1 :]:
                pairs.append(
                    F.struct(
                        F.lit(fx).alias("fx"),
                        F.lit(fy).alias("fy"),
                        F.col(fx).alias("bin_x"),
                        F.col(fy).alias("bin_y"),
                    )
                )
    cells = binned.select("label", F.explode(F.array(*pairs)).alias("p")).select("p.fx", "p.fy", "label", "p.bin_x", "p.bin_y")
    return cells.groupBy("fx", "fy", "label", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n"))


def rank_features(df: DataFrame, features, label: str = "is_duplicate") -> DataFrame:
    """How well each feature alone tells label 1 from label 0, with its best cut-off.

    Rows are first reduced to counts per distinct value. ``auc`` is the share of
    pairs of a row of each label in which label 1 has the larger value, equal ones
    counting half. ``cut`` is the smallest value for which "at least cut" has the
    highest F1.
    """
    values = long_format(df, features, keep=[label]).groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros")
    )
    up = Window.partitionBy("feature").orderBy("value")
    whole = Window.partitionBy("feature")
    sums = values.select(
        "*",
        F.sum("ones").over(up).alias("ones_to"),
        F.sum("zeros").over(up).alias("zeros_to"),
        F.sum("ones").over(whole).alias("all_ones"),
        F.sum("zeros").over(whole).alias("all_zeros"),
    )
    hits = F.col("all_ones") - F.col("ones_to") + F.col("ones")
    claimed = hits + F.col("all_zeros") - F.col("zeros_to") + F.col("zeros")
    f1 = F.coalesce(2 * hits / F.nullif(claimed + F.col("all_ones"), F.lit(0)), F.lit(0.0))
    wins = F.col("ones") * (F.col("zeros_to") - F.col("zeros") / 2)
    best = sums.withColumn("f1", f1).groupBy("feature").agg(
        F.coalesce(F.sum(wins) / F.nullif(F.first("all_ones") * F.first("all_zeros"), F.lit(0)), F.lit(0.5)).alias("auc"),
        F.max(F.struct("f1", (-F.col("value")).alias("order"))).alias("best"),
    )
    # One row per feature.
    rank = F.row_number().over(Window.orderBy(F.desc(F.abs(F.col("auc") - 0.5)), "feature"))
    return best.select("feature", rank.alias("rank"), "auc", (F.lit(0.0) - F.col("best.order")).alias("cut"), "best.f1")


def feature_drift(left: DataFrame, right: DataFrame, features) -> DataFrame:
    """Per feature, both means and the largest difference of the two distribution functions."""
    values = long_format(left, features).withColumn("is_left", F.lit(1)).unionByName(long_format(right, features).withColumn("is_left", F.lit(0)))
    counts = values.groupBy("feature", "value").agg(F.sum("is_left").alias("l"), F.sum(1 - F.col("is_left")).alias("r"))
    up, whole = Window.partitionBy("feature").orderBy("value"), Window.partitionBy("feature")
    share = lambda side: F.sum(side).over(up) / F.nullif(F.sum(side).over(whole), F.lit(0))
    mean = lambda side: F.sum(F.col("value") * F.col(side)) / F.nullif(F.sum(side), F.lit(0))
    return counts.withColumn("gap", F.abs(share("l") - share("r"))).groupBy("feature").agg(
        mean("l").alias("left_mean"), mean("r").alias("right_mean"), F.max("gap").alias("ks")
    )
