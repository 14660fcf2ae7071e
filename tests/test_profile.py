"""Histograms, grids and the order of steps in feature jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairsim.operators import profile
from pairsim.operators.pairs import build_features
from pairsim.plans import training


def test_hundredths_fall_into_their_own_bins(spark):
    values = spark.range(51).select((F.col("id") / 100).alias("v"))
    bins = profile.equal_width_histogram(values, "v", 50).collect()
    assert [r.n for r in bins] == [1] * 49 + [2], "the last bin holds both its edges"
    assert [r.lo for r in bins] == [i / 100 for i in range(50)]


def test_class_histogram_has_unit_area_and_left_closed_bins(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i % 2), float(v) / 100) for i, v in enumerate(rng.integers(0, 51, 4000))]
    df = spark.createDataFrame(rows, "is_duplicate int, v double")
    got = profile.auto_histogram(df, ["v"], by_label="is_duplicate", cap=50, rule="fd", density=True).collect()
    for label in (0, 1):
        own = np.array([v for i, v in rows if i == label])
        bins = sorted((r for r in got if r.label == label), key=lambda r: r.bin)
        assert sum(r.density * (r.hi - r.lo) for r in bins) == pytest.approx(1)
        for r in bins:
            inside = (own >= r.lo) & ((own < r.hi) | ((r.bin == len(bins) - 1) & (own == r.hi)))
            assert r.density * (r.hi - r.lo) * len(own) == pytest.approx(inside.sum())


def test_grid_cells_hold_their_lower_edges(spark):
    df = spark.range(21).select(F.lit(1).alias("is_duplicate"), (F.col("id") / 20).alias("a"), (F.col("id") * 0.5).alias("b"), F.lit(2.0).alias("c"))
    got = {(r.fx, r.fy, r.bin_x, r.bin_y): r.n for r in profile.feature_pair_grid(df, {"g": ("a", "b", "c")}).collect()}
    assert {k[2:]: n for k, n in got.items() if k[:2] == ("a", "b")} == {(i, i): 1 + (i == 19) for i in range(20)}
    assert {k[3] for k in got if k[1] == "c"} == {0}


def test_density_integrates_to_one(spark):
    rows = [(i % 2, float(v)) for i, v in enumerate(np.random.default_rng(2).normal(0, 1, 2000))]
    got = profile.class_density(spark.createDataFrame(rows, "is_duplicate int, v double"), ["v"]).toPandas()
    for _, own in got.groupby("label"):
        own = own.sort_values("x")
        assert len(own) == 200
        assert np.trapezoid(own["density"], own["x"]) == pytest.approx(1, abs=0.01)


def test_length_summary(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (4, 7)], "a int, b int")
    assert {tuple(r) for r in profile.length_summary(df, ["a", "b"]).collect()} == {("a", 1, 4, 2), ("b", 5, 7, 6)}


def test_rows_of_one_file_are_normalised_in_many_tasks(spark, tables):
    pairs = spark.read.parquet(f"{tables}/question_pairs.parquet").coalesce(1)
    rows = build_features(pairs).groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) >= spark.sparkContext.defaultParallelism


def test_a_sample_is_drawn_before_any_feature_is_computed(spark, tables):
    plan = training.sample_rows(spark, tables, 100)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("md5"), "plans list the last step first"
    assert training.sample_rows(spark, tables, 100).count() == 100
