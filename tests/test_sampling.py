import pytest
from pyspark.sql import functions as F

from pairsim.operators import sampling


def _rows(spark, n, pos=0):
    return spark.createDataFrame([(i, 1 if i < pos else 0) for i in range(n)], "id long, is_duplicate int")


def test_fraction_exact_size(spark):
    df = _rows(spark, 10)
    assert sampling.sample_fraction(df, 0.25, seed=1).count() == 2
    assert sampling.sample_fraction(df, 1.0, seed=1).count() == 10
    assert sampling.sample_fraction(df, 0.0, seed=1).count() == 0


def test_same_seed_any_partitioning(spark):
    df = _rows(spark, 500)
    a = {r.id for r in sampling.sample_fraction(df, 0.3, seed=5).collect()}
    b = {r.id for r in sampling.sample_fraction(df.repartition(7), 0.3, seed=5).collect()}
    c = {r.id for r in sampling.sample_fraction(df, 0.3, seed=6).collect()}
    assert a == b and len(a) == 150 and a != c


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("size", [1, 1234, 2999, 3000, 5000])
def test_cut_off_matches_sorting(spark, monkeypatch, bits, size):
    df = _rows(spark, 3000)
    monkeypatch.setattr(sampling, "BUCKET_BITS", bits)
    got = [r.id for r in sampling.exact_sample(df, size, seed=3).collect()]
    ranked = df.withColumn("h", sampling.hash_rank(3, "id")).orderBy("h", "id").limit(size)
    assert sorted(got) == sorted(r.id for r in ranked.collect())


def test_copies_count_as_rows(spark):
    df = spark.createDataFrame([(i % 5, 0) for i in range(10)], "id long, is_duplicate int")
    assert sampling.sample_fraction(df, 0.5, seed=0).count() == 5


def test_stratified_quotas(spark):
    df = _rows(spark, 100, pos=40)
    splits = sampling.stratified_splits(df, 5, 0.2, seed=0).cache()
    assert splits.count() == 500
    per = splits.where("is_test").groupBy("split_id", "label").count().collect()
    assert sorted((r.label, r["count"]) for r in per) == [(0, 12)] * 5 + [(1, 8)] * 5
    tests = [{r.id for r in splits.where(f"is_test and split_id = {s}").collect()} for s in range(5)]
    assert len({frozenset(t) for t in tests}) == 5


@pytest.mark.parametrize("total, counts, want", [(3, {0: 5, 1: 5}, {0: 2, 1: 1}), (20, {0: 60, 1: 40}, {0: 12, 1: 8})])
def test_largest_remainder(total, counts, want):
    assert sampling.largest_remainder_quotas(total, counts) == want


def test_hash_rank_is_deterministic(spark):
    df = _rows(spark, 3)
    a = df.select(sampling.hash_rank(2, "id").alias("h")).collect()
    b = df.select(sampling.hash_rank(2, F.col("id")).alias("h")).collect()
    assert a == b and all(0 <= r.h < sampling.HASH_SPACE for r in a)
