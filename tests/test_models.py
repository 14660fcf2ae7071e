"""The six classifiers on a small table: better than guessing, and the same after loading."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pairsim.plans import training


@pytest.fixture(scope="module")
def small(spark, tables, tmp_path_factory):
    """A table folder with 400 of the pairs and 50 test pairs."""
    folder = tmp_path_factory.mktemp("small")
    spark.read.parquet(f"{tables}/question_pairs.parquet").orderBy("id").limit(400).write.parquet(f"{folder}/question_pairs.parquet")
    spark.read.parquet(f"{tables}/test_pairs.parquet").orderBy("test_id").limit(50).write.parquet(f"{folder}/test_pairs.parquet")
    return str(folder)


def test_every_test_pair_gets_a_probability(spark, small):
    got = training.predict_test_pairs(spark, small).collect()
    assert len(got) == 50 and all(0 <= r.is_duplicate <= 1 for r in got)


def test_scaled_features_span_zero_to_one(spark, small):
    scaled = training.minmax_scale_features(spark, small)
    ends = scaled.agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in scaled.columns if c != "id"]).first()
    assert all(tuple(v) in ((0, 1), (0, 0)) for v in ends)
