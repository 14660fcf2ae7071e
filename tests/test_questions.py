"""Jobs on questions, histories and feature checks, each against a plain version or its laws."""

import math
import random
from itertools import groupby

import duckdb
import numpy as np
import pytest

from pairsim.functions.vocab import STOP_WORDS
from pairsim.operators import partners, profile
from pairsim.plans import features, profiling, training


@pytest.fixture(scope="module")
def rows(spark, tables):
    """The feature rows, one per pair id."""
    return features.feature_table(spark, tables, distinct_ids=True).toPandas()


def test_feature_ranking_matches_a_plain_version(spark):
    rng = np.random.default_rng(4)
    label, a = rng.integers(0, 2, 300), rng.integers(0, 6, 300)
    b = a * 0 + 3
    a = a + label
    df = spark.createDataFrame([tuple(map(int, r)) for r in zip(label, a, b)], "is_duplicate int, a int, b int")
    got = {r.feature: r for r in profile.rank_features(df, ["a", "b"]).collect()}
    ones, zeros = a[label == 1], a[label == 0]
    auc = np.mean([(x > zeros).mean() + (x == zeros).mean() / 2 for x in ones])
    f1 = {c: 2 * (ones >= c).sum() / ((a >= c).sum() + len(ones)) for c in set(a.tolist())}
    best = max(f1, key=lambda c: (round(f1[c], 12), -c))
    assert (got["a"].rank, got["b"].rank) == (1, 2)
    assert got["a"].auc == pytest.approx(auc) and (got["a"].cut, got["a"].f1) == (best, pytest.approx(f1[best]))
    assert (got["b"].auc, got["b"].cut) == (0.5, 3)


def test_drift_is_the_largest_gap_of_the_distributions(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (5,)], "v int")
    right = spark.createDataFrame([(2,), (5,)], "v int")
    row = profile.feature_drift(left, right, ["v"]).first()
    assert (row.left_mean, row.right_mean, row.ks) == (2.5, 3.5, 0.25)


def test_drift_of_the_constant_feature_is_zero(spark, tables):
    got = {r.feature: r for r in profiling.train_test_drift(spark, tables).collect()}
    assert len(got) == 22 and got["longest_substr_ratio"].ks == 0
    assert all(0 <= r.ks <= 1 for r in got.values())


def test_doubtful_labels_come_from_unseen_pairs(spark, tables):
    got = training.find_label_errors(spark, tables).toPandas()
    assert got["id"].is_unique and set(got["fold"]) == set(range(5))
    means = got.groupby("label")["probability"].mean()
    assert means[1] > means[0]
    right = ((got["probability"] >= 0.5) == (got["label"] == 1)).mean()
    assert right > max(got["label"].mean(), 1 - got["label"].mean())
    assert (got["suspect"] == ((got["label"] - got["probability"]).abs() > 0.9)).all()


def test_scaled_neighbours_match_brute_force(spark, tables, rows):
    queries = features.test_pair_features(spark, tables).toPandas().head(40)
    names = list(training.FEATURES)
    low, high = rows[names].min(), rows[names].max()
    scale = lambda df: ((df[names] - low) / (high - low).replace(0, np.inf)).to_numpy(float)
    refs, ids = scale(rows), rows["id"].to_numpy()
    got = training.knn_neighbors_scaled(spark, tables).toPandas().sort_values(["test_id", "rank"])
    for test_id, x in zip(queries["test_id"], scale(queries)):
        away = np.sqrt(((refs - x) ** 2).sum(1)).round(9)
        want = np.lexsort((ids, away))[:10]
        assert got[got.test_id == test_id]["distance"].to_numpy() == pytest.approx(away[want], abs=2e-9)


def test_partners_with_hubs_loops_and_repeated_links(spark, monkeypatch):
    rng = random.Random(5)
    links = [(0, rng.randrange(60)) for _ in range(300)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(400)] + [(70, 70), (None, 3)]
    near = {}
    for a, b in links:
        if a is not None:
            near.setdefault(a, set()).update({b} - {a})
            near.setdefault(b, set()).update({a} - {b})
    df = spark.createDataFrame(links, "a int, b int")
    for share in (partners.FREQUENT_SHARE, 0.02):
        monkeypatch.setattr(partners, "FREQUENT_SHARE", share)
        got = {(r.low, r.high): (r.low_partners, r.high_partners, r.shared) for r in partners.partner_counts(df).collect()}
        want = {(min(x), max(x)) for x in links if None not in x}
        assert got == {(a, b): (len(near[a]), len(near[b]), len(near[a] & near[b])) for a, b in want}


def test_more_labels_do_not_hurt_held_out_pairs(spark, tables):
    got = sorted(training.learning_curve(spark, tables, smallest=100).collect())
    sizes = [r.train_rows for r in got]
    assert sizes[:-1] == [100 * 2**i for i in range(len(sizes) - 1)] and sizes[-1] <= 2 * sizes[-2]
    assert len({r.test_rows for r in got}) == 1
    assert got[-1].accuracy >= got[0].accuracy - 0.02
