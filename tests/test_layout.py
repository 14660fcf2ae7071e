"""The neighbour graph and the map that follows from it."""

import numpy as np
import pytest
from pairsim.plans import training


def nearest(x, k):
    away = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(away, np.inf)
    return np.sort(away, 1)[:, :k], np.argsort(away, 1, kind="stable")[:, :k]


def table(spark, x):
    return spark.createDataFrame([(i * 7, row.tolist()) for i, row in enumerate(x)], "id long, x array<double>")


def shared(x, y, k=10):
    """The share of each row's nearest neighbours in ``x`` that are still nearest in ``y``."""
    return np.mean([len(set(a) & set(b)) / k for a, b in zip(nearest(x, k)[1], nearest(y, k)[1])])


def test_most_nearest_embeddings_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact, approximate = (f(spark, folder).toPandas() for f in (training.knn_embeddings, training.approx_knn_embeddings))
    assert list(exact.columns) == list(approximate.columns) and len(exact) == len(approximate)
    limits = exact.groupby("vec_id").distance.max()
    assert (approximate.distance <= approximate.vec_id.map(limits) + 1e-9).mean() > 0.9
