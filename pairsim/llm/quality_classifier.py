"""A classifier of text quality: word vectors by random indexing, pooled, and a small network.

Each word has a fixed random vector. The vector that stands for its use is the sum of
its neighbours' random vectors over the training texts. A document is the mean of its
words' vectors, with its length and its share of different words. Two layers turn that
into a score, and a temperature, fitted on texts that the layers have not seen, makes
it a probability.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.llm.tables import read
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Runs of letters, of digits or of one kind of sign.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|([^\sA-Za-z0-9\x80-\xff])\1*")
#: Words share this many vectors by their hash, of so many numbers each.
WORDS, SIZE = 1 << 15, 32
REACH = 2


class Network(NamedTuple):
    """What scoring needs; its size is fixed."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float


def word_rows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The vector numbers of all words in a row, and each text's number of words."""
    words = [[m[0] for m in WORD.finditer(t)] if t else [] for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    return np.fromiter((crc32(w) for own in words for w in own), np.int64, sizes.sum()) % WORDS, sizes


def random_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for each word number."""
    return np.random.default_rng(0).choice([-1.0, 0.0, 1.0], (WORDS, SIZE), p=[0.1, 0.8, 0.1]).astype("<f4")


def neighbour_sums(texts: list[bytes | None], index: np.ndarray) -> np.ndarray:
    """For each word, the sum of the random vectors of the words near it."""
    rows, sizes = word_rows(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    sums = np.zeros((SIZE, WORDS))
    for gap in range(1, REACH + 1):
        near = owner[gap:] == owner[:-gap]
        left, right = rows[:-gap][near], rows[gap:][near]
        for i in range(SIZE):
            sums[i] += np.bincount(left, index[right, i], WORDS) + np.bincount(right, index[left, i], WORDS)
    return sums


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """The inputs of the network for each text."""
    rows, sizes = word_rows(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    sums = np.zeros((len(texts) + 1, SIZE))
    filled = np.flatnonzero(sizes)
    if len(filled):
        sums[filled] = np.add.reduceat(vectors[rows], (np.cumsum(sizes) - sizes)[filled], axis=0)
    different = np.bincount(np.unique(owner * WORDS + rows) // WORDS, minlength=len(texts))
    many = np.maximum(sizes, 1)
    means = sums[:-1] / many[:, None]
    return np.column_stack([means, np.linalg.norm(means, axis=1), np.log1p(sizes), different / many, np.log1p(different)]).astype("<f4")


def forward(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The activations of the first layer and the logit; the last row of each weight is its bias."""
    inner = np.maximum(x @ hidden[:-1] + hidden[-1], 0)
    return inner, inner @ output[:-1] + output[-1]


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_layers(x: np.ndarray, y: np.ndarray, width: int = 32, rounds: int = 60, rate: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Train both layers by Adam on the logarithmic loss."""
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, width)), rng.normal(0, width**-0.5, width + 1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            inner, logit = forward(x[rows], *weights)
            error = (probability(logit) - y[rows]) / len(rows)
            back = np.outer(error, weights[1][:-1]) * (inner > 0)
            slopes = [np.vstack([x[rows].T @ back, back.sum(0)]), np.append(inner.T @ error, error.sum())]
            step += 1
            for w, slope, m, s in zip(weights, slopes, means, squares):
                m += 0.1 * (slope + 1e-4 * w - m)
                s += 0.001 * (slope**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1]


def fit_temperature(logit: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits, at least 1, that makes probabilities fit labels best."""
    choices = np.geomspace(1, 10, 101)
    sign = np.where(y > 0, 1, -1)
    return float(min(choices, key=lambda t: np.logaddexp(0, -sign * logit / t).mean()))


def train_quality_network(examples: DataFrame, text_column: str = "text", label_column: str = "label") -> Network:
    """Fit word vectors, layers and temperature to labelled texts, whose number the caller bounds.

    Needs labels 0 and 1. Without examples of both, the network gives the share of
    label 1, smoothed, for every text.
    """
    examples = kept(examples.select(F.col(text_column).cast("binary").alias("text"), F.col(label_column).cast("double").alias("label")), "labelled_texts")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = random_vectors()
        total = sum((neighbour_sums(b.column(0).to_pylist(), index) for b in in_slices(batches)), np.zeros((SIZE, WORDS)))
        yield pa.RecordBatch.from_pydict({"at": list(range(SIZE)), "part": [row.astype("<f4").tobytes() for row in total]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, "<f4").astype(float) for part in rows["part"])
        return pd.DataFrame({"at": [rows["at"].iloc[0]], "part": [total.astype("<f4").tobytes()]})

    rows = examples.mapInArrow(sums, "at long, part binary").groupBy("at").applyInPandas(added, "at long, part binary").collect()
    vectors = np.zeros((WORDS, SIZE), "<f4")
    for at, part in rows:
        vectors[:, at] = np.frombuffer(part, "<f4")
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = pooled(batch.column(0).to_pylist(), vectors)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found], pa.binary()), batch.column(1)], ["x", "label"])

    data = examples.mapInArrow(inputs, "x binary, label double").orderBy("x").toPandas()
    y = data["label"].to_numpy(float)
    x = np.frombuffer(b"".join(data["x"]), "<f4").reshape(len(y), SIZE + 4).astype(float)
    if len(np.unique(y)) < 2:
        x, share = np.zeros((1, SIZE + 4)), (y.sum() + 1) / (len(y) + 2)
        return Network(vectors, x[0], x[0] + 1, np.zeros((SIZE + 5, 1)), np.array([0, np.log(share / (1 - share))]), 1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    apart = np.random.default_rng(1).random(len(y)) < 0.2
    hidden, output = fit_layers(x[~apart], y[~apart])
    temperature = fit_temperature(forward(x[apart], hidden, output)[1], y[apart]) if apart.any() else 1.0
    return Network(vectors, mean, scale, hidden, output, temperature)


def score_quality(docs: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of label 1, from its text alone.

    A null text counts as empty and is scored like one; repeated rows are scored
    each; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, mean, scale, hidden, output, temperature = shared.value
        for batch in in_slices(batches):
            x = (pooled(batch.column(1).to_pylist(), vectors) - mean) / scale
            scores = probability(forward(x, hidden, output)[1] / temperature)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables: str, max_examples: int = 20_000) -> DataFrame:
    """A quality score for every document, learnt from at most ``max_examples`` labelled ones."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    network = train_quality_network(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, network).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
