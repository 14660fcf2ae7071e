"""Rules that reject documents: too short, too repetitive, or unlike their language.

The last rule holds a document's perplexity under a model of its own language against
a lower and an upper limit, which come from all documents of that language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.llm.ngrams import ORDER, Costs, ascending, count_grams, hashed, language_models, mean_bits, views, with_rare_grams
from pairsim.llm.tables import read, with_key
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

BLANKS, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The log perplexity of a text's characters, and that of their shapes.
BITS = ("bits", "shape_bits")


def repeated_words(docs: list[list[bytes]]) -> np.ndarray:
    """For each document, its words in runs of three that it has twice or more."""
    sizes = np.array([len(d) for d in docs], np.int64)
    owner = np.repeat(np.arange(len(docs)), sizes)
    words = np.fromiter((hash(w) for d in docs for w in d), np.int64, len(owner)).view(np.uint64)
    if len(words) < 3:
        return np.zeros(len(docs), np.int64)
    runs = owner[2:].astype(np.uint64)
    for i in range(3):
        runs = (runs + words[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    inside = np.flatnonzero(owner[2:] == owner[:-2])
    _, which, times = np.unique(runs[inside], return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    marked = np.zeros(len(words), bool)
    for i in range(3):
        marked[again + i] = True
    return np.bincount(owner[marked], minlength=len(docs))


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts that the rules need, for each text."""
    docs = [t.split() for t in texts]
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    return {
        "n_words": np.array([len(d) for d in docs], np.int64),
        "word_chars": np.array([len(t.translate(None, BLANKS).decode()) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(own) - len(set(own)) for own in lines], np.int64),
        "n_repeat_words": repeated_words(docs),
    }


def rare_costs(found: pa.Array, name: str) -> Costs:
    """The n-grams of one model that only some texts have, from lists of (language, gram, bits), in one sorted array."""
    names, spelled, bits = found.flatten().flatten()
    own = pc.equal(names, name)
    spelled, bits = spelled.filter(own), bits.filter(own)
    points = np.frombuffer("".join(spelled.to_pylist()).encode("utf-32-le"), "<u4")
    return ascending(hashed(points, np.arange(len(spelled)) * ORDER), bits.to_numpy(zero_copy_only=False))


def judge_quality(
    docs: DataFrame,
    least_words: int = 50,
    most_repeated: int = 50,
    reach: float = 4.0,
    least_range: float = 0.01,
    held_grams: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """One row per document: its id, counts, ``bits`` and ``shape_bits`` (log perplexities), ``base_failed`` and ``kept``.

    A document fails with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated runs of three. Others are rejected
    if their bits per character, by either model, lie more than ``reach`` interquartile ranges outside
    the middle half of the different texts of their language that pass; however alike
    those are, a range counts as ``least_range`` of their upper quartile or more. Null
    texts have no words and fail; null languages count as one of their own; repeated
    rows are judged each; an empty table gives no rows; other columns are left out.
    Workers hold up to ``held_grams`` n-grams of all languages; it doesn't change results.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), F.coalesce(language_column, F.lit("")).alias("language"), F.xxhash64(text_column).alias("text_hash"))
    models, others = language_models(count_grams(rows), held_grams)
    shared = spark.sparkContext.broadcast(models)
    texts = rows if others is None else with_rare_grams(rows, models, others)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            names, bits = np.array(batch.column(2).to_pylist(), object), np.zeros((2, len(texts)))
            for language in set(names):
                own = np.flatnonzero(names == language)
                for row, (name, view) in zip(bits, views([texts[i] for i in own], language)):
                    costs = [shared.value[name]] if name in shared.value else []
                    if batch.num_columns > 4:
                        costs.append(rare_costs(batch.column(4).take(pa.array(own)), name))
                    row[own] = mean_bits(view, costs)
            found = measure(texts)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 2, 3)), *map(pa.array, found.values()), *map(pa.array, bits)], ["id", "language", "text_hash", *found, *BITS])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, language string, text_hash long, {', '.join(f'{c} long' for c in COUNTS)}, {', '.join(f'{c} double' for c in BITS)}"
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scored = kept(texts.mapInArrow(score, fields).withColumn("base_failed", failed), "document_scores")
    # Copies count once: many of one text would draw both quartiles to its own value.
    texts = scored.where(~F.col("base_failed")).groupBy("language", "text_hash").agg(*[F.min(c).alias(c) for c in BITS])
    bands = texts.groupBy(F.col("language").alias("of")).agg(*[F.percentile_approx(c, [0.25, 0.75], 10_000).alias(f"{c}_quarters") for c in BITS])
    passed = ~F.col("base_failed")
    for c in BITS:
        lower, upper = F.col(f"{c}_quarters")[0], F.col(f"{c}_quarters")[1]
        margin = reach * F.greatest(upper - lower, least_range * upper)
        passed &= F.col(c).between(lower - margin, upper + margin)
    # One row per language.
    return scored.join(F.broadcast(bands), F.col("language") == F.col("of"), "left").select(
        F.col("id").alias(id_column), *COUNTS, *BITS, "base_failed", F.coalesce(passed, F.lit(False)).alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    keyed = with_key(docs, "lang")
    good = judge_quality(keyed, id_column="_key").where("kept").select("_key").distinct()
    return keyed.join(good, "_key", "left_semi").drop("_key")


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return judge_quality(read(spark, tables, "documents")).select("doc_id", *COUNTS, "base_failed", "kept", "bits")
