"""Feature jobs over a table folder: normalised texts and pair features.

Each function takes a SparkSession and the folder holding the raw tables and
returns a DataFrame; none of them collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions import features as feat
from pairsim.functions.markup import strip_markup
from pairsim.functions.text import normalize_text, ws_tokens
from pairsim.functions.vocab import STOP_WORDS
from pairsim.operators.pairs import (
    build_features,
    build_test_features,
    drop_incomplete,
    normalize_pairs,
    one_row_per_id,
    spread,
)
from pairsim.sources import io
from pairsim.sources.tables import read_pairs, read_table, read_test_pairs
from pairsim.storage import new_run_path

FEATURE_TABLE_COLUMNS = (
    "id",
    "qid1",
    "qid2",
    "question1",
    "question2",
    "is_duplicate",
    *feat.FEATURES,
)


def feature_table(spark: SparkSession, tables: str, distinct_ids: bool = False) -> DataFrame:
    """The feature table, computed lazily (not written).

    With ``distinct_ids`` repeated pair rows are reduced to one per id before
    any feature work, which also saves the fuzzy scoring of the copies.
    """
    pairs = read_pairs(spark, tables)
    if distinct_ids:
        pairs = one_row_per_id(pairs)
    return build_features(pairs)


def normalized_complete_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Complete pairs with normalised texts, repeated rows kept."""
    return normalize_pairs(spread(drop_incomplete(read_pairs(spark, tables))))


def build_pair_features(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the 28-column feature table and return it read back.

    At a given ``path`` the new table takes the place of the earlier one: readers
    follow ``io.latest_version``. Earlier versions stay until someone removes them.
    """
    path = path or new_run_path(spark, "feature_table")
    io.write_parquet(feature_table(spark, tables), io.new_version(path))
    return spark.read.parquet(io.latest_version(spark, path))


def test_pair_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 22 features of every unlabelled test pair with both texts present."""
    return build_test_features(read_test_pairs(spark, tables))


def normalize_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Both texts of every raw pair normalised; NULL stays NULL, markers are text."""
    pairs = read_pairs(spark, tables).select("id", "question1", "question2")
    return normalize_pairs(spread(pairs))


def word_overlap_features(spark: SparkSession, tables: str) -> DataFrame:
    df = normalized_complete_pairs(spark, tables)
    cols = feat.word_overlap_columns(F.col("question1"), F.col("question2"))
    return df.select("id", *[cols[c].alias(c) for c in feat.WORD_OVERLAP])


def token_ratio_features(spark: SparkSession, tables: str) -> DataFrame:
    df = normalized_complete_pairs(spark, tables).select(
        "id", ws_tokens(F.col("question1")).alias("t1"), ws_tokens(F.col("question2")).alias("t2")
    )
    cols = feat.token_ratio_columns(F.col("t1"), F.col("t2"), STOP_WORDS)
    return df.select("id", *[cols[c].alias(c) for c in feat.TOKEN_RATIOS])


def length_features(spark: SparkSession, tables: str) -> DataFrame:
    df = normalized_complete_pairs(spark, tables).select(
        "id", ws_tokens(F.col("question1")).alias("t1"), ws_tokens(F.col("question2")).alias("t2")
    )
    cols = feat.length_columns(F.col("t1"), F.col("t2"))
    return df.select("id", *[cols[c].alias(c) for c in feat.LENGTHS])


def fuzzy_scores(spark: SparkSession, tables: str) -> DataFrame:
    from pairsim.functions.fuzzy import fuzzy_scores as scores

    df = normalized_complete_pairs(spark, tables)
    fz = df.select("id", scores(F.col("question1"), F.col("question2")).alias("fz"))
    return fz.select("id", *[F.col("fz")[c].alias(c) for c in feat.FUZZY])


def longest_common_substring_ratio(spark: SparkSession, tables: str) -> DataFrame:
    df = normalized_complete_pairs(spark, tables)
    return df.select(
        "id", feat.longest_substr_ratio(F.col("question1"), F.col("question2")).alias("longest_substr_ratio")
    )


def bigram_overlap(spark: SparkSession, tables: str) -> DataFrame:
    df = normalized_complete_pairs(spark, tables).select(
        "id",
        feat.bigrams(ws_tokens(F.col("question1"))).alias("bigrams1"),
        feat.bigrams(ws_tokens(F.col("question2"))).alias("bigrams2"),
    )
    return df.withColumn("shared_bigrams", F.size(F.array_intersect("bigrams1", "bigrams2")))


def jaccard_similarity(spark: SparkSession, tables: str) -> DataFrame:
    df = normalized_complete_pairs(spark, tables)
    t1, t2 = ws_tokens(F.col("question1")), ws_tokens(F.col("question2"))
    return df.select("id", feat.jaccard_sim(t1, t2, STOP_WORDS).alias("jaccard_sim"))


def question_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens, content words and stop words of each distinct (qid, normalised text)."""
    df = normalized_complete_pairs(spark, tables)
    sides = df.select(
        F.explode(
            F.array(
                F.struct(F.col("qid1").alias("qid"), F.col("question1").alias("text")),
                F.struct(F.col("qid2").alias("qid"), F.col("question2").alias("text")),
            )
        ).alias("s")
    ).select("s.qid", "s.text")
    # distinct() aggregates map-side first, so a hot question ships one row
    # per map task rather than one per pair.
    distinct = sides.distinct()
    stops = STOP_WORDS
    tokens = ws_tokens(F.col("text"))
    return distinct.select(
        "qid",
        "text",
        tokens.alias("tokens"),
        F.array_sort(feat.content_words(tokens, stops)).alias("words"),
        F.array_sort(feat.stop_words_in(tokens, stops)).alias("stops"),
    )


def normalize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The question normalisation applied to whole document texts."""
    docs = spread(read_table(spark, tables, "documents").select("doc_id", "text"))
    norm = docs.select("doc_id", normalize_text("text").alias("text_norm"))
    return norm.withColumn(
        "n_tokens",
        F.when(F.col("text_norm").isNull(), F.lit(None).cast("int")).otherwise(
            F.size(ws_tokens(F.col("text_norm")))
        ),
    )


def strip_markup_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of each raw web page."""
    pages = spread(read_table(spark, tables, "pages").select("page_id", "html"))
    return pages.select("page_id", strip_markup(F.col("html")).alias("text"))


def word_share_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Number of pairs and mean word share per label over the complete pairs."""
    df = normalized_complete_pairs(spark, tables)
    share = feat.word_overlap_columns(F.col("question1"), F.col("question2"))["word_share"]
    return (
        df.select("is_duplicate", share.alias("word_share"))
        .groupBy("is_duplicate")
        .agg(F.count(F.lit(1)).alias("pairs"), F.avg("word_share").alias("mean_word_share"))
    )


def export_feature_table(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the 28-column feature table as a headed CSV and read it back typed.

    Normalised texts that are empty come back as empty strings, so no row is
    lost on the way to training or projection.
    """
    feats = feature_table(spark, tables).select(*FEATURE_TABLE_COLUMNS)
    path = path or new_run_path(spark, "feature_csv")
    io.write_csv(feats, io.new_version(path))
    return io.read_csv(spark, io.latest_version(spark, path), feats.schema, markers_as_null=False, empty_as_null=False)
