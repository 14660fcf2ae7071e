"""Profiling and data-quality jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions import features as feat
from pairsim.operators import profile
from pairsim.operators.pairs import build_test_features, drop_incomplete, normalize_pairs, one_row_per_id, spread
from pairsim.operators.skew import repeat_rows
from pairsim.plans.features import feature_table, normalized_complete_pairs
from pairsim.sources import io
from pairsim.sources.tables import read_pairs, read_table, read_test_pairs
from pairsim.storage import cut_lineage, new_run_path
from pairsim.functions.text import is_missing_text
from pairsim.functions.vocab import MISSING_MARKERS

RAW_TABLES = ("question_pairs", "test_pairs", "pair_updates")
PAIR_COLUMNS = ("id", "qid1", "qid2", "question1", "question2", "is_duplicate")
LENGTH_FEATURES = ("q1_len", "q2_len", "q1_num_words", "q2_num_words")
CLASS_FEATURES = ("overlap_count", "total_num_words", "word_share")


def _union_all(frames) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(spark: SparkSession, tables: str) -> DataFrame:
    return _union_all([profile.table_shape(read_table(spark, tables, t), t) for t in RAW_TABLES])


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    return _union_all([profile.null_counts(read_table(spark, tables, t), t) for t in RAW_TABLES])


def duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    pairs = read_pairs(spark, tables)
    return profile.duplicate_rows(pairs, PAIR_COLUMNS, "all").unionByName(
        profile.duplicate_rows(pairs, PAIR_COLUMNS[1:], "no_id")
    )


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    complete = drop_incomplete(read_pairs(spark, tables)).select("is_duplicate")
    return profile.class_balance(complete)


def question_id_counts(spark: SparkSession, tables: str) -> DataFrame:
    complete = drop_incomplete(read_pairs(spark, tables)).select("qid1", "qid2")
    return profile.question_id_counts(complete)


def repeat_histogram(spark: SparkSession, tables: str, bins: int = 160) -> DataFrame:
    complete = drop_incomplete(read_pairs(spark, tables)).select("qid1", "qid2")
    return profile.equal_width_histogram(profile.id_occurrences(complete), "c", bins)


def _overlap_table(spark: SparkSession, tables: str) -> DataFrame:
    """Complete normalised pairs with the word-overlap features (no fuzzy work)."""
    df = normalized_complete_pairs(spark, tables)
    cols = feat.word_overlap_columns(F.col("question1"), F.col("question2"))
    return df.select("id", "is_duplicate", *[cols[c].alias(c) for c in feat.WORD_OVERLAP])


def length_summary(spark: SparkSession, tables: str) -> DataFrame:
    return profile.length_summary(_overlap_table(spark, tables), LENGTH_FEATURES)


def _overlap_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """The overlap features, materialised once for the multi-pass histogram and density jobs.

    Those jobs read their input for statistics and again for binning; the
    numeric table is far smaller than the texts it is computed from.
    """
    return cut_lineage(_overlap_table(spark, tables))


def feature_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return profile.auto_histogram(_overlap_numbers(spark, tables), LENGTH_FEATURES, rule="min_sturges_fd")


def class_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return profile.auto_histogram(
        _overlap_numbers(spark, tables), CLASS_FEATURES, by_label="is_duplicate", cap=50, rule="fd", density=True
    )


def class_density(spark: SparkSession, tables: str) -> DataFrame:
    return profile.class_density(_overlap_numbers(spark, tables), CLASS_FEATURES)


def feature_pair_grid(spark: SparkSession, tables: str) -> DataFrame:
    # Materialised once: the grid reads its input for ranges and again for binning.
    numbers = cut_lineage(feature_table(spark, tables).drop("question1", "question2"))
    return profile.feature_pair_grid(numbers, feat.FEATURE_GROUPS)


def feature_distribution_report(spark: SparkSession, tables: str) -> DataFrame:
    """All distribution outputs of the feature table in one long table.

    Sections: length summaries, length histograms, per-class histograms,
    per-class densities and the pairwise feature grids. Each row names its
    section, feature(s), label and bin or grid point, with a count or value.
    """
    # Every section reads the numeric features; they are materialised once
    # (the texts are left out) so that no section recomputes the fuzzy scores.
    feats = cut_lineage(feature_table(spark, tables).drop("question1", "question2"))
    overlap = feats.select("id", "is_duplicate", *feat.WORD_OVERLAP)
    summary = profile.length_summary(overlap, LENGTH_FEATURES).select(
        F.lit("length_summary").alias("section"),
        "feature",
        F.lit(None).cast("string").alias("feature_y"),
        F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("int").alias("bin_y"),
        F.col("min").cast("double").alias("lo"),
        F.col("max").cast("double").alias("hi"),
        F.col("mean").cast("double").alias("value"),
        F.lit(None).cast("long").alias("n"),
    )
    hist = profile.auto_histogram(overlap, LENGTH_FEATURES).select(
        F.lit("feature_histogram").alias("section"), "feature", F.lit(None).cast("string").alias("feature_y"),
        F.lit(None).cast("int").alias("label"), "bin", F.lit(None).cast("int").alias("bin_y"), "lo", "hi",
        F.lit(None).cast("double").alias("value"), "n",
    )
    chist = profile.auto_histogram(
        overlap, CLASS_FEATURES, by_label="is_duplicate", cap=50, rule="fd", density=True
    ).select(
        F.lit("class_histogram").alias("section"), "feature", F.lit(None).cast("string").alias("feature_y"),
        "label", "bin", F.lit(None).cast("int").alias("bin_y"), "lo", "hi", F.col("density").alias("value"),
        F.lit(None).cast("long").alias("n"),
    )
    dens = profile.class_density(overlap, CLASS_FEATURES).select(
        F.lit("class_density").alias("section"), "feature", F.lit(None).cast("string").alias("feature_y"),
        "label", F.col("point").alias("bin"), F.lit(None).cast("int").alias("bin_y"), F.col("x").alias("lo"),
        F.lit(None).cast("double").alias("hi"), F.col("density").alias("value"), F.lit(None).cast("long").alias("n"),
    )
    grid = profile.feature_pair_grid(feats, feat.FEATURE_GROUPS).select(
        F.lit("feature_pair_grid").alias("section"), F.col("fx").alias("feature"), F.col("fy").alias("feature_y"),
        "label", F.col("bin_x").alias("bin"), "bin_y", F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"), F.lit(None).cast("double").alias("value"), "n",
    )
    return _union_all([summary, hist, chist, dens, grid])


def preview_pairs(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct raw pairs by id (a top-k, not a full sort).

    Copies share an id, so the smallest distinct ids are found in the id column
    alone. Only their rows (a filter pushed into the scan) are then read whole.
    """
    pairs = read_pairs(spark, tables)
    first = [r[0] for r in pairs.select("id").distinct().orderBy("id").limit(n).collect()]
    return one_row_per_id(pairs.where(F.col("id").isin(first))).orderBy("id")


def profile_pair_table(spark: SparkSession, tables: str) -> DataFrame:
    """Shape, NULLs, repeated rows, labels and question ids of the raw pair table."""
    pairs = read_pairs(spark, tables)
    wide = pairs.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PAIR_COLUMNS],
        F.count_if(F.col("is_duplicate") == 0).alias("label_0"),
        F.count_if(F.col("is_duplicate") == 1).alias("label_1"),
        F.count_if(F.col("is_duplicate").isNull()).alias("label_null"),
    )
    dup = profile.duplicate_rows(pairs, PAIR_COLUMNS, "all").select(F.col("duplicates").alias("duplicate_rows"))
    ids = profile.question_id_counts(pairs.select("qid1", "qid2")).select("unique_questions", "repeated_questions")
    one = wide.crossJoin(dup).crossJoin(ids).withColumn("columns", F.lit(len(PAIR_COLUMNS)).cast("long"))
    metrics = ["rows", "columns", *[f"null_{c}" for c in PAIR_COLUMNS], "duplicate_rows",
               "label_0", "label_1", "label_null", "unique_questions", "repeated_questions"]
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in metrics])).alias("m")
    ).select("m.metric", "m.value")


def question_text_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Question ids that carry more than one distinct raw text."""
    pairs = read_pairs(spark, tables)
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("qid1").alias("qid"), F.col("question1").alias("text")),
                F.struct(F.col("qid2").alias("qid"), F.col("question2").alias("text")),
            )
        ).alias("s")
    ).select("s.qid", "s.text").where(F.col("text").isNotNull())
    per_text = sides.groupBy("qid", "text").agg(F.count(F.lit(1)).alias("cnt"))
    # Most frequent text first, then the smallest text in binary order.
    return (
        per_text.groupBy("qid")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.sum("cnt").cast("long").alias("slots"),
            F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("text").alias("text"))).alias("top"),
        )
        .where(F.col("texts") >= 2)
        .select("qid", "texts", "slots", F.col("top.text").alias("top_text"))
    )


def conflicting_pair_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Unordered question pairs labelled both 0 and 1 across pair rows."""
    pairs = one_row_per_id(read_pairs(spark, tables).select("id", "qid1", "qid2", "is_duplicate"))
    keyed = pairs.where(F.col("is_duplicate").isNotNull()).select(
        F.least("qid1", "qid2").alias("qid_a"), F.greatest("qid1", "qid2").alias("qid_b"), "is_duplicate"
    )
    return (
        keyed.groupBy("qid_a", "qid_b")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("is_duplicate").cast("long").alias("positives"))
        .where((F.col("positives") > 0) & (F.col("positives") < F.col("pairs")))
    )


def train_test_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Test pairs whose normalised texts equal a labelled pair's, in either order.

    Labelled pairs are counted per unordered pair of texts first, so each test pair
    meets one row at most, however often its texts were labelled.
    """
    texts = [F.least("question1", "question2").alias("text_a"), F.greatest("question1", "question2").alias("text_b")]
    labelled = normalize_pairs(spread(drop_incomplete(one_row_per_id(read_pairs(spark, tables)))))
    known = labelled.groupBy(*texts).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("is_duplicate") == 1).alias("positives")
    )
    test = normalize_pairs(spread(drop_incomplete(read_test_pairs(spark, tables)))).select("test_id", *texts)
    return test.join(known, ["text_a", "text_b"]).select("test_id", "matches", "positives")


def rank_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 22 features by how well each alone tells duplicates from other pairs."""
    return profile.rank_features(feature_table(spark, tables, distinct_ids=True), feat.FEATURES)


def train_test_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the unlabelled test pairs look like the labelled ones, feature by feature."""
    labelled = feature_table(spark, tables, distinct_ids=True)
    drift = profile.feature_drift(labelled, build_test_features(read_test_pairs(spark, tables)), feat.FEATURES)
    return drift.select("feature", F.col("left_mean").alias("train_mean"), F.col("right_mean").alias("test_mean"), "ks")


def approx_unique_questions(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct question ids (relative s.d. ``rsd``)."""
    ids = profile.question_ids(read_pairs(spark, tables).select("qid1", "qid2"))
    return ids.agg(
        F.approx_count_distinct("qid", rsd).cast("long").alias("estimate"), F.count(F.lit(1)).alias("slots")
    )


def approx_feature_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the 22 features with a rank error of about 1/accuracy."""
    feats = feature_table(spark, tables)
    qs = [0.25, 0.5, 0.75]
    wide = feats.agg(
        *[F.percentile_approx(F.col(f).cast("double"), qs, accuracy).alias(f) for f in feat.FEATURES]
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[i].alias("value"))
                    for f in feat.FEATURES
                    for i, q in enumerate(qs)
                ]
            )
        ).alias("r")
    ).select("r.feature", "r.q", "r.value")


def validate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Classify every raw pair row: passing (reason NULL) or the first failed rule.

    Rules in order: missing_text, bad_label, repeated_row (all but one copy of
    identical rows). Passing rows are written to a clean table and failing
    rows with their reason to a quarantine table; the job returns (id, reason)
    for every input row, read back from both.
    """
    pairs = read_pairs(spark, tables)
    copies = pairs.groupBy(*PAIR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    base = (
        F.when(is_missing_text("question1") | is_missing_text("question2"), F.lit("missing_text"))
        .when(F.col("is_duplicate").isNull() | ~F.col("is_duplicate").isin(0, 1), F.lit("bad_label"))
    )
    verdict = lambda reason, times: F.struct(reason.cast("string").alias("reason"), times.cast("long").alias("times"))
    n = F.col("copies")
    verdicts = F.when(base.isNotNull(), F.array(verdict(base, n))).otherwise(
        F.array(verdict(F.lit(None), F.lit(1)), verdict(F.lit("repeated_row"), n - 1))
    )
    classified = copies.select(*PAIR_COLUMNS, F.explode(verdicts).alias("v")).select(*PAIR_COLUMNS, "v.*").persist()
    root = new_run_path(spark, "validate_pairs")
    io.write_parquet(classified.where(F.col("reason").isNull()).drop("reason", "times"), f"{root}/clean")
    io.write_parquet(repeat_rows(classified.where(F.col("reason").isNotNull()), "times"), f"{root}/quarantine")
    classified.unpersist()
    clean = spark.read.parquet(f"{root}/clean").select("id", F.lit(None).cast("string").alias("reason"))
    quarantine = spark.read.parquet(f"{root}/quarantine").select("id", "reason")
    return clean.unionByName(quarantine)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Tests run each one and compare it with the Spark job above.

def _missing_sql(column: str) -> str:
    """SQL test for a text that is NULL, empty or a missing-value marker."""
    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)
    return f"({column} IS NULL OR {column} = '' OR {column} IN ({markers}))"


_COMPLETE_PAIRS_SQL = (
    "SELECT * FROM question_pairs WHERE id IS NOT NULL AND qid1 IS NOT NULL AND qid2 IS NOT NULL"
    f" AND is_duplicate IS NOT NULL AND NOT {_missing_sql('question1')} AND NOT {_missing_sql('question2')}"
)

TABLE_SHAPE_SQL = """
SELECT 'question_pairs' AS table_name, count(*) AS rows, 6 AS columns FROM question_pairs
UNION ALL SELECT 'test_pairs', count(*), 3 FROM test_pairs
UNION ALL SELECT 'pair_updates', count(*), 10 FROM pair_updates
"""

_TABLE_COLUMNS = {
    "question_pairs": (("id", False), ("qid1", False), ("qid2", False), ("question1", True),
                       ("question2", True), ("is_duplicate", False)),
    "test_pairs": (("test_id", False), ("question1", True), ("question2", True)),
    "pair_updates": (("change_id", False), ("id", False), ("op", True), ("qid1", False), ("qid2", False),
                     ("question1", True), ("question2", True), ("is_duplicate", False),
                     ("changed_at", False), ("received_at", False)),
}

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_missing_sql(c) if text else c + ' IS NULL'}) AS missing FROM {t}"
    for t, cols in _TABLE_COLUMNS.items()
    for c, text in cols
)

DUPLICATE_ROWS_SQL = """
SELECT 'all' AS column_set, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM question_pairs) d) AS duplicates
FROM question_pairs
UNION ALL
SELECT 'no_id', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT qid1, qid2, question1, question2, is_duplicate
                                         FROM question_pairs) d)
FROM question_pairs
"""

CLASS_BALANCE_SQL = f"""
WITH g AS (SELECT is_duplicate, count(*) AS pairs FROM ({_COMPLETE_PAIRS_SQL}) c GROUP BY is_duplicate)
SELECT is_duplicate, pairs, 100.0 * pairs / sum(pairs) OVER () AS pct FROM g ORDER BY pairs DESC
"""

QUESTION_ID_COUNTS_SQL = f"""
WITH c AS ({_COMPLETE_PAIRS_SQL}),
bag AS (SELECT qid1 AS qid FROM c UNION ALL SELECT qid2 FROM c),
g AS (SELECT qid, count(*) AS n FROM bag GROUP BY qid)
SELECT (SELECT count(*) FROM bag) AS slots, count(*) AS unique_questions,
       count(*) FILTER (WHERE n > 1) AS repeated_questions, max(n) AS max_occurrences
FROM g
"""

PREVIEW_PAIRS_SQL = "SELECT DISTINCT * FROM question_pairs ORDER BY id LIMIT 5"

PAIR_TABLE_PROFILE_SQL = """
WITH p AS (SELECT * FROM question_pairs),
bag AS (SELECT qid1 AS qid FROM p UNION ALL SELECT qid2 FROM p),
g AS (SELECT qid, count(*) AS n FROM bag GROUP BY qid)
SELECT 'rows' AS metric, count(*) AS value FROM p
UNION ALL SELECT 'columns', 6
UNION ALL SELECT 'null_id', count(*) FILTER (WHERE id IS NULL) FROM p
UNION ALL SELECT 'null_qid1', count(*) FILTER (WHERE qid1 IS NULL) FROM p
UNION ALL SELECT 'null_qid2', count(*) FILTER (WHERE qid2 IS NULL) FROM p
UNION ALL SELECT 'null_question1', count(*) FILTER (WHERE question1 IS NULL) FROM p
UNION ALL SELECT 'null_question2', count(*) FILTER (WHERE question2 IS NULL) FROM p
UNION ALL SELECT 'null_is_duplicate', count(*) FILTER (WHERE is_duplicate IS NULL) FROM p
UNION ALL SELECT 'duplicate_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p) d) FROM p
UNION ALL SELECT 'label_0', count(*) FILTER (WHERE is_duplicate = 0) FROM p
UNION ALL SELECT 'label_1', count(*) FILTER (WHERE is_duplicate = 1) FROM p
UNION ALL SELECT 'label_null', count(*) FILTER (WHERE is_duplicate IS NULL) FROM p
UNION ALL SELECT 'unique_questions', count(*) FROM g
UNION ALL SELECT 'repeated_questions', count(*) FILTER (WHERE n > 1) FROM g
"""

QUESTION_TEXT_CONFLICTS_SQL = """
WITH slots AS (
  SELECT qid1 AS qid, question1 AS text FROM question_pairs
  UNION ALL SELECT qid2, question2 FROM question_pairs
),
t AS (SELECT qid, text, count(*) AS n FROM slots WHERE text IS NOT NULL GROUP BY qid, text)
SELECT qid, count(*) AS texts, CAST(sum(n) AS BIGINT) AS slots, arg_min(text, (-n, text)) AS top_text
FROM t GROUP BY qid HAVING count(*) >= 2
"""

CONFLICTING_PAIR_LABELS_SQL = """
WITH p AS (SELECT DISTINCT id, qid1, qid2, is_duplicate FROM question_pairs WHERE is_duplicate IS NOT NULL)
SELECT least(qid1, qid2) AS qid_a, greatest(qid1, qid2) AS qid_b, count(*) AS pairs,
       CAST(sum(is_duplicate) AS BIGINT) AS positives
FROM p GROUP BY 1, 2 HAVING min(is_duplicate) = 0 AND max(is_duplicate) = 1
"""
