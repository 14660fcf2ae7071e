"""Files, row checks, refreshes and estimates."""

from pyspark.sql import functions as F

from pairsim.operators.pairs import filter_label, one_row_per_id, select_features
from pairsim.plans import features, profiling, training
from pairsim.sources.tables import PAIRS_SCHEMA


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_exported_features_come_back_typed(spark, tables, tmp_path):
    back = features.export_feature_table(spark, tables, f"{tmp_path}/csv")
    assert same(back, features.feature_table(spark, tables).select(*features.FEATURE_TABLE_COLUMNS))


def test_every_row_is_passed_or_quarantined_with_a_reason(spark, tables):
    pairs = spark.read.parquet(f"{tables}/question_pairs.parquet")
    got = profiling.validate_pairs(spark, tables)
    assert same(got.select("id"), pairs.select("id"))
    passed = got.where("reason is null")
    assert passed.count() == passed.select("id").distinct().count() == training.complete_pairs(spark, tables).count()
    assert {r.reason for r in got.select("reason").distinct().collect()} <= {None, "missing_text", "bad_label", "repeated_row"}


def test_overlap_counts_copies_once_for_a_hot_text_pair(spark, tmp_path):
    pairs = [(i, 1, 2, "Same text?" if i % 2 else "other", "other" if i % 2 else "same text", i % 3 == 0) for i in range(3000)]
    spark.createDataFrame([(*p[:5], int(p[5])) for p in pairs + pairs[:5]], PAIRS_SCHEMA).write.parquet(f"{tmp_path}/question_pairs.parquet")
    tests = [(i, "OTHER", "same text") for i in range(500)] + [(1000, None, "other"), (1001, "new", "other")]
    spark.createDataFrame(tests, "test_id long, question1 string, question2 string").write.parquet(f"{tmp_path}/test_pairs.parquet")
    got = profiling.train_test_overlap(spark, str(tmp_path)).collect()
    assert {(r.matches, r.positives) for r in got} == {(3000, 1000)} and len(got) == 500


def test_leakage_counts_test_pairs_with_trained_questions(spark):
    rows = [(0, 1, False, 10, 11), (0, 2, True, 11, 12), (0, 3, True, 13, 14), (1, 1, True, 10, 11), (1, 2, False, 20, 21), (0, 4, True, 10, 11)]
    got = training.question_leakage(spark.createDataFrame(rows, "split_id int, id long, is_test boolean, qid1 long, qid2 long"))
    assert sorted(map(tuple, got.collect())) == [(0, 3, 2), (1, 1, 0)]


def test_estimates_lie_near_the_exact_values(spark, tables):
    row = profiling.approx_unique_questions(spark, tables).first()
    pairs = spark.read.parquet(f"{tables}/question_pairs.parquet")
    exact = pairs.select(F.explode(F.array("qid1", "qid2"))).distinct().count()
    assert abs(row.estimate - exact) < 0.05 * exact and row.slots == 2 * pairs.count()
    middle = {r.feature: r.value for r in profiling.approx_feature_quantiles(spark, tables).where("q = 0.5").collect()}
    ranks = features.feature_table(spark, tables).agg(*[F.avg((F.col(f) <= v).cast("int")).alias(f) for f, v in middle.items()]).first()
    assert len(middle) == 22 and min(ranks) >= 0.49


def test_small_selections(spark, tables):
    table = features.feature_table(spark, tables)
    assert {r.is_duplicate for r in filter_label(table, 1).select("is_duplicate").distinct().collect()} == {1}
    group = next(iter(features.feat.FEATURE_GROUPS))
    assert select_features(table, group).columns == ["id", "is_duplicate", *features.feat.FEATURE_GROUPS[group]]
    assert one_row_per_id(table).count() == table.select("id").distinct().count()


def test_report_holds_the_extremes_of_lengths(spark, tables):
    report = profiling.feature_distribution_report(spark, tables).where("section = 'length_summary'").collect()
    summary = {r.feature: (r.min, r.max, r["mean"]) for r in profiling.length_summary(spark, tables).collect()}
    assert {r.feature: (r.lo, r.hi, r.value) for r in report} == summary
