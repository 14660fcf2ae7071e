"""Sampling, splitting, nearest-neighbour and classifier jobs over a table folder.

Training data is the feature table with repeated pair ids counted once. It is
checkpointed once per job, so every fit of a multi-model run reads the same
materialised rows instead of recomputing text features.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions import features as feat
from pairsim.functions.fuzzy import fuzzy_scores
from pairsim.operators import metrics, models, projection, sampling
from pairsim.operators.graph import neighbor_graph
from pairsim.operators.neighbors import feature_array, knn_join, knn_votes, lsh_knn_join
from pairsim.operators.pairs import build_features, build_test_features, drop_incomplete, markers_to_null, one_row_per_id
from pairsim.plans.features import feature_table, normalized_complete_pairs
from pairsim.plans.questions import grouped_splits
from pairsim.sources.tables import read_pairs, read_table, read_test_pairs
from pairsim.storage import cut_lineage, kept, new_run_path

FEATURES = feat.FEATURES
SPLIT_SEED = 0
SAMPLE_SEED = 2
SAMPLE_SIZE = 8000


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows, one per pair id, with ``label`` = is_duplicate; checkpointed."""
    rows = feature_table(spark, tables, distinct_ids=True).withColumn("label", F.col("is_duplicate"))
    return cut_lineage(rows)


def sample_fraction(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Exactly floor(n * fraction) raw pair rows, seeded, before any cleaning."""
    return sampling.sample_fraction(read_pairs(spark, tables), fraction, seed)


def complete_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """The pairs that have feature rows, one per pair id, with their raw texts."""
    return drop_incomplete(one_row_per_id(read_pairs(spark, tables)))


def sampled_pairs(spark: SparkSession, tables: str, size: int, seed: int) -> DataFrame:
    """A sample of the complete pairs; it depends on ids alone, so no feature is computed for other pairs."""
    return sampling.exact_sample(complete_pairs(spark, tables), size, seed)


def sample_rows(spark: SparkSession, tables: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of min(size, n) feature rows, one per pair id."""
    return build_features(sampled_pairs(spark, tables, size, seed))


def stratified_splits(spark: SparkSession, tables: str, n_splits: int = 5, test_share: float = 0.2,
                      seed: int = SPLIT_SEED) -> DataFrame:
    # Splits need only ids and labels, so no text feature is computed.
    rows = complete_pairs(spark, tables).select("id", "is_duplicate")
    return sampling.stratified_splits(rows, n_splits, test_share, seed)


def split_question_leakage(spark: SparkSession, tables: str) -> DataFrame:
    """Per split: test rows, and test rows sharing a question id with that split's training rows."""
    complete = complete_pairs(spark, tables)
    splits = sampling.stratified_splits(complete.select("id", "is_duplicate"), 5, 0.2, SPLIT_SEED)
    return question_leakage(splits.join(complete.select("id", "qid1", "qid2"), "id"))


def question_leakage(rows: DataFrame) -> DataFrame:
    """Leaked test rows per split of (split_id, id, is_test, qid1, qid2).

    Pairs are first grouped by their two questions, then each question learns once
    per split whether training rows hold it; a question with very many pairs
    is one row in that lookup, whatever their number.
    """
    rows = cut_lineage(rows)
    kinds = rows.where("is_test").groupBy("split_id", "qid1", "qid2").agg(F.count(F.lit(1)).alias("n"))
    trained = rows.where(~F.col("is_test")).select("split_id", F.explode(F.array("qid1", "qid2")).alias("qid")).distinct()
    for side in ("qid1", "qid2"):
        seen = trained.select("split_id", F.col("qid").alias(side), F.lit(True).alias(f"seen_{side}"))
        kinds = kinds.join(seen, ["split_id", side], "left")
    leaked = F.coalesce("seen_qid1", "seen_qid2", F.lit(False))
    return kinds.groupBy("split_id").agg(
        F.sum("n").alias("test_rows"), F.sum(F.when(leaked, F.col("n")).otherwise(0)).alias("leaked_rows")
    )


def minmax_scale(df: DataFrame, columns, key: str = "id", keep=()) -> DataFrame:
    """Scale columns to [0, 1] by their min and max; a constant column becomes 0."""
    return projection.minmax_columns(df, columns).select(key, *keep, *columns)


def minmax_scale_features(spark: SparkSession, tables: str) -> DataFrame:
    # The scaling reads its input twice (min/max, then the rows), so the
    # projected feature rows are materialised once instead of scored twice.
    rows = cut_lineage(feature_table(spark, tables, distinct_ids=True).select("id", *feat.PROJECTION_FEATURES))
    return minmax_scale(rows, feat.PROJECTION_FEATURES)


def binary_metrics(spark: SparkSession, tables: str, threshold: int = 80) -> DataFrame:
    """Metrics of the rule 'token_set_ratio >= threshold' against is_duplicate."""
    pairs = normalized_complete_pairs(spark, tables)
    score = fuzzy_scores(F.col("question1"), F.col("question2"), names=("token_set_ratio",))["token_set_ratio"]
    pred = pairs.select(F.col("is_duplicate").alias("label"), (score >= threshold).cast("int").alias("prediction"))
    return metrics.binary_metrics(pred).select("tp", "fp", "fn", "tn", "error", "accuracy", "precision", "recall", "f1")


def _test_rows(spark: SparkSession, tables: str) -> DataFrame:
    return build_test_features(read_test_pairs(spark, tables))


def knn_neighbors(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k labelled pairs nearest to each test pair in the unscaled 22-feature space."""
    refs = training_rows(spark, tables).select("id", feature_array(FEATURES).alias("x"))
    queries = _test_rows(spark, tables).select("test_id", feature_array(FEATURES).alias("x"))
    return knn_join(queries, refs, k, "test_id", "id")


def knn_neighbors_scaled(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k nearest labelled pairs when every feature spans [0, 1] over the labelled pairs."""
    refs, queries = training_rows(spark, tables), _test_rows(spark, tables)
    spans = refs.agg(*[F.struct(F.min(f).cast("double"), F.max(f).cast("double")).alias(f) for f in FEATURES]).first()
    if spans[0][0] is None:
        spans = {f: (0.0, 0.0) for f in FEATURES}

    def scaled(f: str):
        low, high = spans[f]
        return F.lit(0.0) if high == low else (F.col(f) - F.lit(low)) / F.lit(high - low)

    x = F.array(*[scaled(f) for f in FEATURES]).alias("x")
    return knn_join(queries.select("test_id", x), refs.select("id", x), k, "test_id", "id", decimals=9)


def approx_knn_lsh(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Approximate k nearest labelled pairs per test pair, by random-projection LSH.

    Same inputs and output as ``knn_neighbors``; distances are exact, the
    neighbour lists may miss a few true neighbours (about 95% recall on the
    22 unscaled features) at a small fraction of the exact search's work.
    """
    refs = training_rows(spark, tables).select("id", feature_array(FEATURES).alias("x"))
    queries = cut_lineage(_test_rows(spark, tables).select("test_id", feature_array(FEATURES).alias("x")))
    return lsh_knn_join(queries, refs, k, "test_id", "id", dim=len(FEATURES))


def knn_classify(spark: SparkSession, tables: str) -> DataFrame:
    rows = training_rows(spark, tables)
    refs = rows.select("id", "label", feature_array(FEATURES).alias("x"))
    queries = _test_rows(spark, tables).select("test_id", feature_array(FEATURES).alias("x"))
    nn = knn_join(queries, refs, 10, "test_id", "id")
    return knn_votes(nn, refs, "test_id", "id", "label").select("test_id", "k", "votes", "prediction")


def _embedding_rows(spark: SparkSession, tables: str) -> DataFrame:
    emb = read_table(spark, tables, "embeddings")
    ok = emb.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda v: v.isNotNull()))
    return ok.select("vec_id", "label", F.transform("embedding", lambda v: v.cast("double")).alias("x"))


def knn_embeddings(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k nearest other embeddings of every stored embedding."""
    rows = cut_lineage(_embedding_rows(spark, tables))
    return knn_join(rows, rows, k, "vec_id", "vec_id", exclude_self=True)


def approx_knn_embeddings(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Nearly all of the k nearest other embeddings of every stored embedding.

    Same output as ``knn_embeddings``. The work for each embedding stays the same
    however many others lie close to it, so this is the one to use on large tables.
    """
    graph = neighbor_graph(_embedding_rows(spark, tables).select(F.col("vec_id").alias("id"), "x"), k)
    near = graph.select(F.col("id").alias("vec_id"), F.posexplode("near").alias("place", "e"))
    return near.select("vec_id", (F.col("place") + 1).alias("rank"), F.col("e.near").alias("neighbor_id"), "e.distance")


# ----------------------------------------------------------------------------
# The six-model comparison


def _rbf_svm(train: DataFrame, n_train: int):
    return models.rbf_svm(FEATURES, n_train, models.rbf_gamma(train, FEATURES), models.kernel_landmarks(train, FEATURES))


def _spark_pipelines(train: DataFrame, n_train: int) -> dict:
    return {
        "SVM-Linear": models.linear_svm(FEATURES, n_train),
        "SVM-RBF": _rbf_svm(train, n_train),
        "RandomForest": models.random_forest(FEATURES),
    }


def _fit(pipe, name: str, train: DataFrame) -> PipelineModel:
    return models.fit_forest(pipe, train) if name == "RandomForest" else pipe.fit(train)


def _load(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def _neighbor_predictions(queries: DataFrame, refs: DataFrame, ks=(1, 5, 10)) -> DataFrame:
    """(split_id, Model, id, prediction) of the kNN models, by one search for the largest k."""
    nn = knn_join(queries, refs, max(ks), "id", "id", within="split_id")
    votes = knn_votes(nn, refs, "id", "id", "label", ks=ks, within="split_id")
    return votes.select("split_id", F.concat(F.lit("KNN-"), F.col("k").cast("string")).alias("Model"), "id", "prediction")


def saved_predictions(spark: SparkSession, root: str, test: DataFrame, splits) -> DataFrame:
    """Predictions for (split_id, id, features) by the models saved under ``root``, each loaded from its own path."""
    x = feature_array(FEATURES).alias("x")
    outputs = []
    for s in splits:
        own = test.where(F.col("split_id") == s)
        for name in models.MODEL_NAMES:
            path = f"{root}/split={s}/{name}"
            if name in models.KNN_KS:
                refs = spark.read.parquet(path).withColumn("split_id", F.lit(s))
                outputs.append(_neighbor_predictions(own.select("split_id", "id", x), refs, (models.KNN_KS[name],)))
            else:
                scored = models.predictions(_load(spark, path), own)
                outputs.append(scored.select(F.lit(s).alias("split_id"), F.lit(name).alias("Model"), "id", "prediction"))
    return reduce(DataFrame.unionByName, outputs)


def evaluate_models(rows: DataFrame, splits: DataFrame, model_root: str | None = None, reload: bool = False,
                    split_ids=None, workers: int = 6) -> DataFrame:
    """Held-out predictions of all six models on each split: (split_id, Model, id, label, prediction).

    The three Spark models of every split are fitted as independent
    distributed jobs, submitted concurrently from a few driver threads. With
    ``model_root`` all six are saved under their own path per split, and with
    ``reload`` the held-out rows are scored by the models loaded back. Otherwise
    the kNN models of all splits are answered by one search restricted to
    each split's training rows.
    """
    spark = rows.sparkSession
    data = cut_lineage(splits.select("split_id", "id", "is_test").join(rows, "id"))
    ids = sorted(split_ids if split_ids is not None else [r[0] for r in data.select("split_id").distinct().collect()])
    test = data.where("is_test")
    x = feature_array(FEATURES).alias("x")
    refs = data.where(~F.col("is_test")).select("split_id", "id", "label", x)
    tasks, trains = [], []
    for s in ids:
        train = models.fit_partitions(data.where((F.col("split_id") == s) & ~F.col("is_test"))).persist()
        trains.append(train)
        tasks += [(s, name, pipe, train) for name, pipe in _spark_pipelines(train, train.count()).items()]
        if model_root:
            for name in models.KNN_KS:
                refs.where(F.col("split_id") == s).drop("split_id").write.parquet(f"{model_root}/split={s}/{name}")

    def fit_one(task):
        s, name, pipe, train = task
        model = _fit(pipe, name, train)
        if model_root:
            model.write().save(f"{model_root}/split={s}/{name}")
        return s, name, model

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
            fitted = list(pool.map(fit_one, tasks))
    finally:
        for train in trains:
            train.unpersist()
    if model_root and reload:
        pred = saved_predictions(spark, model_root, test, ids)
    else:
        outputs = [
            models.predictions(model, test.where(F.col("split_id") == s)).select(
                F.lit(s).alias("split_id"), F.lit(name).alias("Model"), "id", "prediction"
            )
            for s, name, model in fitted
        ]
        pred = reduce(DataFrame.unionByName, [*outputs, _neighbor_predictions(test.select("split_id", "id", x), refs)])
    return cut_lineage(pred.join(test.select("split_id", "id", "label"), ["split_id", "id"]))


def _metric_table(pred: DataFrame, group_cols) -> DataFrame:
    return metrics.binary_metrics(pred, group_cols)


def evaluate_splits(spark: SparkSession, tables: str) -> DataFrame:
    """All five metrics per split and model, fitted on every split's training rows."""
    rows = training_rows(spark, tables)
    splits = sampling.stratified_splits(rows.select("id", "is_duplicate"), 5, 0.2, SPLIT_SEED)
    pred = evaluate_models(rows, splits, new_run_path(spark, "evaluate_splits"))
    return _metric_table(pred, ["split_id", "Model"]).select(
        F.col("split_id").cast("int"), "Model", "error", "accuracy", "precision", "recall", "f1"
    )


def _report(m: DataFrame) -> DataFrame:
    return m.select(
        "Model",
        F.col("error").alias("Error"),
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1_Score"),
    )


def compare_classifiers(spark: SparkSession, tables: str, size: int = SAMPLE_SIZE) -> DataFrame:
    """Mean held-out metrics per model over five stratified splits of a seeded sample."""
    sample = build_features(sampled_pairs(spark, tables, size, SAMPLE_SEED))
    rows = cut_lineage(sample.withColumn("label", F.col("is_duplicate")))
    splits = sampling.stratified_splits(rows.select("id", "is_duplicate"), 5, 0.2, SPLIT_SEED)
    pred = evaluate_models(rows, splits, new_run_path(spark, "compare_classifiers"))
    per_split = _metric_table(pred, ["split_id", "Model"])
    means = per_split.groupBy("Model").agg(
        *[F.avg(c).alias(c) for c in ("error", "accuracy", "precision", "recall", "f1")]
    )
    return _report(means)


def _split0(spark: SparkSession, tables: str):
    rows = training_rows(spark, tables)
    splits = sampling.stratified_splits(rows.select("id", "is_duplicate"), 5, 0.2, SPLIT_SEED, only=[0])
    return rows, splits


def predict_all_models(spark: SparkSession, tables: str) -> DataFrame:
    rows, splits = _split0(spark, tables)
    pred = evaluate_models(rows, splits, split_ids=[0])
    return pred.select("id", "Model", "label", "prediction")


def model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out metrics of the six models of split 0, scored by models loaded back from storage."""
    rows, splits = _split0(spark, tables)
    pred = evaluate_models(rows, splits, new_run_path(spark, "model_report"), reload=True, split_ids=[0])
    return _report(_metric_table(pred, ["Model"]))


def _single_model(spark: SparkSession, tables: str, name: str) -> DataFrame:
    rows, splits = _split0(spark, tables)
    data = cut_lineage(splits.select("id", "is_test").join(rows, "id"))
    test = data.where(F.col("is_test"))
    train = models.fit_partitions(data.where(~F.col("is_test"))).persist()
    n_train, n_test = train.count(), test.count()
    if name == "SVM-Linear":
        pipe = models.linear_svm(FEATURES, n_train)
    elif name == "SVM-RBF":
        pipe = _rbf_svm(train, n_train)
    else:
        pipe = models.random_forest(FEATURES)
    model = _fit(pipe, name, train)
    train.unpersist()
    model.write().save(new_run_path(spark, name))
    pred = models.predictions(model, test).join(test.select("id", "label"), "id")
    m = metrics.binary_metrics(pred)
    return m.select(
        F.lit(name).alias("Model"),
        F.lit(n_train).cast("long").alias("train_rows"),
        F.lit(n_test).cast("long").alias("test_rows"),
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def linear_svm(spark: SparkSession, tables: str) -> DataFrame:
    return _single_model(spark, tables, "SVM-Linear")


def rbf_svm(spark: SparkSession, tables: str) -> DataFrame:
    return _single_model(spark, tables, "SVM-RBF")


def random_forest(spark: SparkSession, tables: str) -> DataFrame:
    return _single_model(spark, tables, "RandomForest")


def save_and_reload_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit six models on split 0, save, reload in a new session and compare predictions."""
    rows, splits = _split0(spark, tables)
    root = new_run_path(spark, "save_and_reload")
    fitted = evaluate_models(rows, splits, f"{root}/models", split_ids=[0])
    # The new session knows nothing of this one but the files.
    splits.where("is_test").select("split_id", "id").join(rows, "id").write.parquet(f"{root}/test")
    fitted.write.parquet(f"{root}/fitted")
    fresh = spark.newSession()
    again = saved_predictions(fresh, f"{root}/models", fresh.read.parquet(f"{root}/test"), [0])
    both = fresh.read.parquet(f"{root}/fitted").select("Model", "id", F.col("prediction").alias("before")).join(
        again.select("Model", "id", F.col("prediction").alias("after")), ["Model", "id"], "left"
    )
    agreement = both.groupBy("Model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("before") == F.col("after")).alias("agree")
    )
    agreement.write.parquet(f"{root}/agreement")
    return spark.read.parquet(f"{root}/agreement")


def find_label_errors(spark: SparkSession, tables: str, folds: int = 5, seed: int = 0) -> DataFrame:
    """Pairs whose label a classifier strongly doubts that was not trained on them.

    Pairs with the same two texts, in either order, share a fold. The suspect pairs
    are written with their texts for review.
    """
    rows = training_rows(spark, tables)
    fold = F.pmod(sampling.hash_rank(seed, F.least("question1", "question2"), F.greatest("question1", "question2")), F.lit(folds))
    rows = cut_lineage(rows.withColumn("fold", fold.cast("int")))
    scored = []
    for number in range(folds):
        train, own = rows.where(F.col("fold") != number), rows.where(F.col("fold") == number)
        if train.select("label").distinct().count() == 2:
            model = models.duplicate_scorer(FEATURES).fit(train)
            scored.append(models.positive_score(model, own, "id", keep=("fold", "label", "question1", "question2")))
        else:
            share = train.agg(F.coalesce(F.avg(F.col("label").cast("double")), F.lit(0.5))).first()[0]
            scored.append(own.select("id", "fold", "label", "question1", "question2", F.lit(share).alias("probability")))
    every = reduce(DataFrame.unionByName, scored)
    judged = kept(every.withColumn("suspect", F.abs(F.col("label") - F.col("probability")) > 0.9), "judged_labels")
    kept(judged.where("suspect"), "suspect_labels")
    return judged.select("id", "fold", "label", "probability", "suspect")


def learning_curve(spark: SparkSession, tables: str, smallest: int = 500, seed: int = SAMPLE_SEED) -> DataFrame:
    """Held-out metrics of one classifier by the number of its training pairs, to see whether more labels would help.

    The number doubles until all training pairs take part; each draw holds the smaller
    ones. No question is in both the training and the test pairs.
    """
    parts = grouped_splits(spark, tables, n_splits=1).where("part != 'out'").select("id", "part")
    data = cut_lineage(training_rows(spark, tables).join(parts, "id"))
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    number = train.count()
    sizes = []
    while smallest << len(sizes) < number:
        sizes.append(smallest << len(sizes))

    def at_size(size: int) -> DataFrame:
        drawn = models.fit_partitions(sampling.exact_sample(train, size, seed))
        model = models.duplicate_scorer(FEATURES).fit(drawn)
        return models.predictions(model, test).withColumn("train_rows", F.lit(size).cast("long"))

    with ThreadPoolExecutor(max_workers=6) as pool:
        scored = list(pool.map(at_size, [*sizes, number]))
    judged = reduce(DataFrame.unionByName, scored).join(test.select("id", "label"), "id")
    found = _metric_table(judged, ["train_rows"]).withColumn("test_rows", F.expr("tp + fp + fn + tn"))
    return found.select("train_rows", "test_rows", "accuracy", "precision", "recall", "f1")


def predict_test_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of duplicate for every test pair, from a forest trained on all labelled pairs.

    Test pairs with a missing text get the training share of label 1.
    """
    rows = training_rows(spark, tables)
    model = _fit(models.random_forest(FEATURES), "RandomForest", rows)
    model.write().save(new_run_path(spark, "predict_test_pairs"))
    prior = rows.agg(F.avg(F.col("label").cast("double")).alias("prior"))
    test = read_test_pairs(spark, tables)
    scored = models.positive_score(model, _test_rows(spark, tables), "test_id")
    everyone = markers_to_null(test).select("test_id")
    return (
        everyone.join(scored, "test_id", "left")
        .crossJoin(F.broadcast(prior))
        .select("test_id", F.coalesce(F.col("probability"), F.col("prior")).alias("is_duplicate"))
    )
