"""Streaming jobs over the change feed of a table folder.

Each job runs its stream to the end of the available input (trigger
``availableNow``) and returns the resulting table. Passing the same ``root``
again continues from the checkpoint: only new input is processed, and no
change is lost or counted twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsim.functions.text import is_missing_text
from pairsim.operators import models
from pairsim.operators.pairs import normalize_pairs, one_row_per_id, pair_features
from pairsim.plans.features import FEATURE_TABLE_COLUMNS
from pairsim.plans.training import FEATURES, training_rows
from pairsim.sources.tables import UPDATES_SCHEMA, read_pairs
from pairsim.storage import exists, new_run_path
from pairsim.streaming.changes import (
    change_stream,
    current_rows,
    feed_source,
    latest_per_pair,
    read_log,
    run_to_end,
    stage_batch,
    write_batch,
)

WATERMARK_HOURS = 6


def stream_dedupe_changes(spark: SparkSession, tables: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each change once, at its first delivery, into an append-only Parquet sink."""
    root = root or new_run_path(spark, "stream_dedupe_changes")
    stream = change_stream(spark, feed_source(tables), max_files_per_trigger)
    query = (
        stream.dropDuplicates(["change_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/changes")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(UPDATES_SCHEMA).parquet(f"{root}/changes")


def _complete(df: DataFrame) -> F.Column:
    """An upsert whose pair columns are all present (marker texts count as missing)."""
    ok = F.col("op") == "upsert"
    for c in ("qid1", "qid2", "is_duplicate"):
        ok = ok & F.col(c).isNotNull()
    return ok & ~is_missing_text("question1") & ~is_missing_text("question2")


def _feature_batch(rows: DataFrame) -> DataFrame:
    """Feature rows for live pairs and tombstones (live = false) for the rest."""
    # One projection over every row (no self-union of the micro-batch): dead rows
    # get NULL features, live rows the real ones.
    flagged = rows.select("id", *FEATURE_TABLE_COLUMNS[1:6], _complete(rows).alias("live"))
    scored = pair_features(normalize_pairs(flagged)).select(*FEATURE_TABLE_COLUMNS, "live")
    values = [c for c in FEATURE_TABLE_COLUMNS if c != "id"]
    return scored.withColumns({c: F.when(F.col("live"), F.col(c)) for c in values})


def _empty_updates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], UPDATES_SCHEMA)


def stream_pair_features(spark: SparkSession, tables: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the 22 features of every pair whose winning change is a complete upsert."""
    root = root or new_run_path(spark, "stream_pair_features")
    log = f"{root}/features"
    schema = _feature_batch(_empty_updates(spark)).schema

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(_feature_batch(stage_batch(df, f"{root}/raw", batch_id)), log, batch_id)

    latest = latest_per_pair(change_stream(spark, feed_source(tables), max_files_per_trigger))
    run_to_end(latest, f"{root}/checkpoint", batch)
    current = current_rows(read_log(spark, log, schema))
    return current.where("live").select(*FEATURE_TABLE_COLUMNS)


LABEL_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("is_duplicate", T.IntegerType()),
    ]
)


def stream_current_class_balance(spark: SparkSession, tables: str, root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs per label of the pair table with the streamed changes applied."""
    root = root or new_run_path(spark, "stream_current_class_balance")
    log = f"{root}/labels"

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select("id", "op", "is_duplicate"), log, batch_id)

    latest = latest_per_pair(change_stream(spark, feed_source(tables), max_files_per_trigger))
    run_to_end(latest, f"{root}/checkpoint", batch)
    changed = current_rows(read_log(spark, log, LABEL_LOG))
    base = one_row_per_id(read_pairs(spark, tables).select("id", "is_duplicate"))
    current = base.join(changed.select("id"), "id", "left_anti").unionByName(
        changed.where(F.col("op") == "upsert").select("id", "is_duplicate")
    )
    counts = current.groupBy("is_duplicate").agg(F.count(F.lit(1)).alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy())
    return counts.select("is_duplicate", "pairs", (F.col("pairs") / total).alias("share")).orderBy(
        F.desc("pairs"), "is_duplicate"
    )


SCORE_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("live", T.BooleanType()),
    ]
)


def stream_score_changes(spark: SparkSession, tables: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest duplicate probability of every pair upserted through the stream.

    A logistic-regression scorer is trained once on the labelled pairs,
    saved, and loaded once before the stream starts.
    """
    root = root or new_run_path(spark, "stream_score_changes")
    model_path = f"{root}/model"
    if not exists(spark, model_path):
        rows = training_rows(spark, tables)
        models.duplicate_scorer(FEATURES).fit(models.fit_partitions(rows)).write().save(model_path)
    model = PipelineModel.load(model_path)
    log = f"{root}/scores"

    def batch(df: DataFrame, batch_id: int) -> None:
        texts_ok = (F.col("op") == "upsert") & ~is_missing_text("question1") & ~is_missing_text("question2")
        # One pass over the batch: every row is scored, and rows that are not
        # live upserts keep a NULL probability (no self-union of the batch).
        rows = stage_batch(df, f"{root}/raw", batch_id)
        flagged = rows.select("id", "changed_at", "question1", "question2", texts_ok.alias("live"))
        features = pair_features(normalize_pairs(flagged)).na.fill(0, subset=list(FEATURES))
        scored = models.positive_score(model, features, "id", keep=("changed_at", "live"))
        out = scored.select("id", "changed_at",
                            F.when(F.col("live"), F.col("probability")).alias("probability"), "live")
        write_batch(out, log, batch_id)

    latest = latest_per_pair(change_stream(spark, feed_source(tables), max_files_per_trigger))
    run_to_end(latest, f"{root}/checkpoint", batch)
    current = current_rows(read_log(spark, log, SCORE_LOG))
    return current.where("live").select("id", "changed_at", "probability")


COUNT_LOG = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("upserts", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField("dropped_late", T.LongType()),
    ]
)
CARRY_LOG = T.StructType([T.StructField("max_changed_at", T.TimestampType())])


def utc_hour(at: str) -> F.Column:
    """The start of a time's hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(at) / 3600) * 3600)


def in_arrival_parts(rows: DataFrame) -> DataFrame:
    """Deal changes into ranges of their order of arrival, numbered in ``part``.

    Ranges are cut by time and change id, so even a backfill that arrives at one
    moment is spread over many tasks. The rows must be written before ``part`` is used.
    """
    return rows.repartitionByRange("received_at", "change_id").withColumn("part", F.spark_partition_id())


def lateness_flags(rows: DataFrame, carry_in, hours: int = WATERMARK_HOURS) -> DataFrame:
    """Flag changes arriving more than ``hours`` behind the largest earlier change time.

    "Earlier" is arrival order (received_at, then change_id), including all
    previous batches through ``carry_in``. The running maximum is taken within each
    part of the order, and over the maxima of the parts before it.
    """
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("part").agg(F.max("changed_at").alias("top"))
    tops = tops.select("part", F.max("top").over(earlier("part")).alias("before_part"))
    within = Window.partitionBy("part").orderBy("received_at", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part.
    joined = rows.withColumn("within", F.max("changed_at").over(within)).join(F.broadcast(tops), "part")
    prior = F.greatest(F.lit(carry_in).cast("timestamp"), F.col("before_part"), F.col("within"))
    return joined.withColumn("late", F.coalesce(F.col("changed_at") < prior - F.expr(f"INTERVAL {hours} HOURS"), F.lit(False)))


def window_sums(log: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("long").alias(c) for c in ("upserts", "deletes", "dropped_late")]
    return log.groupBy("window_start").agg(*sums)


def stream_hourly_changes(spark: SparkSession, tables: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upserts and deletes per hour of change time, with changes over six hours late set apart.

    Lateness is decided row by row in arrival order against the largest
    change time seen before, so the counts do not depend on batch cuts. A window's
    counts are written once, when no further change can be in time for it; windows
    still open at the end of the feed are added from the running counts.
    """
    root = root or new_run_path(spark, "stream_hourly_changes")
    counts_log, carry_log, closed_log = f"{root}/counts", f"{root}/carry", f"{root}/closed"
    # The change time from which on a window is closed.
    closes = F.col("window_start") + F.expr(f"INTERVAL {WATERMARK_HOURS + 1} HOURS")

    def batch(df: DataFrame, batch_id: int) -> None:
        before = read_log(spark, carry_log, CARRY_LOG).where(F.col("batch_id") < batch_id)
        carry_in = before.agg(F.max("max_changed_at")).first()[0]
        rows = stage_batch(in_arrival_parts(df.select("change_id", "op", "changed_at", "received_at")), f"{root}/arrivals", batch_id)
        counts = lateness_flags(rows, carry_in).groupBy(utc_hour("changed_at").alias("window_start")).agg(
            F.count_if(~F.col("late") & (F.col("op") == "upsert")).alias("upserts"),
            F.count_if(~F.col("late") & (F.col("op") == "delete")).alias("deletes"),
            F.count_if(F.col("late")).alias("dropped_late"),
        )
        write_batch(counts, counts_log, batch_id)
        newest = rows.agg(F.max("changed_at")).first()[0]
        carry = max((t for t in (carry_in, newest) if t is not None), default=None)
        write_batch(spark.createDataFrame([(carry,)], CARRY_LOG), carry_log, batch_id)
        closing = closes <= F.lit(carry).cast("timestamp")
        if carry_in is not None:
            closing = closing & (closes > F.lit(carry_in).cast("timestamp"))
        so_far = read_log(spark, counts_log, COUNT_LOG).where(F.col("batch_id") <= batch_id)
        write_batch(window_sums(so_far.where(closing)).withColumn("dropped_late", F.lit(0).cast("long")), closed_log, batch_id)

    stream = change_stream(spark, feed_source(tables), max_files_per_trigger).dropDuplicates(["change_id"])
    run_to_end(stream, f"{root}/checkpoint", batch, output_mode="append")
    closed = read_log(spark, closed_log, COUNT_LOG).drop("batch_id")
    counts = read_log(spark, counts_log, COUNT_LOG).drop("batch_id")
    is_closed = closed.select("window_start").distinct()
    still_open = counts.join(is_closed, "window_start", "left_anti")
    late = counts.join(is_closed, "window_start", "left_semi").withColumns({c: F.lit(0).cast("long") for c in ("upserts", "deletes")})
    return window_sums(closed.unionByName(still_open).unionByName(late))
