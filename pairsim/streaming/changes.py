"""Structured Streaming jobs over the change feed of labelled pairs.

The feed is read with the file stream source. Restart safety comes from two
pieces:

* Spark's checkpointed state: the per-pair winning change (largest
  changed_at, then change_id) is a streaming aggregation in update mode, and
  seen change ids are a streaming deduplication. Both live in the state store
  under the query's checkpoint folder.
* Idempotent sinks: every micro-batch writes its rows into its own
  ``batch_id=N`` folder. A batch replayed after a failure adds a newer attempt
  there, and readers take the latest attempt only, so no row counts twice.

State for all change ids and pairs is held in executor memory by Spark's default
store. For long feeds set ``spark.sql.streaming.stateStore.providerClass`` to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``,
which keeps it on disk.

The current table is read from the batch log by taking, per pair id, the row
of the latest batch. Because the winner of each pair is chosen by change time
and change id, not by arrival, the result does not depend on how the feed is
cut into batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsim.operators.changes import PAIR_VALUE_COLUMNS, change_order
from pairsim.sources.tables import UPDATES_SCHEMA
from pairsim.storage import exists

CHANGE_COLUMNS = ("change_id", "op", *PAIR_VALUE_COLUMNS, "changed_at", "received_at")


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream; ``source`` is a folder or a file glob."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def feed_source(tables: str) -> str:
    """File glob of the change feed inside a table folder."""
    return f"{tables.rstrip('/')}/pair_updates*.parquet"


def latest_per_pair(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the winning change of every pair id seen so far."""
    win = stream.groupBy("id").agg(F.max_by(F.struct(*CHANGE_COLUMNS), change_order()).alias("c"))
    return win.select("id", "c.*")


def run_to_end(
    df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now through ``batch_fn``, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch to a folder of its own.

    A batch that is replayed after a failure writes another attempt, and only the
    latest one counts; nothing is overwritten.
    """
    df.write.parquet(f"{log}/batch_id={batch_id}/attempt={time.time_ns()}")


def stage_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows to a folder of their own and read them back.

    Later steps then run over a plain Parquet scan instead of the plan of a
    stateful streaming operator.
    """
    path = f"{folder}/batch_id={batch_id}/attempt={time.time_ns()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    """The latest attempt of every batch of a log, with its batch_id; empty when nothing was written."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())])
    if not exists(spark, log):
        return spark.createDataFrame([], full).drop("attempt")
    rows = spark.read.schema(full).parquet(log)
    latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(latest), ["batch_id", "attempt"]).select(*schema.names, "batch_id")


def current_rows(log_rows: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the row written by the latest batch."""
    cols = [c for c in log_rows.columns if c not in (key, "batch_id")]
    latest = log_rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(key, "r.*")
