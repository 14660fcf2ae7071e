"""Readers for the three raw tables, always under an explicit schema.

A *table folder* holds ``question_pairs.parquet``, ``test_pairs.parquet`` and
``pair_updates.parquet``. Reading with a fixed schema skips inference and lets
the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("qid1", T.LongType()),
        T.StructField("qid2", T.LongType()),
        T.StructField("question1", T.StringType()),
        T.StructField("question2", T.StringType()),
        T.StructField("is_duplicate", T.IntegerType()),
    ]
)

TEST_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("test_id", T.LongType()),
        T.StructField("question1", T.StringType()),
        T.StructField("question2", T.StringType()),
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("qid1", T.LongType()),
        T.StructField("qid2", T.LongType()),
        T.StructField("question1", T.StringType()),
        T.StructField("question2", T.StringType()),
        T.StructField("is_duplicate", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "question_pairs": PAIRS_SCHEMA,
    "test_pairs": TEST_PAIRS_SCHEMA,
    "pair_updates": UPDATES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a table folder under its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "question_pairs")


def read_test_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_pairs")


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_updates")
