"""Reading input tables, telling rows apart and numbering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``_key``, made of the id, the text's hash and further columns.

    Ids alone may be null or repeat, and a verdict on one text must not strike another.
    The key itself is never null, and equal nulls inside it are equal in joins.
    """
    return docs.withColumn("_key", F.struct("doc_id", *columns, F.xxhash64("text").alias("text_hash")))


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever the group's size.

    Each group is dealt into buckets by a hash of its rows. Rows are numbered
    within their bucket, and the buckets' counts are summed up to give each its
    first number. The numbers follow ``order`` only within a bucket.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, "_bucket"]
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_first"))
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    numbered = dealt.withColumn("_place", place).join(first, same)
    return numbered.select(*df.columns, (F.col("_first") + F.col("_place")).cast("long").alias(name))
