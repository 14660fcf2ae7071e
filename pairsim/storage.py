"""Where jobs keep intermediate tables, models and stream checkpoints.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster must be a shared file
system that all executors and the driver can reach. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for checkpoints and job output"
            )
        conf_dir = tempfile.mkdtemp(prefix="pairsim-checkpoints-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job; nothing exists there yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/pairsim/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    A lost executor then re-reads the checkpoint instead of recomputing the
    whole plan (for example the fuzzy scores) from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def kept(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, and a lost
    executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    path = new_run_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
