"""Workers need no copy of this package: what tasks run is sent with them."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
#: Only the driver finds the package; workers inherit neither its search path nor the folder.
SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from pairsim.llm.alignment import documents_aligned_across_tokenizers
from pairsim.llm.token_files import documents_as_token_files
from pairsim.llm.toxicity import document_toxicity
from pairsim.llm.warc import archived_pages

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir({folder!r} + "/kept")

def missing(batches):
    import importlib.util
    for batch in batches:
        assert importlib.util.find_spec("pairsim") is None
        yield batch

spark.range(2).mapInArrow(missing, "id long").collect()
for job in (documents_as_token_files, archived_pages, document_toxicity, documents_aligned_across_tokenizers):
    assert job(spark, {folder!r}).count() == 5, job
"""


def test_jobs_run_where_workers_lack_the_package(spark, tables, tmp_path):
    for name in ("documents", "pages", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    (tmp_path / "job.py").write_text(SCRIPT.format(root=ROOT, folder=str(tmp_path)))
    done = subprocess.run([sys.executable, "job.py"], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
