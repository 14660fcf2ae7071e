"""Token counts of whole documents from a compiled finite-state machine."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.encoding import share_tokenizer, tokenizer_path
from pairsim.llm.tables import read
from pairsim.llm.transducer import TokenCounter
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    The counts are those of the tokenizers library for a byte-level BPE file,
    without begin, end or added special tokens. A null text counts as empty and
    gives 0 and 0; repeated rows are counted each; other columns are left out.
    Texts are read where they lie: nothing is shuffled.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "counter" not in kept:
            kept["counter"] = TokenCounter(kept["tokenizer"])
        count = kept["counter"].count
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(map(count, texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(counted, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return out.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context of ``limit`` tokens."""
    counts = count_tokens(read(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
