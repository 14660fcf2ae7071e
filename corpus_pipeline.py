"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, table folder) and returns a table. All but the
last return documents with their columns; every result is written before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.decontamination import without_benchmark_passages
from pairsim.llm.encoding import tokenizer_path
from pairsim.llm.packing import pack_documents
from pairsim.llm.pii import redact_documents
from pairsim.llm.quality_rules import keep_good_documents
from pairsim.llm.simhash import without_near_duplicates
from pairsim.llm.tables import read
from pairsim.storage import kept


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: shingles of three words, three bits apart."""
    return without_near_duplicates(docs, words_each=3, max_distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten words running of a benchmark item."""
    return without_benchmark_passages(docs, read(spark, tables, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    clean = redact_documents(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all documents in sequences of at most 4,096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
