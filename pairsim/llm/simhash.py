"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints of 64 bits that differ in at most three bits differ in at most one
bit, half of that distance rounded down, in one of their halves of 32 bits. So every
fingerprint emits, for both halves, the half itself and its variants within one bit.
Fingerprints that meet in a variant are compared over all 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.operators.components import connected_components
from pairsim.llm.tables import read, with_key
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, words_each: int = 3) -> int:
    """The SimHash of a text's shingles as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each)))) if len(words) >= words_each else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``bits``, its fingerprint."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            bits = [fingerprint(t, words_each) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def close_pairs(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints (column ``bits``, no repeats) within ``max_distance`` bits.

    Of two halves that differ in one bit, the one without it emits the other as its
    variant; so only variants with a bit more are needed, and no pair meets twice there.
    """
    if max_distance > 3:
        raise ValueError("halves vary by one bit, which finds distances of up to 3")
    halves = F.array(F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)))
    at_home = distinct.select("bits", F.posexplode(halves).alias("side", "half"))
    ball = F.expr("concat(array(half), transform(filter(sequence(0, 31), i -> (half & shiftleft(1L, i)) = 0), i -> half | shiftleft(1L, i)))")
    variants = at_home.select(F.col("bits").alias("a"), F.col("side").alias("a_side"), F.col("half").alias("own"), F.explode(ball).alias("variant"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("bits"))) <= max_distance
    once = (F.col("own") != F.col("variant")) | (F.col("a") < F.col("bits"))
    met = variants.join(at_home, (F.col("a_side") == F.col("side")) & (F.col("variant") == F.col("half")) & once & near)
    return met.select(F.least("a", "bits").alias("a"), F.greatest("a", "bits").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_each: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hexadecimal) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_distance`` bits or
    fewer; the component is the smallest id that can be reached. Equal fingerprints
    are joined to one before pairs are sought, so copies cost nothing however many
    there are. Null and blank texts have fingerprint zero and are linked like any
    other. Repeated rows stay; null ids get the component of their fingerprint;
    other columns are left out.
    """
    marked = kept(fingerprints(docs, words_each, id_column, text_column), "fingerprints")
    distinct = kept(marked.groupBy("bits").agg(F.min("id").alias("least")), "distinct_fingerprints")
    grouped = connected_components(close_pairs(distinct.select("bits"), max_distance))
    labelled = distinct.join(grouped, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = labelled.join(smallest, "component").select(F.col("bits").alias("own"), "component_id")
    return marked.join(classes, F.col("bits") == F.col("own")).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words_each: int = 3, max_distance: int = 3) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id, with all its columns.

    A null id counts as the smallest. Of rows that are equal in id and text, one stays.
    """
    keyed = with_key(docs)
    classes = near_duplicates(keyed, words_each, max_distance, id_column="_key")
    first = classes.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, tables, "documents"))
