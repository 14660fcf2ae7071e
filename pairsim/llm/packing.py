"""Packing documents into training sequences of a fixed length.

Only the histogram of lengths is planned on the driver. It has at most as many
entries as a sequence has tokens, whatever the corpus. Lengths are placed longest
first, each into the shortest sequence so far, for all sequences of the same
pattern at once. Documents then find their place by their rank among those of
their length.
"""

from __future__ import annotations

import heapq
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.encoding import share_tokenizer, tokenizer_path, worker_encoder
from pairsim.llm.tables import number_within, read
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Patterns of sequences as ((length, how often), ...), each with its number of sequences.

    A new sequence is opened only when the shortest one has no room left.
    """
    packs: list[tuple[int, int, tuple, int]] = []  # total, a tie-breaker, pattern, sequences
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            made += 1
            if packs and packs[0][0] + length <= capacity:
                total, _, pattern, count = heapq.heappop(packs)
                used = min(count, left)
                if count > used:
                    heapq.heappush(packs, (total, made, pattern, count - used))
                    made += 1
                if pattern[-1][0] == length:
                    pattern = (*pattern[:-1], (length, pattern[-1][1] + 1))
                else:
                    pattern = (*pattern, (length, 1))
                heapq.heappush(packs, (total + length, made, pattern, used))
                left -= used
            else:
                each = min(capacity // length, left)
                count = left // each
                heapq.heappush(packs, (each * length, made, ((length, each),), count))
                left -= each * count
    return [(pattern, count) for _, _, pattern, count in sorted(packs)]


def slots(patterns: list[tuple[tuple[tuple[int, int], ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, pieces in each sequence, first offset)."""
    rows, next_rank, sequence = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length, each in pattern:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + each * count
            rows.append((length, rank, next_rank[length], sequence, each, offset))
            offset += length * each
        sequence += count
    return rows


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The pieces of every document: whole sequences for what is too long, then the rest."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            rows, owners = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    owners.append(i)
            numbers = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), *numbers], ["id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Each document ends with ``end_id``, so a null
    or empty text gives one piece of one token. Only documents of more than
    ``capacity`` tokens are cut. Repeated rows are packed each; an empty table
    gives no rows; other columns are left out.
    """
    spark = docs.sparkSession
    pieces = kept(token_pieces(docs, tokenizer_file, capacity, end_id, id_column, text_column), "token_pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        slots(plan_patterns(histogram, capacity)),
        "slot_length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long",
    )
    ranked = number_within(pieces, ["length"], ["id", "start", "ids_crc32"], "_rank")
    here = (F.col("length") == F.col("slot_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    turn = F.col("_rank") - F.col("first_rank")
    # The plan grows with the number of lengths, at most `capacity`, not with the corpus.
    return ranked.join(F.broadcast(plan), here).select(
        F.col("id").alias(id_column),
        *[c.split()[0] for c in PIECES.split(", ")],
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"))
