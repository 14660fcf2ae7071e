"""Token ids in flat binary files that training jobs can map into memory.

A data set is a folder with, for each part, three files of little-endian numbers:

* ``.ids``: the token ids of all its documents, 16 bits each if the vocabulary
  allows, else 32;
* ``.offsets``: unsigned 64-bit numbers, where each document starts in ``.ids``,
  with the total at the end;
* ``.docs``: the signed 64-bit document ids, the smallest number standing for null.

The table ``parts`` in the same folder lists the parts in order, each with the
number of tokens before it. Parts follow one another in order of document id.
"""

from __future__ import annotations

import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsim.llm.files import create, mapped, opened
from pairsim.llm.encoding import share_tokenizer, tokenizer_path, worker_encoder
from pairsim.llm.tables import read
from pairsim.storage import new_run_path
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

NO_ID = -(2**63)
BLOCK = 4096


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all documents and write them to a new folder, in order of their ids.

    Returns the table of parts. Every attempt of a task writes files of its own
    name, and only those of the attempts that ended well are listed, so a lost
    executor leaves nothing wrong behind. Null texts count as empty and hold only
    ``end_id``; null ids come first; rows with equal ids follow one another,
    ordered by text. Ids must fit in 64 bits.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_file)
    largest = max(end_id, shared.value["tokenizer"].get_vocab_size() - 1)
    kind = "<u2" if largest < 2**16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        end = end_id.to_bytes(4, "little")
        part, name = TaskContext.get().partitionId(), f"part-{uuid.uuid4().hex}"
        sizes, ids = [], []
        fs, root = opened(folder)
        with fs.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    tokens = np.frombuffer(encoder.encode(text or "") + end, "<u4")
                    out.write(tokens.astype(kind).tobytes())
                    sizes.append(len(tokens))
                    ids.append(NO_ID if key is None else key)
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype="<u8")]).astype("<u8")
        for end_of_name, values in (("offsets", offsets), ("docs", np.array(ids, "<i8"))):
            with fs.open_output_stream(f"{root}/{name}.{end_of_name}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "documents": [len(ids)], "tokens": [int(offsets[-1])]})

    create(folder)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    # Written at once: a part that was computed twice would get two names.
    ordered.mapInArrow(write, "part long, name string, documents long, tokens long").write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/written").where("documents > 0").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    parts.withColumn("kind", F.lit(kind)).write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """One row per document of a folder: its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before it; the checksum is that
    of the ids as little-endian 32-bit numbers. Parts are read in parallel.
    """
    parts = spark.read.parquet(f"{folder}/parts")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = opened(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (
                mapped(fs, f"{root}/{part['name']}.{end}", kind) for end, kind in (("ids", part["kind"]), ("offsets", "<u8"), ("docs", "<i8"))
            )
            for at in range(0, len(docs), BLOCK):
                edges = offsets[at : at + BLOCK + 1].astype("i8")
                keys = np.array(docs[at : at + BLOCK])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_ID), pa.array(part["base"] + edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    count = max(1, parts.count())
    spread = parts.repartitionByRange(count, "part")
    return spread.mapInArrow(scan, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def documents_as_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents and check them by reading the files back."""
    folder = new_run_path(spark, "token_files")
    write_token_files(read(spark, tables, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder)
