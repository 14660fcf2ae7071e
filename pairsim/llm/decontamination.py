"""Finding passages of benchmark items in documents by winnowing.

Of every window of ten words, the smallest hash of its runs of five words is the
window's fingerprint. A passage of ten words or more that a document shares with
an item gives both the same fingerprint, wherever it stands. Where a document's
fingerprint is among the items', the whole window is compared word by word.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.llm.tables import read
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

WINDOW, GRAM = 10, 5
#: Lower-cases A-Z and turns every ASCII sign that is no letter or digit into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or b"").translate(FOLD).split()


def hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` word numbers."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = (total + words[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def fingerprints(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest hash of a run of ``GRAM`` words in the window at each start."""
    grams = hashes(words, GRAM)
    best = grams[starts]
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(best, grams[starts + i], out=best)
    return best


class ItemIndex:
    """The windows of a block of benchmark items, for comparison with many documents."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.ids = [name for name, _ in items]
        self.vocabulary = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, words in items for w in words))}
        self.words = np.array([self.vocabulary[w] for _, words in items for w in words], np.uint64)
        sizes = [len(words) for _, words in items]
        owner = np.repeat(np.arange(len(items)), sizes)
        first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        #: For each length of window: its hashes in order, where each stands, and its items.
        self.windows: dict[int, tuple[np.ndarray, ...]] = {}
        for n in sorted({min(s, WINDOW) for s in sizes if s}):
            starts = np.concatenate([np.arange(a, a + (s - n if n == WINDOW else 0) + 1) for a, s in zip(first, sizes) if s == n or s > n == WINDOW])
            if n == WINDOW:
                self.prints = np.unique(fingerprints(self.words, starts))
            marks = hashes(self.words, n)[starts]
            order = np.lexsort((owner[starts], marks))
            starts, marks = starts[order], marks[order]
            unique, at = np.unique(marks, return_index=True)
            self.windows[n] = (unique, starts[at], np.append(at, len(marks)), owner[starts])

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length of window: where documents' words equal one, and which one it is.

        Words are numbered as in the vocabulary; 0 stands for any other word and
        for the end of a document.
        """
        gaps = np.concatenate([[0], np.cumsum(words == 0)])
        for n, (marks, places, _, _) in self.windows.items():
            if len(words) < n:
                continue
            starts = np.flatnonzero(gaps[n:] == gaps[:-n])
            if n == WINDOW and len(starts):
                starts = starts[np.isin(fingerprints(words, starts), self.prints)]
            if not len(starts):
                continue
            own = hashes(words, n)[starts]
            at = np.minimum(np.searchsorted(marks, own), len(marks) - 1)
            same = marks[at] == own
            for i in range(n):
                same &= words[starts + i] == self.words[places[at] + i]
            yield n, starts[same], at[same]

    def items_of(self, n: int, windows: np.ndarray) -> set[str]:
        _, _, edges, owners = self.windows[n]
        return {self.ids[o] for w in np.unique(windows) for o in np.unique(owners[edges[w] : edges[w + 1]])}


def item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark in blocks of about ``block_words`` words, read one after another."""
    block, size, blocks = [], 0, 0
    for name, text in items.toLocalIterator():
        if words := split_words(text):
            block.append(("" if name is None else name, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def shared_indexes(items: DataFrame, block_words: int) -> Iterator[Callable[[], ItemIndex]]:
    """For each block of items, a function that gives tasks its index; each worker builds it once."""
    for block in item_blocks(items, block_words):
        shared = items.sparkSession.sparkContext.broadcast({"items": block})

        def index(shared=shared) -> ItemIndex:
            kept = shared.value
            if "index" not in kept:
                kept["index"] = ItemIndex(kept["items"])
            return kept["index"]

        yield index


HITS = "array<struct<start:bigint,end:bigint>>"
HIT_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def stretches(covered: np.ndarray) -> list[dict[str, int]]:
    """The runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype("i1")))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def add_hits(batch: pa.RecordBatch, index: ItemIndex) -> pa.RecordBatch:
    """Add what a block of items hits to the documents of a batch."""
    docs = [split_words(t) for t in batch.column("text").to_pylist()]
    sizes = np.array([len(d) for d in docs], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    known = index.vocabulary.get
    # An empty word, which no item has, ends each document.
    words = np.fromiter((known(w, 0) for d in docs for w in (*d, b"")), np.uint64, first[-1])
    edges = np.zeros(len(words) + 1, np.int64)
    found: dict[int, set[str]] = {}
    for n, starts, windows in index.hits(words):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + n, -1)
        owner = np.searchsorted(first, starts, "right") - 1
        for doc in np.unique(owner):
            found.setdefault(int(doc), set()).update(index.items_of(n, windows[owner == doc]))
    covered = np.cumsum(edges) > 0
    hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
    for doc, names in found.items():
        own = covered[first[doc] : first[doc + 1] - 1].copy()
        for hit in hits[doc]:
            own[hit["start"] : hit["end"]] = True
        hits[doc], items[doc] = stretches(own), sorted(names.union(items[doc]))
    columns = {"n_words": pa.array(sizes), "hits": pa.array(hits, HIT_TYPE), "items": pa.array(items, pa.list_(pa.string()))}
    for name, values in columns.items():
        batch = batch.set_column(batch.schema.get_field_index(name), name, values)
    return batch


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    block_words: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` (stretches of words) and ``items``.

    A word is hit if it lies in ten words running that also stand in an item, or in
    a whole item of fewer words. The benchmark is the query set: it is held against
    all documents in blocks of ``block_words``, so each worker's memory stays bounded
    however large it is, and documents are read in place, without a shuffle. Null
    texts have no words; items without words are never found; items with equal ids
    count as one; other columns are left out.
    """

    def adder(index: Callable[[], ItemIndex]):
        return lambda batches: (add_hits(batch, index()) for batch in in_slices(batches))

    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {HITS})").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    chosen = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary"))
    for index in shared_indexes(chosen, block_words):
        rows = rows.mapInArrow(adder(index), rows.schema)
    return rows.select(F.col("id").alias(id_column), "n_words", "hits", "items")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, block_words: int = 2_000_000) -> DataFrame:
    """The documents in which no passage of a benchmark item occurs, with all their columns.

    Each row is judged where it lies, by its text alone, so nothing is shuffled and
    null or repeated ids make no difference.
    """

    def dropper(index: Callable[[], ItemIndex]):
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                none = [[]] * batch.num_rows
                texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
                columns = [texts, pa.array([0] * batch.num_rows), pa.array(none, HIT_TYPE), pa.array(none, pa.list_(pa.string()))]
                found = add_hits(pa.RecordBatch.from_arrays(columns, ["text", "n_words", "hits", "items"]), index())
                yield batch.filter(pc.equal(pc.list_value_length(found.column("hits")), 0))

        return drop

    for index in shared_indexes(items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")), block_words):
        docs = docs.mapInArrow(dropper(index), docs.schema)
    return docs


def documents_with_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which ones."""
    found = find_benchmark_passages(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
