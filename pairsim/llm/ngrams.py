"""A character n-gram model with modified Kneser-Ney smoothing, one for each language.

N-grams are made of real characters, in any script. A second model of each language
knows only shapes of characters: it notices texts whose signs stand where they seldom
do, whatever signs these are. Spark counts and smooths them in
tables that grow with the corpus. For scoring, each language has the hashes of its
n-grams in a sorted array, with what each costs beside it. Only so many n-grams as fit
in memory are sent to all workers, the frequent ones; texts that hold others get their
costs by a join.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

ORDER = 4
#: A text begins like a line after empty lines.
LEAD = "\n" * (ORDER - 1)
#: So many bytes of text are counted at once.
COUNTED_BYTES = 5_000_000

#: Added to the name of a language, this names the model of its shapes.
SHAPES = " shapes"
SHAPE = bytes(
    ord("x") if byte >= 0xC0 else byte | 0x20 if chr(byte) in string.ascii_letters else ord("0") if chr(byte) in string.digits
    else ord(" ") if chr(byte) in string.whitespace else ord(".") if chr(byte) in ".,;:!?'\"-()" else ord("#")
    for byte in range(256)
)
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))

#: Hashes of n-grams in ascending order, the bits that each n-gram costs, and where hashes with the same first bits begin.
Costs = tuple[np.ndarray, np.ndarray, np.ndarray]


def views(texts: list[bytes | None], language: str) -> list[tuple[str, list[bytes]]]:
    """Some texts as each model of their language sees them, with the model's name."""
    texts = [t or b"" for t in texts]
    return [(language, texts), (language + SHAPES, [t.translate(SHAPE, CONTINUED) for t in texts])]


def grams(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of some texts in a row, where each n-gram starts among them, and how many each text has."""
    # Arrays of strings lose a null character at their end.
    read = [(t or b"").decode("utf-8", "replace").replace("\0", "\ufffd") for t in texts]
    sizes = np.array([len(t) for t in read], np.int64)
    points = np.frombuffer("".join(LEAD + t for t in read).encode("utf-32-le"), "<u4")
    lead_ins = np.repeat(np.arange(len(sizes)) * (ORDER - 1), sizes)
    return points, np.arange(len(lead_ins)) + lead_ins, sizes


def spelled(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The n-grams that start at the given places, as strings."""
    return np.ascontiguousarray(points[starts[:, None] + np.arange(ORDER)]).view(f"<U{ORDER}").ravel()


def hashed(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram."""
    hashes = np.zeros(max(0, len(points) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        hashes ^= points[i : i + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes[starts]


def tally(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of some texts, and how often each occurs."""
    points, starts, _ = grams(texts)
    seen = np.zeros(points.max(initial=0) + 1, bool)
    seen[points] = True
    alphabet = np.flatnonzero(seen).astype("<u4")
    if len(alphabet) > 1 << 16:
        return np.unique(spelled(points, starts), return_counts=True)
    # Up to 65,536 different characters, four numbers of 16 bits make one that sorts fast.
    numbers = (np.cumsum(seen) - 1).astype(np.uint64)[points]
    packed = np.zeros(len(starts), np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(16) | numbers[starts + i]
    found, counts = np.unique(packed, return_counts=True)
    places = np.arange(ORDER - 1, -1, -1, dtype=np.uint64) * np.uint64(16)
    letters = alphabet[(found[:, None] >> places & np.uint64(0xFFFF)).astype(np.int64)]
    return spelled(letters.ravel(), np.arange(len(found)) * ORDER), counts


def frequent_texts(rows: DataFrame, least_part: float = 0.001) -> dict[tuple[str, int], int]:
    """How many copies there are of texts whose copies make up ``least_part`` of their language.

    ``rows`` has ``text``, ``language`` and ``text_hash``. No language has more than
    ``1 / least_part`` such texts, whatever its size.
    """
    sizes = rows.groupBy("language", "text_hash").agg(F.count("*").alias("copies"), F.sum(F.octet_length("text")).alias("size"))
    totals = sizes.groupBy(F.col("language").alias("of")).agg(F.sum("size").alias("total"))
    large = (F.col("language") == F.col("of")) & (F.col("size") >= least_part * F.col("total"))
    found = sizes.where("copies > 1").join(F.broadcast(totals), large)
    return {(r.language, r.text_hash): r.copies for r in found.toLocalIterator()}


def count_grams(rows: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language and among its shapes, over all texts.

    ``rows`` has ``text``, ``language`` and ``text_hash``. All copies of a frequent text
    together count as one, so it doesn't shape the model by being repeated.
    """
    copies = rows.sparkSession.sparkContext.broadcast(frequent_texts(rows))

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike: dict[tuple[str, int], list[bytes | None]] = {}
        for text, *key in (row for batch in held for row in zip(*(c.to_pylist() for c in batch.columns))):
            alike.setdefault((key[0], copies.value.get(tuple(key), 1)), []).append(text)
        for name, times, texts in ((name, times, view) for (language, times), own in alike.items() for name, view in views(own, language)):
            found, counts = tally(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found.tolist(), pa.string()), pa.array(counts / times)], ["language", "gram", "n"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in in_slices(batches):
            held.append(batch)
            size += batch.nbytes
            if size >= COUNTED_BYTES:
                yield from counted(held)
                held, size = [], 0
        yield from counted(held)

    found = rows.select("text", "language", "text_hash").mapInArrow(count, "language string, gram string, n double")
    return kept(found.groupBy("language", "gram").agg(F.greatest(F.round(F.sum("n")), F.lit(1)).cast("long").alias("n")), "whole_ngrams")


def smoothed(counts: DataFrame) -> DataFrame:
    """Every n-gram with the chance of its last character after the others: ``language``, ``gram``, ``n``, ``chance``.

    A shorter n-gram counts in how many different characters' wake it occurs. What the
    discounts take from the n-grams that begin alike is shared out by the chances of
    shorter ones, and at last equally among all characters of the language.
    """
    longer = F.explode(F.array(*[F.substring("gram", i, ORDER) for i in range(1, ORDER)]))
    endings = counts.select("language", longer.alias("gram")).distinct()
    shorter = endings.groupBy("language", F.substring("gram", 2, ORDER).alias("gram")).agg(F.count("*").alias("n"))
    levels = kept(counts.union(shorter).withColumn("size", F.length("gram")), "ngram_counts")
    n1, n2, n3, n4 = (F.greatest(F.count_if(F.col("n") == k), F.lit(1)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    within = lambda k, value: F.least(F.lit(float(k)), F.greatest(F.lit(0.1), value)).alias(f"d{k}")
    discounts = levels.groupBy(F.col("language").alias("of"), F.col("size").alias("long")).agg(
        within(1, 1 - 2 * y * n2 / n1), within(2, 2 - 3 * y * n3 / n2), within(3, 3 - 4 * y * n4 / n3)
    )
    taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    alike = Window.partitionBy("language", F.expr("substring(gram, 1, size - 1)"))
    total = F.sum("n").over(alike)
    # A few rows per language.
    shares = levels.join(F.broadcast(discounts), (F.col("language") == F.col("of")) & (F.col("size") == F.col("long"))).select(
        "language", "gram", "n", "size", ((F.col("n") - taken) / total).alias("own"), (F.sum(taken).over(alike) / total).alias("rest"), F.count("*").over(alike).alias("kinds")
    )
    shares = kept(shares, "ngram_shares")
    chances = shares.where("size = 1").select("language", "gram", "n", (F.col("own") + F.col("rest") / F.col("kinds")).alias("chance"))
    for size in range(2, ORDER + 1):
        ends = chances.select("language", F.col("gram").alias("end"), F.col("chance").alias("mixed"))
        level = shares.where(F.col("size") == size).withColumn("end", F.substring("gram", 2, ORDER))
        chances = level.join(ends, ["language", "end"]).select("language", "gram", "n", (F.col("own") + F.col("rest") * F.col("mixed")).alias("chance"))
    return chances


def language_models(counts: DataFrame, most: int) -> tuple[dict[str, Costs], DataFrame | None]:
    """What each n-gram costs in bits: for up to ``most`` frequent ones by language, and a table of the others.

    The table has ``language``, ``gram`` and ``bits``; there is none if all fit.
    """
    power = F.floor(F.log2("n")).cast("int")
    costs = kept(smoothed(counts).select("language", "gram", power.alias("power"), (-F.log2("chance")).alias("bits")), "ngram_costs")
    least, size = 64, 0
    for row in sorted(costs.groupBy("power").count().collect(), reverse=True):
        size += row["count"]
        if size > most:
            break
        least = row.power
    else:
        least = 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.frombuffer("".join(batch.column(1).to_pylist()).encode("utf-32-le"), "<u4")
            hashes = hashed(points, np.arange(batch.num_rows) * ORDER)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes.view(np.int64)), batch.column(2)], ["language", "hash", "bits"])

    frequent = costs.where(F.col("power") >= least).select("language", "gram", "bits").mapInArrow(encode, "language string, hash long, bits double").toArrow()
    names, hashes, bits = (c.to_numpy() for c in frequent.columns)
    models = {name: ascending(hashes[names == name].view(np.uint64), bits[names == name]) for name in set(names)}
    return models, costs.where(F.col("power") < least).select("language", "gram", "bits") if least else None


def ascending(hashes: np.ndarray, bits: np.ndarray) -> Costs:
    order = np.argsort(hashes)
    hashes = hashes[order]
    width = max(1, (2 * len(hashes)).bit_length())
    return hashes, bits[order].astype("<f4"), np.searchsorted(hashes, np.arange(1 << width, dtype=np.uint64) << np.uint64(64 - width)).astype("<i4")


def with_rare_grams(rows: DataFrame, models: dict[str, Costs], others: DataFrame) -> DataFrame:
    """Add ``rare``: the n-grams (``language``, ``gram``, ``bits``) of each text that the models leave to the table ``others``."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for text, language, mark in zip(*(c.to_pylist() for c in batch.columns)):
                for name, view in views([text], language):
                    points, starts, _ = grams(view)
                    missing = np.isnan(looked_up(hashed(points, starts), [shared.value[name]] if name in shared.value else []))
                    found = np.unique(spelled(points, starts[missing])).tolist()
                    same = lambda value, kind: pa.array([value] * len(found), kind)
                    yield pa.RecordBatch.from_arrays(
                        [same(language, pa.string()), same(mark, pa.int64()), same(name, pa.string()), pa.array(found, pa.string())], ["of", "text_hash", "language", "gram"]
                    )

    found = rows.select("text", "language", "text_hash").mapInArrow(find, "of string, text_hash long, language string, gram string").distinct()
    rare = found.join(others, ["language", "gram"]).groupBy(F.col("of").alias("language"), "text_hash").agg(F.collect_list(F.struct("language", "gram", "bits")).alias("rare"))
    return rows.join(rare, ["language", "text_hash"], "left").select(*rows.columns, "rare")


def looked_up(hashes: np.ndarray, costs: list[Costs]) -> np.ndarray:
    """The bits of each n-gram in the first of the arrays that has it, else no number."""
    bits = np.full(len(hashes), np.nan)
    todo = np.arange(len(hashes))
    for known, worth, first in costs:
        if not len(known):
            continue
        # Most hashes are the first with their first bits; only the others take a search.
        at = np.minimum(first[hashes[todo] >> np.uint64(65 - len(first).bit_length())], len(known) - 1)
        for search in (False, True):
            if search:
                at = np.minimum(np.searchsorted(known, hashes[todo]), len(known) - 1)
            hit = known[at] == hashes[todo]
            bits[todo[hit]] = worth[at[hit]]
            todo = todo[~hit]
    return bits


def mean_bits(texts: list[bytes | None], costs: list[Costs], passage: int = 64, left_out: float = 0.1) -> np.ndarray:
    """The mean bits per character of each text, the logarithm of its perplexity; 0 for an empty text.

    The mean leaves out the dearest tenth of a text's passages, rounded down, so a short
    quotation in another language doesn't make a good text look odd.
    """
    points, starts, sizes = grams(texts)
    counts = -(-sizes // passage)
    if not len(starts):
        return np.zeros(len(texts))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    edges = np.repeat(np.cumsum(sizes) - sizes, counts) + place * passage
    lengths = np.diff(edges, append=len(starts))
    spent = np.add.reduceat(looked_up(hashed(points, starts), costs), edges)
    # Sorted by cost inside each text, passages have the same places as before.
    order = np.lexsort((spent / lengths, owner))
    order = order[place < (counts - np.floor(counts * left_out))[owner]]
    total = lambda values: np.bincount(owner[order], values[order], len(texts))
    return total(spent) / np.maximum(total(lengths), 1)
