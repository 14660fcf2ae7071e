"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both token sequences of a text are laid over its bytes. Where a token of each ends
at the same byte, the text is cut, so that the tokens between two cuts form a group
that means the same in both vocabularies. Inside a group, two tokens are linked if
they share a byte. Counted over a corpus, links tell which token of one vocabulary
stands best for a token of the other, for example to carry over its embedding.

Corpora repeat most of their words, and neither tokenizer merges across a space that
follows another character. So texts are cut there, and each worker aligns a segment
once and keeps the result.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.batches import in_slices
from pairsim.llm.encoding import PROBES, share_tokenizer, tokenizer_path
from pairsim.llm.tables import read
from pairsim.llm.transducer import SPACE
from pairsim.storage import kept
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: A space between other white space or the end on no side: both tokenizers start anew there.
CUT = re.compile(f"(?<=[^{SPACE}])(?= [{SPACE}]*[^{SPACE}])")
#: White space, after which segments can't be joined.
ENDS = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | set(map(chr, range(0x2000, 0x200B)))
#: Segments are encoded in runs of about so many characters.
RUN = 20_000
PIECE = 128
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def byte_of_sign() -> dict[str, int]:
    """The byte behind each sign of a byte-level vocabulary: printable bytes stand for themselves, others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place where both token sequences have an end, the number of tokens of both up to there."""
    a_places = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_places = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    both = sorted(a_places.keys() & b_places.keys())
    take = lambda places: np.fromiter(map(places.__getitem__, both), np.int64, len(both))
    return take(a_places), take(b_places)


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of tokens that share a byte, in order.

    What two tokens share lies between two neighbouring ends of either sequence, and
    every such stretch belongs to one token of each. No link crosses a common end.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    stretches = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(a_ends, stretches), np.searchsorted(b_ends, stretches)


class Aligner:
    """Aligns segments of texts and keeps what it found, by number.

    ``max_segments`` bounds the memory between two batches of texts: of a full memory,
    the half that was used more is kept.
    """

    def __init__(self, tokenizer, pieces: bytes, max_segments: int = 250_000):
        from sentencepiece import SentencePieceProcessor

        tokenizer.encode_special_tokens = True
        self.a, self.b = tokenizer, SentencePieceProcessor(model_proto=pieces)
        signs = byte_of_sign()
        vocab = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(signs.get(c, 0) for c in vocab.get(i, "")) for i in range(max(vocab) + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, own), np.int64) for own in (self.a_bytes, self.b_bytes))
        #: Each id as text, followed by what separates it from the next one, or by what ends its side of the group.
        self.spelled = [f"{i}{end}" for own, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for end in (",", last) for i in range(len(own))]
        self.lengths = np.fromiter(map(len, self.spelled), np.int64)
        self.max_segments = max_segments
        self.cuts = all("▁" not in n.lstrip("▁") for n in names) and all(
            self.a_ids([p])[0] == sum(self.a_ids(CUT.split(p)), []) for p in PROBES
        )
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per segment: tokens of both kinds, groups, links, and whether a tokenizer changes its bytes.
        self.sizes = np.zeros((0, 5), np.int64)
        #: The codes of all segments' links, one segment after another.
        self.codes = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def a_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def shrink(self) -> None:
        """Keep the segments that were used more, and count their uses anew."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: self.max_segments // 2])
        kept_links = np.zeros(len(self.uses), bool)
        kept_links[keep] = True
        self.codes = self.codes[np.repeat(kept_links, self.sizes[:, 3])]
        names = list(self.numbers)
        self.numbers = {names[old]: new for new, old in enumerate(keep.tolist())}
        self.groups = [self.groups[old] for old in keep.tolist()]
        self.sizes, self.uses = self.sizes[keep], np.zeros(len(keep), np.int64)

    def learn(self, new: list[str]) -> None:
        """Align segments that are not known yet, many in one run if none of them ends with white space."""
        runs, open_run, size = [], [], 0
        for segment in new:
            if segment[-1] in ENDS or not self.cuts:
                runs.append([segment])
                continue
            open_run.append(segment)
            size += len(segment)
            if size > RUN:
                runs.append(open_run)
                open_run, size = [], 0
        self.learn_runs(runs + [open_run] if open_run else runs)

    def learn_runs(self, runs: list[list[str]]) -> None:
        """Each run starts with a space, which the second tokenizer adds itself."""
        texts = ["".join(run) for run in runs]
        found_a, found_b = self.a_ids(texts), self.b.encode([t[1:] for t in texts], num_threads=1)
        good = []
        for run, text, a, b in zip(runs, texts, found_a, found_b):
            whole = text.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b)):
                good.append((run, a, b))
            elif len(run) > 1:
                self.learn_runs([[segment] for segment in run])
            else:
                self.keep(run, [""], np.array([[0, 0, 0, 0, 1]]), self.codes[:0])
        if good:
            segments = [s for run, _, _ in good for s in run]
            self.keep(segments, *self.aligned(segments, *(np.array([i for part in good for i in part[k]], np.int64) for k in (1, 2))))

    def aligned(self, segments: list[str], a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups, sizes and link codes of segments that follow one another, with the ids of both tokenizers."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_cuts, b_cuts = common_ends(a_ends, b_ends)
        in_a, in_b = links(a_ends, b_ends)
        ends = np.cumsum([len(s.encode()) for s in segments])
        upto = [np.searchsorted(own, ends, "right") for own in (a_ends, b_ends, a_ends[a_cuts - 1])]
        upto.append(np.searchsorted(in_a, upto[0]))
        # Write the ids group by group: those of the first kind, then those of the second.
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cuts - 1], b_last[b_cuts - 1] = 1, 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        signs = np.concatenate([a + len(self.a_bytes) * a_last, b + 2 * len(self.a_bytes) + len(self.b_bytes) * b_last])
        signs = signs[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")]
        text = "".join(map(self.spelled.__getitem__, signs.tolist()))
        edges = np.concatenate([[0], np.cumsum(self.lengths[signs])])[np.concatenate([[0], upto[0] + upto[1]])].tolist()
        groups = [text[i : k - 1] for i, k in zip(edges, edges[1:])]
        return groups, np.column_stack([np.diff(n, prepend=0) for n in upto] + [np.zeros(len(ends), np.int64)]), a[in_a] << 32 | b[in_b]

    def keep(self, segments: list[str], groups: list[str], sizes: np.ndarray, codes: np.ndarray) -> None:
        self.numbers.update(zip(segments, range(len(self.groups), len(self.groups) + len(segments))))
        self.groups += groups
        self.sizes = np.vstack([self.sizes, sizes])
        self.codes = np.concatenate([self.codes, codes])
        self.uses = np.concatenate([self.uses, np.zeros(len(segments), np.int64)])

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The segments of all texts in a row, by number, and the text each belongs to.

        Texts whose bytes either tokenizer changes have none, like empty and null ones.
        """
        parts = [(CUT.split(f" {t}") if self.cuts else [f" {t}"]) if t else [] for t in texts]
        flat = [s for own in parts for s in own]
        new = set(flat).difference(self.numbers)
        if new:
            self.learn(sorted(new))
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in parts])
        rows = np.fromiter(map(self.numbers.__getitem__, flat), np.int64, len(flat))
        changed = np.bincount(owner, self.sizes[rows, 4], len(texts)) > 0
        rows, owner = rows[~changed[owner]], owner[~changed[owner]]
        self.uses += np.bincount(rows, minlength=len(self.uses))
        return rows, owner


def worker_aligner(shared: Broadcast) -> Aligner:
    """This worker's aligner, kept between tasks and steps."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    files = shared.value
    if "aligner" not in files:
        files["aligner"] = Aligner(files["tokenizer"], files["pieces"])
    return files["aligner"]


def share_tokenizers(spark: SparkSession, a_file: str, b_file: str) -> Broadcast:
    """Send a byte-level file of the tokenizers library and a sentencepiece model to the executors."""
    with open(b_file, "rb") as source:
        pieces = source.read()
    first = share_tokenizer(spark, a_file)
    return spark.sparkContext.broadcast({"tokenizer": first.value["tokenizer"], "pieces": pieces})


def align_tokens(docs: DataFrame, shared: Broadcast, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links`` and ``row``.

    ``groups`` lists the ids of both tokenizers group by group, as in ``1,2|3;4|5,6``.
    ``links`` has a code for each pair of tokens that share a byte: the first id times
    2^32 plus the second. Null and empty texts, and those whose bytes a tokenizer
    changes, have no tokens: numbers are 0 and both lists are empty. Repeated rows are
    aligned each, and ``row`` tells them apart; other columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = worker_aligner(shared), TaskContext.get().partitionId() << 33
        for batch in in_slices(batches):
            if len(aligner.groups) > aligner.max_segments:
                aligner.shrink()
            row += batch.num_rows
            segments, owner = aligner.read(batch.column(1).to_pylist())
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            upto = np.vstack([np.zeros((1, 5), np.int64), np.cumsum(aligner.sizes[segments], axis=0)])[edges]
            groups = list(map(aligner.groups.__getitem__, segments.tolist()))
            # Where each link of each segment lies among the codes.
            many, first = aligner.sizes[segments, 3], np.cumsum(aligner.sizes[:, 3])[segments]
            places = np.arange(many.sum()) + np.repeat(first - np.cumsum(many), many)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(np.diff(upto[:, i])) for i in range(3)],
                    pa.array([";".join(groups[i:k]) for i, k in zip(edges, edges[1:])], pa.string()),
                    pa.ListArray.from_arrays(pa.array(upto[:, 3], pa.int32()), pa.array(aligner.codes[places])),
                    pa.array(np.arange(row - batch.num_rows, row)),
                ],
                ["id", "n_a", "n_b", "n_groups", "groups", "links", "row"],
            )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, links array<long>, row long"
    return texts.mapInArrow(align, schema).withColumnRenamed("id", id_column)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked: ``link``, ``a_id``, ``b_id``, ``n`` and ``best``.

    ``best`` marks the links whose count is the highest of their second token, ties
    included. Empty tables give no rows.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = kept(counts.select("link", F.shiftright("link", 32).alias("a_id"), F.col("link").bitwiseAND(0xFFFFFFFF).alias("b_id"), "n"), "link_counts")
    highest = counts.groupBy("b_id").agg(F.max("n").alias("highest"))
    return kept(counts.join(highest, "b_id").select("link", "a_id", "b_id", "n", (F.col("n") == F.col("highest")).alias("best")), "links")


def weigh_links(aligned: DataFrame, counts: DataFrame, common_links: int = 1 << 19) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``, the sum of what each link counts in the corpus.

    The ``common_links`` most frequent ones, nearly all of a text's, are looked up in a
    table that every worker holds; the others are joined with all counts. Texts' links
    are read in pieces of ``PIECE``, so a task's memory doesn't grow with a text. ``row`` is dropped.
    """
    top = counts.orderBy(F.desc("n"), "link").limit(common_links).select("link", "n", "best").toPandas().sort_values("link")
    common = aligned.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("link", "n", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = common.value
        for batch in batches:
            links = batch.column(1)
            codes, edges = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
            hit = known[at] == codes
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])
            missing = np.concatenate([[0], np.cumsum(~hit)])[edges]
            sums = [pa.array(v) for v in (np.diff(edges), total(best[at] & hit), total(n[at] * hit))]
            rare = pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(codes[~hit]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums, rare], ["row", "n_links", "n_best", "count_sum", "rare"])

    starts = F.sequence(F.lit(1), F.size("links"), F.lit(PIECE))
    pieces = aligned.where(F.size("links") > 0).select("row", F.explode(F.transform(starts, lambda i: F.slice("links", i, PIECE))).alias("links"))
    weighed = kept(pieces.mapInArrow(weigh, "row long, n_links long, n_best long, count_sum long, rare array<long>"), "weighed")
    rare = weighed.select("row", F.explode("rare").alias("link")).join(counts, "link")
    parts = weighed.drop("rare").union(rare.select("row", F.lit(0), F.col("best").cast("long"), "n"))
    names = ["n_links", "n_best", "count_sum"]
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    others = [c for c in aligned.columns if c not in ("links", "row")]
    return aligned.select("row", *others).join(sums, "row", "left").select(*others, *[F.coalesce(c, F.lit(0)).alias(c) for c in names])


def documents_aligned_across_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary match those of a sentencepiece one, for every document."""
    shared = share_tokenizers(spark, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    aligned = align_tokens(read(spark, tables, "documents"), shared)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    # Links repeat with the words, so they take little room when packed well.
    aligned = kept(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "row"), "aligned", compression="zstd")
    return weigh_links(aligned, count_links(aligned))
