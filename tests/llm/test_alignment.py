"""Alignment of two tokenizers against a plain search over all token pairs."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pairsim.llm.alignment import Aligner, align_tokens, count_links, documents_aligned_across_tokenizers, share_tokenizers, weigh_links
from pairsim.llm.encoding import tokenizer_path

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
PARTS = [" ", "  ", "\n", "\t", "the", " The", "ing", "12", "...", "<|endoftext|>", "<s>", "</s>", "<0x41>", "é", "漢字", "　", "\xa0", "\x1c", "😀", "ﬁ", "réeux", "▁"]


def plain(texts):
    """Groups and links of each text by comparing every token with every other."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    out = []
    for text in texts:
        full = f" {text or ''}".encode()
        ids = a.encode(full.decode(), add_special_tokens=False)
        pieces = [b.id_to_piece(i) for i in b.encode(text or "")]
        sizes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(sizes) != full:
            out.append(([], []))
            continue
        spans = lambda lengths: [(sum(lengths[:i]), sum(lengths[: i + 1])) for i in range(len(lengths))]
        a_spans, b_spans = spans([len(t) for t in ids.tokens]), spans([len(p) for p in sizes])
        b_ids = b.encode(text)
        pairs = [(x, y) for x, s in zip(ids.ids, a_spans) for y, t in zip(b_ids, b_spans) if s[0] < t[1] and t[0] < s[1]]
        groups, start = [], 0
        for end in sorted({s[1] for s in a_spans} & {t[1] for t in b_spans}):
            inside = lambda ids, spans: ",".join(str(i) for i, s in zip(ids, spans) if start <= s[0] < end)
            groups.append(f"{inside(ids.ids, a_spans)}|{inside(b_ids, b_spans)}")
            start = end
        out.append((groups, pairs))
    counts = Counter(p for _, pairs in out for p in pairs)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), ";".join(groups)) for groups, pairs in out
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return [None, "", " ", "\n", "a ", "odd ▁ sign"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(300)] + ["the thing  "] * 3


@pytest.mark.parametrize("common", [1, 20, 1 << 19])
def test_alignment_equals_a_search_over_all_pairs(spark, texts, common):
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, n int")
    aligned = align_tokens(docs, share_tokenizers(spark, A, B))
    rows = weigh_links(aligned, count_links(aligned), common).collect()
    got = sorted((r.n_links, r.n_best, r.count_sum, r.groups) for r in rows)
    assert got == sorted(plain(texts))
    assert Counter(r.doc_id for r in rows) == Counter(i if i % 9 else None for i in range(len(texts)))
    assert all(r.n_groups == len(r.groups.split(";")) if r.groups else r.n_a == r.n_b == r.n_groups == 0 for r in rows)


def test_forgetting_segments_changes_nothing(texts):
    with open(B, "rb") as source:
        pieces = source.read()
    small, large = (Aligner(Tokenizer.from_file(A), pieces, max_segments=n) for n in (3, 10**6))
    assert small.cuts
    for text in texts:
        found = [";".join(aligner.groups[s] for s in aligner.read([text])[0]) for aligner in (small, large)]
        assert found[0] == found[1]
        if len(small.groups) > small.max_segments:
            small.shrink()
    assert len(small.groups) <= 3 < len(large.groups)


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align_tokens(docs, share_tokenizers(spark, A, B))
    assert count_links(aligned).count() == weigh_links(aligned, count_links(aligned)).count() == 0


def test_registered_digests_follow_from_the_groups(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    want = {d.doc_id: p for d, p in zip(docs, plain([d.text if d.text is None or len(d.text) < 3000 else None for d in docs]))}
    rows = documents_aligned_across_tokenizers(spark, tables).collect()
    assert len(rows) == len(docs)
    for row in rows:
        links, _, _, groups = want[row.doc_id]
        if links:
            assert (row.n_links, row.groups_sha256) == (links, hashlib.sha256(groups.encode()).hexdigest())
