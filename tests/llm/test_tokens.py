"""Token counts, files and packing against the tokenizers library itself."""

import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from pairsim.llm.encoding import TextEncoder, tokenizer_path
from pairsim.llm.packing import pack_documents, plan_patterns, slots
from pairsim.llm.token_counts import count_tokens
from pairsim.llm.token_files import read_token_files, write_token_files
from pairsim.llm.transducer import TokenCounter
from pairsim.storage import new_run_path

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
PARTS = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'ve", "'ll", "'d", "r", "v", "l", "the", " The", "ing", "12", "5", ".", "...", "&&&", "<|endoftext|>"]
PARTS += ["é", "ß", "İ", "漢字", "　", "\xa0", "\x1c", "́", "😀", "½", "ﬁ", "|", "<", "_"]


def odd_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)]


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counter_equals_the_library_for_any_chunk():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    counter = TokenCounter(tokenizer, max_states=500)
    for i, text in enumerate(odd_texts(3000)):
        want = len(library_ids(tokenizer, text))
        assert counter.count(text) == want
        assert counter.count(text, chunk_chars=1 + i % 7) == want


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoder_equals_the_library(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(tokenizer, max_segments=50)
    assert not encoder.whole
    for text in odd_texts(3000):
        assert encoder.encode(text) == array("I", library_ids(tokenizer, text)).tobytes()


ROWS = [(5, "Hello world"), (3, None), (9, ""), (1, "the " * 700), (None, "no id"), (5, "Hello again"), (7, "x" * 3000), (7, "x" * 3000)]


@pytest.fixture
def docs(spark):
    """Rows with nulls, repeats and columns named like the results."""
    return spark.createDataFrame([(i, t, 0, 0) for i, t in ROWS], "doc_id long, text string, n_tokens int, start int")


def test_counts_of_a_table(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    got = count_tokens(docs, tokenizer_path(BYTES)).collect()
    key = lambda row: (row[0] is not None, row[0], row[1:])
    want = [(i, len((t or "").encode()), len(library_ids(tokenizer, t))) for i, t in ROWS]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_token_files_round_trip(spark, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    folder = new_run_path(spark, "token_files")
    parts = write_token_files(docs, folder, tokenizer_path(BYTES))
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    want, start = [], 0
    for i, text in ordered:
        ids = array("I", [*library_ids(tokenizer, text), 2])
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, read_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert got == want
    assert sum(r.tokens for r in parts.collect()) == start


def test_token_files_of_an_empty_table(spark, docs):
    folder = new_run_path(spark, "token_files")
    write_token_files(docs.limit(0), folder, tokenizer_path(BYTES))
    assert read_token_files(spark, folder).count() == 0


def test_packing_keeps_every_token_once(spark, docs):
    capacity = 256
    tokenizer = Tokenizer.from_file(tokenizer_path(WORDS))
    got = pack_documents(docs, tokenizer_path(WORDS), capacity).collect()
    texts = {i: t for i, t in ROWS if i not in (5, 7)}
    for i, text in texts.items():
        ids = np.array([*library_ids(tokenizer, text), 2], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
        assert sum(r.length for r in pieces) == len(ids)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack_documents(docs.limit(0), tokenizer_path(WORDS)).count() == 0


def test_patterns_use_every_length_and_leave_little_room():
    rng = random.Random(1)
    histogram = {100: 100_000} | {rng.randint(1, 1000): rng.randint(1, 300) for _ in range(300)}
    patterns = plan_patterns(histogram, 1000)
    placed = {}
    for pattern, count in patterns:
        assert sum(length * each for length, each in pattern) <= 1000
        for length, each in pattern:
            placed[length] = placed.get(length, 0) + each * count
    assert placed == histogram
    assert sum(n * length for length, n in histogram.items()) > 0.98 * 1000 * sum(count for _, count in patterns)
    assert {row[0]: row[2] for row in sorted(slots(patterns))} == histogram
