"""Near duplicates and benchmark passages against brute-force versions."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from pairsim.llm.decontamination import find_benchmark_passages, without_benchmark_passages
from pairsim.llm.simhash import close_pairs, near_duplicates, without_near_duplicates

WORDS = "the a of red green blue house tree river stone walks sleeps under over Été Straße 42".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def reachable(nodes, linked):
    """The smallest node that each one reaches, by search."""
    least = {}
    for start in sorted(nodes):
        if start in least:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo += [other for other in nodes if other not in least and linked(node, other)]
    return least


def slow_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_search_over_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "two words", "A B C", "a b c"]
    for _ in range(12):
        base = sentence(rng, 400)
        texts += [base, base, base + " end", base.replace("red", "rot", 1), base.upper()]
    rows = [(100 + i, t, "x", i) for i, t in enumerate(texts)]
    rows.append(rows[10])
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id int")
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    want = reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted((i, f"{prints[i]:016x}", want[i]) for i, *_ in rows)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_a_table_delivered_twice_keeps_no_copies(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i or None, sentence(rng, 300)) for i in range(5)], "doc_id long, text string")
    left = without_near_duplicates(docs.union(docs)).collect()
    assert sorted(map(tuple, left), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


def test_null_and_repeated_ids_stand_for_different_documents(spark):
    rng = random.Random(6)
    a, b, c, d = (sentence(rng, 300) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (1, a), (2, c), (2, d), (3, d), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(map(tuple, without_near_duplicates(docs).collect()), key=repr)
    assert left == sorted([(None, a), (None, b), (2, c), (2, d), (4, None)], key=repr)
    items = spark.createDataFrame([(1, a), (2, c)], "item_id long, text string")
    left = sorted(map(tuple, without_benchmark_passages(docs, items).collect()), key=repr)
    assert left == sorted([(None, b), (None, b), (2, d), (3, d), (4, None)], key=repr)


def test_close_pairs_are_all_found(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        values.add(value)
        for distance in (1, 2, 3, 3, 4):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), distance)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    assert sorted(map(tuple, got)) == sorted((a, b) for a in signed for b in signed if a < b and near(a, b))


def slow_passages(text, items):
    """Number of words, hit words and items, by comparing every window."""
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    own, hit, found = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for at in range(len(own) - n + 1):
            if tuple(own[at : at + n]) in windows:
                hit |= set(range(at, at + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [40, 1_000_000])
def test_passages_match_a_comparison_of_all_windows(spark, block_words):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 25, 12, 10, 10, 9, 4, 60])]
    items += [(8, None), (9, "..."), (10, items[0][1]), (11, "the the the the the the the the the the the the")]
    texts = [None, "", "?!", "the " * 50, items[5][1], items[3][1].upper().replace(" ", ", ")]
    for _ in range(60):
        source = rng.choice(items[:8])[1].split()
        start = rng.randrange(len(source))
        part = source[start : start + rng.randint(3, 25)]
        texts.append(f"{sentence(rng, rng.randint(0, 30))} {' '.join(part)} {sentence(rng, rng.randint(0, 30))}")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in find_benchmark_passages(docs, bench, block_words).collect()}
    want = {i: slow_passages(t, items) for i, t in enumerate(texts)}
    assert got == want
    left = without_benchmark_passages(docs, bench, block_words)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_without_items_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    got = find_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert sorted((r.n_words, r.hits, r["items"]) for r in got) == [(0, [], []), (2, [], [])]
    assert find_benchmark_passages(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
