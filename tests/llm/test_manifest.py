"""The hash tree against one that is built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pairsim.llm.manifest import DOCUMENT_COLUMNS, FAN, check_received_texts, folded, hash_tree

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def received(row):
    # Made up for the test: the texts of every fifth document arrive damaged, in lower case.
    return row[4].lower() if row[0] and row[0] % 5 == 0 and row[4] else row[4]


def climb(digests):
    """The top of a tree, and for each leaf the digests beside it, level by level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(at):
            start = place - place % FAN
            paths[i].append((digests[start:place], digests[place + 1 : start + FAN]))
            at[i] = place // FAN
        digests = [h(*digests[i : i + FAN]) for i in range(0, len(digests), FAN)]
    return digests[0], paths


def plain(rows):
    """All expected columns, by document id."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = climb([leaf(r) for r in groups[name]])
    root, above = climb([trees[n][0] for n in names])
    out = []
    for name, upper in zip(names, above):
        for row, lower in zip(groups[name], trees[name][1]):
            path = lower + upper
            own = leaf((*row[:4], received(row)))
            for left, right in path:
                own = h(*left, own, *right)
            proof = h(*(d for left, right in path for d in left + right))
            out.append((row[0], leaf(row), trees[name][0], root, proof, own, own == root))
    return sorted(out, key=repr)


def table(counts):
    rows = []
    for name, n in counts.items():
        rows += [(len(rows) + i, name, "en" if i % 3 else None, i, f"Text Ä {i}" if i % 7 else None) for i in range(n)]
    return rows


@pytest.mark.parametrize(
    "counts", [{"a": 1}, {"a": 16}, {"a": 17}, {None: 300, "": 1, "ä": 18, "b": 257, "B": 16}, {f"s{i}": 1 + i % 3 for i in range(40)}], ids=len
)
def test_tree_equals_a_plain_one(spark, counts):
    rows = table(counts)
    docs = spark.createDataFrame([(*r, received(r)) for r in rows], f"{SCHEMA}, received_text string").repartition(3)
    got = check_received_texts(docs)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)


def test_null_and_repeated_rows_are_leaves_each(spark):
    rows = [(None, None, None, None, None)] * 20 + [(None, None, None, 1, "x")] * 3 + [(5, "s", "en", 1, "x")] * 2
    docs = spark.createDataFrame([(*r, "clash") for r in rows], f"{SCHEMA}, size string")
    got = hash_tree(docs, DOCUMENT_COLUMNS, carry=("size",)).withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root) for r in got), key=repr) == sorted((p[:4] for p in plain(rows)), key=repr)
    assert all(r.again == r.root for r in got)


def test_empty_table_has_no_rows(spark):
    assert hash_tree(spark.createDataFrame([], SCHEMA), DOCUMENT_COLUMNS).count() == 0
