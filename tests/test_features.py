import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairsim.functions import features as feat
from pairsim.functions.text import ws_tokens
from pairsim.operators.pairs import pair_features

CASES = {
    "A": ("how do i learn python", "how can i learn python fast"),
    "B": ("hello  world", "world  peace"),
    "C": ("", "why"),
    "D": ("", ""),
    "E": ("the the cat", "the the cat"),
}

# Expected values worked out by hand from the feature definitions.
EXPECTED = {
    "q1_len": [21, 12, 0, 0, 11],
    "q2_len": [27, 12, 3, 0, 11],
    "q1_num_words": [5, 3, 1, 1, 3],
    "q2_num_words": [6, 3, 1, 1, 3],
    "overlap_count": [4, 2, 0, 1, 2],
    "total_num_words": [11, 6, 2, 2, 6],
    "word_share": [0.36, 0.33, 0, 0.5, 0.33],
    "cwc_min": [0.99995, 0.499975, 0, 0, 0.9999],
    "cwc_max": [0.666644, 0.499975, 0, 0, 0.9999],
    "csc_min": [0.666644, 0, 0, 0, 0.9999],
    "csc_max": [0.666644, 0, 0, 0, 0.9999],
    "ctc_min": [0.799984, 0.499975, 0, 0, 0.666644],
    "ctc_max": [0.666656, 0.499975, 0, 0, 0.666644],
    "last_word_eq": [0, 0, 0, 0, 1],
    "first_word_eq": [1, 0, 0, 0, 1],
    "abs_len_diff": [1, 0, 0, 0, 0],
    "mean_len": [5.5, 2, 0, 0, 3],
    "longest_substr_ratio": [0, 0, 0, 0, 0],
    "fuzz_ratio": [79, 42, 0, 0, 100],
    "token_sort_ratio": [79, 64, 0, 100, 100],
}


@pytest.fixture(scope="module")
def case_rows(spark):
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in CASES.items()], "id string, question1 string, question2 string")
    return {r.id: r for r in pair_features(df).collect()}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_feature_cases(case_rows, name):
    got = [case_rows[k][name] for k in "ABCDE"]
    assert got == pytest.approx(EXPECTED[name], abs=1e-6)


def test_feature_order_and_types(case_rows):
    row = next(iter(case_rows.values()))
    assert list(row.asDict())[3:] == list(feat.FEATURES)
    for name in feat.FEATURES:
        assert isinstance(row[name], int if name in feat.INT_FEATURES else float), name


def test_jaccard_cases(spark):
    df = spark.createDataFrame(list(CASES.values()), "a string, b string")
    got = [
        r.j
        for r in df.select(
            feat.jaccard_sim(ws_tokens(F.col("a")), ws_tokens(F.col("b")), feat.stop_word_array()).alias("j")
        ).collect()
    ]
    assert got == pytest.approx([0.666644, 0.333322, 0, 0, 0.9999], abs=1e-6)


def _lcs(a, b):
    best = 0
    for i in range(len(a)):
        for j in range(i + 1, len(a) + 1):
            if j - i > best and a[i:j] in b:
                best = j - i
    return best


def _bigrams(t):
    return sorted({f"{x} {y}" for x, y in zip(t, t[1:])})


words = st.lists(st.sampled_from(["a", "b", "ab", "the", "cat", "is", "x"]), max_size=7)
spaced = words.map(lambda ws: " ".join(ws))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(spaced, spaced), min_size=1, max_size=8))
def test_substring_bigram_and_symmetry(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    out = df.select(
        "a",
        "b",
        feat.longest_common_substring(F.col("a"), F.col("b")).alias("lcs"),
        feat.bigrams(ws_tokens(F.col("a"))).alias("ba"),
        feat.longest_substr_ratio(F.col("a"), F.col("b")).alias("r1"),
        feat.longest_substr_ratio(F.col("b"), F.col("a")).alias("r2"),
    ).collect()
    for r in out:
        assert r.lcs == _lcs(r.a, r.b)
        assert r.ba == _bigrams(r.a.split())
        assert r.r1 == pytest.approx(r.r2)
        assert 0 <= r.r1 < 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(spaced, spaced), min_size=1, max_size=6))
def test_laws_and_swap(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, question1 string, question2 string")
    swapped = df.select("id", F.col("question2").alias("question1"), F.col("question1").alias("question2"))
    one = {r.id: r for r in pair_features(df).collect()}
    two = {r.id: r for r in pair_features(swapped).collect()}
    symmetric = [f for f in feat.FEATURES if not f.startswith(("q1_", "q2_", "fuzz", "token_"))]
    for i, r in one.items():
        s = two[i]
        assert r.word_share <= 0.5
        for lo, hi in (("cwc_min", "cwc_max"), ("csc_min", "csc_max"), ("ctc_min", "ctc_max")):
            assert r[lo] >= r[hi]
        for f in symmetric:
            assert math.isclose(r[f], s[f], abs_tol=1e-12), f
        assert (r.q1_len, r.q1_num_words) == (s.q2_len, s.q2_num_words)


def test_stop_words_given_as_words_or_as_a_column(spark):
    pairs = spark.createDataFrame([("what is the the best way", "the way is what"), ("", "a b"), ("is", "is"), (None, "a")], "a string, b string")
    t1, t2 = ws_tokens(F.col("a")), ws_tokens(F.col("b"))
    found = []
    for stops in (feat.STOP_WORDS, feat.stop_word_array()):
        columns = feat.token_ratio_columns(t1, t2, stops) | {"jaccard": feat.jaccard_sim(t1, t2, stops)}
        found.append([tuple(r) for r in pairs.select(*columns.values()).collect()])
    assert found[0] == found[1]
    assert found[0][0][:6] == tuple(n / (m + feat.EPS) for n, m in [(1, 1), (1, 2), (3, 3), (3, 3), (4, 4), (4, 6)])
    assert found[0][1] == (0,) * 9
