import random
import time
from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairsim.functions import fuzzy


def plain_partial_ratio(a, b):
    """Scores every matching-block window, without any pruning."""
    if a == b:
        return 100
    if not a or not b:
        return 0
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    scores = []
    for i, j, _n in SequenceMatcher(None, shorter, longer).get_matching_blocks():
        start = max(j - i, 0)
        r = SequenceMatcher(None, shorter, longer[start : start + len(shorter)]).ratio()
        if r > 0.995:
            return 100
        scores.append(r)
    return int(round(100 * max(scores)))


texts = st.text(alphabet="abcde é?!", max_size=30)


@settings(max_examples=300, deadline=None)
@given(texts, texts)
def test_partial_ratio_matches_unpruned_search(a, b):
    assert fuzzy.partial_ratio(a, b) == plain_partial_ratio(a, b)


@settings(max_examples=200, deadline=None)
@given(texts, texts)
def test_scores_in_range_and_equal_texts(a, b):
    for s in fuzzy.score_pair(a, b):
        assert 0 <= s <= 100
    if fuzzy.clean(a):
        assert fuzzy.score_pair(a, a) == (100, 100, 100, 100)


def test_asymmetry_and_cases():
    assert fuzzy.ratio("tide", "diet") != fuzzy.ratio("diet", "tide")
    assert fuzzy.qratio("hello  world", "world  peace") == 42
    assert fuzzy.token_sort_ratio("hello  world", "world  peace") == 64
    assert fuzzy.token_sort_ratio("", "") == 100
    assert fuzzy.qratio("", "") == 0
    assert fuzzy.token_set_ratio("", "why") == 0
    assert fuzzy.score_pair(None, "x") == (0, 0, 0, 0)


def test_popular_character_rule_switch():
    a = "abcd" * 60
    b = "x" + "abcd" * 55 + "yz"
    assert fuzzy.ratio(a, b, autojunk=False) > fuzzy.ratio(a, b, autojunk=True)


def test_udf_single_python_step(spark):
    from pyspark.sql import functions as F

    from pairsim.operators.pairs import pair_features

    df = spark.createDataFrame([(1, "a b", "a c")], "id long, question1 string, question2 string")
    plan = pair_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert pair_features(df).select(F.col("fuzz_ratio")).first()[0] == fuzzy.qratio("a b", "a c")


def test_blocks_equal_difflib():
    rng = random.Random(1)
    for _ in range(3000):
        alphabet = "ab" if rng.random() < 0.3 else "abcdefg hijk é"
        a, b = ("".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(2))
        want = SequenceMatcher(None, a, b, autojunk=False)
        shifts = {j - i for i, j, _ in want.get_matching_blocks()}
        assert {j - i for i, j, _ in fuzzy.matching_blocks(a, b, True)} == shifts
        assert not a + b or fuzzy.match_share(a, b, True) == want.ratio()


def test_scores_equal_difflib_on_stored_pairs(spark, tables):
    """The first two scores of every complete pair, by ``difflib`` itself."""
    from pairsim.operators.pairs import drop_incomplete, normalize_pairs

    pairs = normalize_pairs(drop_incomplete(spark.read.parquet(f"{tables}/question_pairs.parquet"))).select("question1", "question2").distinct()
    for a, b in pairs.collect():
        x, y = fuzzy.clean(a), fuzzy.clean(b)
        want = 0 if not x or not y else 100 if x == y else round(100 * SequenceMatcher(None, x, y).ratio())
        assert fuzzy.qratio(a, b) == want


def test_only_named_scores_are_computed(spark):
    df = spark.createDataFrame([("a b", "b a"), (None, "b")], "a string, b string")
    got = df.select(fuzzy.fuzzy_scores(F.col("a"), F.col("b"), names=("token_set_ratio",)).alias("s")).select("s.*").collect()
    assert [tuple(r) for r in got] == [(100,), (0,)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.none() | texts, texts), max_size=20), st.booleans())
def test_pairs_scored_together_equal_single_ones(pairs, autojunk):
    assert [tuple(row) for row in fuzzy.score_pairs(pairs, autojunk)] == [fuzzy.score_pair(*pair, autojunk) for pair in pairs]


def test_long_pairs_scored_together_equal_single_ones():
    pairs = [("ab " * 80, "ba " * 70), ("a" * 199, "b" + "a" * 198), ("ab", "ba")]
    for autojunk in (True, False):
        assert [tuple(row) for row in fuzzy.score_pairs(pairs, autojunk)] == [fuzzy.score_pair(*pair, autojunk) for pair in pairs]


def test_many_pairs_are_scored_together_faster():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    pairs = [tuple(" ".join(rng.choices(words, k=10)) for _ in range(2)) for _ in range(3000)]
    start = time.process_time()
    together = fuzzy.score_pairs(pairs)
    middle = time.process_time()
    assert [tuple(row) for row in together] == [fuzzy.score_pair(*pair) for pair in pairs]
    assert middle - start < time.process_time() - middle


def test_common_lengths_of_short_long_and_missing_texts(spark):
    pairs = [("xabcy", "zabc", 3), ("a😀b", "c😀b", 2), ("ab", "cd", 0), ("", "a", 0), (None, "a", None), ("ab " * 90, "b a" * 80, 240)]
    df = spark.createDataFrame(pairs, "a string, b string, want int")
    got = df.select("want", fuzzy.common_lengths(F.col("a"), F.col("b")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]
