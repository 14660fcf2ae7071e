"""Pair features of two normalised texts, as Spark Column expressions.

Two tokenisations are used on purpose: ``space_pieces`` splits on single
spaces and keeps empty pieces (the word counts and word share), while
``ws_tokens`` splits on white-space runs (all other features). On normalised
text they differ wherever punctuation left double spaces.

Features marked *guarded* are 0 when either text has no tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.fuzzy import common_lengths
from pairsim.functions.text import ws_tokens
from pairsim.functions.vocab import STOP_WORDS

EPS = 1e-4

# Feature columns of the feature table, in their stored order.
WORD_OVERLAP = (
    "q1_len",
    "q2_len",
    "q1_num_words",
    "q2_num_words",
    "overlap_count",
    "total_num_words",
    "word_share",
)
TOKEN_RATIOS = (
    "cwc_min",
    "cwc_max",
    "csc_min",
    "csc_max",
    "ctc_min",
    "ctc_max",
    "last_word_eq",
    "first_word_eq",
)
LENGTHS = ("abs_len_diff", "mean_len", "longest_substr_ratio")
FUZZY = ("fuzz_ratio", "fuzz_partial_ratio", "token_sort_ratio", "token_set_ratio")
FEATURES = WORD_OVERLAP + TOKEN_RATIOS + LENGTHS + FUZZY

INT_FEATURES = frozenset(
    {
        "q1_len",
        "q2_len",
        "q1_num_words",
        "q2_num_words",
        "overlap_count",
        "total_num_words",
        "last_word_eq",
        "first_word_eq",
        "abs_len_diff",
        *FUZZY,
    }
)

# Named feature groups, used by the pairwise grids and the projection.
FEATURE_GROUPS: dict[str, tuple[str, ...]] = {
    "min_ratios": ("ctc_min", "cwc_min", "csc_min"),
    "max_ratios": ("ctc_max", "cwc_max", "csc_max"),
    "end_words": ("last_word_eq", "first_word_eq"),
    "lengths": ("mean_len", "abs_len_diff", "longest_substr_ratio"),
    "fuzzy": ("fuzz_ratio", "fuzz_partial_ratio", "token_sort_ratio", "token_set_ratio"),
}
PROJECTION_FEATURES: tuple[str, ...] = tuple(
    f for g in ("min_ratios", "max_ratios", "end_words", "lengths", "fuzzy") for f in FEATURE_GROUPS[g]
)


def stop_word_array(stop_words=STOP_WORDS) -> Column:
    return F.array(*[F.lit(w) for w in stop_words])


def space_pieces(text: Column) -> Column:
    """Split on single spaces, keeping empty pieces; '' gives ['']."""
    return F.split(text, " ", -1)


def content_words(tokens: Column, stops: Column | Sequence[str]) -> Column:
    """Distinct tokens that are not stop words."""
    if isinstance(stops, Column):
        return F.array_except(tokens, stops)
    return F.array_distinct(F.filter(tokens, lambda t: ~t.isin(*stops)))


def stop_words_in(tokens: Column, stops: Column | Sequence[str]) -> Column:
    """Distinct tokens that are stop words.

    Given as plain words, stop words are hashed once; an array column is hashed anew for each row.
    """
    if isinstance(stops, Column):
        return F.array_intersect(tokens, stops)
    return F.array_distinct(F.filter(tokens, lambda t: t.isin(*stops)))


def _ratio(num: Column, den: Column) -> Column:
    return num / (den + F.lit(EPS))


def _guarded(cond_empty: Column, value: Column, zero) -> Column:
    return F.when(cond_empty, F.lit(zero)).otherwise(value)


def word_overlap_columns(a: Column, b: Column) -> dict[str, Column]:
    """Lengths, single-space word counts, shared pieces, total and word share."""
    u1, u2 = space_pieces(a), space_pieces(b)
    n1, n2 = F.size(u1), F.size(u2)
    overlap = F.size(F.array_intersect(u1, u2))
    total = n1 + n2
    return {
        "q1_len": F.length(a),
        "q2_len": F.length(b),
        "q1_num_words": n1,
        "q2_num_words": n2,
        "overlap_count": overlap,
        "total_num_words": total,
        # Half-to-even rounding of the scaled value, as NumPy rounds.
        "word_share": F.rint(overlap / total * 100) / 100,
    }


def token_ratio_columns(t1: Column, t2: Column, stops: Column | Sequence[str]) -> dict[str, Column]:
    """Shared content-word, stop-word and token ratios; end-token equality. Guarded.

    A text without tokens shares none, so the ratios are 0 without a condition. Under one,
    Spark would look up the stop words again for each ratio.
    """
    empty = (F.size(t1) == 0) | (F.size(t2) == 0)
    s1, s2 = stop_words_in(t1, stops), stop_words_in(t2, stops)
    cs = F.size(F.array_intersect(s1, s2))
    ct = F.size(F.array_intersect(t1, t2))
    ns1, ns2 = F.size(s1), F.size(s2)
    # Distinct tokens are either stop words or content words.
    cw = ct - cs
    nw1, nw2 = F.size(F.array_distinct(t1)) - ns1, F.size(F.array_distinct(t2)) - ns2
    nt1, nt2 = F.size(t1), F.size(t2)
    ends_equal = lambda place: _guarded(
        empty, (F.try_element_at(t1, F.lit(place)) == F.try_element_at(t2, F.lit(place))).cast("int"), 0
    )
    return {
        "cwc_min": _ratio(cw, F.least(nw1, nw2)),
        "cwc_max": _ratio(cw, F.greatest(nw1, nw2)),
        "csc_min": _ratio(cs, F.least(ns1, ns2)),
        "csc_max": _ratio(cs, F.greatest(ns1, ns2)),
        "ctc_min": _ratio(ct, F.least(nt1, nt2)),
        "ctc_max": _ratio(ct, F.greatest(nt1, nt2)),
        "last_word_eq": ends_equal(-1),
        "first_word_eq": ends_equal(1),
    }


def length_columns(t1: Column, t2: Column) -> dict[str, Column]:
    """Token-count difference and mean; the longest-substring slot stays 0.0. Guarded."""
    empty = (F.size(t1) == 0) | (F.size(t2) == 0)
    nt1, nt2 = F.size(t1), F.size(t2)
    return {
        "abs_len_diff": _guarded(empty, F.abs(nt1 - nt2), 0),
        "mean_len": _guarded(empty, (nt1 + nt2) / 2.0, 0.0),
        "longest_substr_ratio": F.lit(0.0),
    }


def longest_common_substring(a: Column, b: Column) -> Column:
    """Length in code points of the longest string contained in both texts."""
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0)).otherwise(common_lengths(a, b))


def longest_substr_ratio(a: Column, b: Column) -> Column:
    """Longest common substring over the shorter length plus epsilon. Guarded."""
    t1, t2 = ws_tokens(a), ws_tokens(b)
    empty = (F.size(t1) == 0) | (F.size(t2) == 0)
    ratio = longest_common_substring(a, b) / (F.least(F.length(a), F.length(b)) + F.lit(EPS))
    return _guarded(empty, ratio, 0.0)


def bigrams(tokens: Column) -> Column:
    """Distinct adjacent token pairs joined by one space, sorted (binary order)."""
    nxt = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.zip_with(tokens, nxt, lambda x, y: F.concat(x, F.lit(" "), y))
    return F.array_sort(F.array_distinct(F.filter(pairs, lambda p: p.isNotNull())))


def jaccard_sim(t1: Column, t2: Column, stops: Column | Sequence[str]) -> Column:
    """Shared over combined distinct content words, plus epsilon; 0 where either text has no tokens."""
    w1, w2 = content_words(t1, stops), content_words(t2, stops)
    shared = F.size(F.array_intersect(w1, w2))
    return shared / (F.size(w1) + F.size(w2) - shared + F.lit(EPS))
