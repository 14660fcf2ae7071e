"""Fuzzy string similarity of text pairs.

The four scores are integers from 0 to 100 built on the Ratcliff-Obershelp
matching of Python's ``difflib``: ``ratio`` is ``100 * 2M / (len a + len b)``
rounded half to even, where M counts the characters matched by taking the
longest common block and recursing on both sides.

* ``fuzz_ratio``: ratio of the cleaned texts, 0 if either cleans to empty.
* ``fuzz_partial_ratio``: best ratio of the shorter raw text against a window
  of the longer one, one window per matching block.
* ``token_sort_ratio``: ratio of the cleaned tokens sorted and re-joined.
* ``token_set_ratio``: best ratio among the shared sorted tokens and each side's
  shared-plus-remaining tokens.

Cleaning deletes code points 128 to 255, turns non-word characters into
spaces, lower-cases and trims. ``difflib`` ignores popular characters of a
second text of 200 or more characters (its autojunk rule); ``autojunk=False``
turns that off.

Scoring is quadratic in text length and has no JVM equivalent, so it runs as
one Arrow-batched pandas UDF that returns the scores asked for at once. It matches
the texts of a batch together (``score_pairs``); only texts of 200 or more
characters are matched one by one, by the functions for single pairs.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairsim.functions.blocks import SHORT, all_blocks, longest_common_lengths, shared_characters
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

_NONWORD = re.compile(r"(?ui)\W")
_DROP_LATIN1 = {c: None for c in range(128, 256)}


def clean(s: str) -> str:
    if not s.isascii():
        s = s.translate(_DROP_LATIN1)
    return _NONWORD.sub(" ", s).lower().strip()


def longest_common(a: str, b: str) -> tuple[int, int, int]:
    """Start in ``a``, start in ``b`` and length of the longest common block, the leftmost on a tie."""
    start, size, length = 0, 0, len(a)
    for i in range(length):
        end = i + size + 1
        while end <= length and a[i:end] in b:
            start, end = i, end + 1
        size = end - i - 1
        if end > length:
            break
    return start, b.find(a[start : start + size]), size


def matching_blocks(a: str, b: str, autojunk: bool) -> list[tuple[int, int, int]]:
    """The blocks that ``difflib`` matches, in any order, with the empty one at the end.

    Substring searches find them many times faster than its tables of positions.
    Only its rule for popular characters, in second texts of 200 characters or
    more, needs ``difflib`` itself.
    """
    if autojunk and len(b) >= 200:
        return [tuple(m) for m in SequenceMatcher(None, a, b).get_matching_blocks()]
    blocks, todo = [(len(a), len(b), 0)], [(a, b, 0, 0)]
    while todo:
        x, y, i, j = todo.pop()
        s, t, size = longest_common(x, y)
        if size:
            blocks.append((i + s, j + t, size))
            if s and t:
                todo.append((x[:s], y[:t], i, j))
            if s + size < len(x) and t + size < len(y):
                todo.append((x[s + size :], y[t + size :], i + s + size, j + t + size))
    return blocks


def match_share(a: str, b: str, autojunk: bool) -> float:
    """Twice the matched characters over the length of both texts."""
    return 2.0 * sum(size for _, _, size in matching_blocks(a, b, autojunk)) / (len(a) + len(b))


def ratio(a: str, b: str, autojunk: bool = True) -> int:
    if a == b:
        return 100
    if not a or not b:
        return 0
    return int(round(100 * match_share(a, b, autojunk)))


def _overlap_bound(counts: Counter, text: str, total: int) -> float:
    """Upper bound on ``ratio`` from shared character counts (difflib's quick ratio)."""
    shared = sum((counts & Counter(text)).values())
    return 2.0 * shared / (total + len(text)) if total + len(text) else 1.0


def partial_ratio(a: str, b: str, autojunk: bool = True) -> int:
    if a == b:
        return 100
    if not a or not b:
        return 0
    shorter, longer = (a, b) if len(a) <= len(b) else (b, a)
    # One window of the longer text per matching block, each scored once.
    starts = dict.fromkeys(
        max(j - i, 0) for i, j, _n in matching_blocks(shorter, longer, autojunk)
    )
    windows = [longer[s : s + len(shorter)] for s in starts]
    counts = Counter(shorter)
    bounded = sorted(
        ((_overlap_bound(counts, w, len(shorter)), w) for w in windows), key=lambda t: -t[0]
    )
    best = 0.0
    for bound, window in bounded:
        if bound <= best:
            break  # no later window can score higher than the best so far
        r = match_share(shorter, window, autojunk)
        if r > 0.995:
            return 100
        best = max(best, r)
    return int(round(100 * best))


def qratio(a: str, b: str, autojunk: bool = True) -> int:
    if not a or not b:
        return 0
    ca, cb = clean(a), clean(b)
    if not ca or not cb:
        return 0
    return ratio(ca, cb, autojunk)


def token_sort_ratio(a: str, b: str, autojunk: bool = True) -> int:
    sa = " ".join(sorted(clean(a).split())).strip()
    sb = " ".join(sorted(clean(b).split())).strip()
    return ratio(sa, sb, autojunk)


def token_set_ratio(a: str, b: str, autojunk: bool = True) -> int:
    ca, cb = clean(a), clean(b)
    if not ca or not cb:
        return 0
    ta, tb = set(ca.split()), set(cb.split())
    sect = " ".join(sorted(ta & tb))
    only_a = " ".join(sorted(ta - tb))
    only_b = " ".join(sorted(tb - ta))
    with_a = (sect + " " + only_a).strip()
    with_b = (sect + " " + only_b).strip()
    sect = sect.strip()
    return max(
        ratio(sect, with_a, autojunk),
        ratio(sect, with_b, autojunk),
        ratio(with_a, with_b, autojunk),
    )


#: The scores by name, in their order in the feature table.
SCORES = {
    "fuzz_ratio": qratio,
    "fuzz_partial_ratio": partial_ratio,
    "token_sort_ratio": token_sort_ratio,
    "token_set_ratio": token_set_ratio,
}


def score_pair(a, b, autojunk: bool = True, names=tuple(SCORES)) -> tuple:
    """The named scores of one pair; a missing text scores 0 everywhere."""
    if a is None or b is None:
        return (0,) * len(names)
    return tuple(SCORES[name](a, b, autojunk) for name in names)


def _percent(matched, total) -> np.ndarray:
    return np.rint(100 * (2.0 * matched / total)).astype(np.int64)


def _lengths(texts) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def _numbered(pairs) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct texts of some pairs, and which of them each pair consists of."""
    numbers = {text: n for n, text in enumerate(dict.fromkeys(text for pair in pairs for text in pair))}
    ends = np.array([(numbers[a], numbers[b]) for a, b in pairs], np.int64).reshape(-1, 2)
    return list(numbers), ends[:, 0], ends[:, 1]


def _matched(pairs) -> tuple[np.ndarray, ...]:
    """The matching blocks of pairs of short texts."""
    return all_blocks(*_numbered(pairs))


def _partial_ratios(pairs: list[tuple[str, str]], blocks: tuple[np.ndarray, ...]) -> np.ndarray:
    """``partial_ratio`` of pairs of unequal short texts, the shorter one first, from their matching blocks."""
    pair, i, j, _ = blocks
    short, long = (_lengths(side) for side in zip(*pairs))
    every = np.arange(len(pairs))
    # The empty block at the end counts too.
    starts = np.concatenate([np.maximum(j - i, 0), long - short])
    windows = np.unique(np.concatenate([pair, every]) * SHORT + starts)
    owner, start = windows // SHORT, windows % SHORT
    texts = [pairs[n][1][s : s + len(pairs[n][0])] for n, s in zip(owner.tolist(), start.tolist())]
    total = short[owner] + _lengths(texts)
    shared = shared_characters([a for a, _ in pairs] + texts, owner, len(pairs) + np.arange(len(texts)))
    bound = _percent(shared, total)
    order = np.lexsort((-bound, owner))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.searchsorted(owner, owner)
    best = np.zeros(len(pairs), np.int64)
    # The most promising window of each pair rules out most of the others.
    for promising in (place == 0, place == 1, place > 1):
        own = np.flatnonzero(promising & (bound > best[owner]))
        if len(own):
            found, _, _, size = _matched([(pairs[n][0], texts[w]) for n, w in zip(owner[own].tolist(), own.tolist())])
            np.maximum.at(best, owner[own], _percent(np.bincount(found, size, len(own)), total[own]))
    return best


def score_pairs(pairs: list[tuple], autojunk: bool = True, names=tuple(SCORES)) -> np.ndarray:
    """``score_pair`` of many pairs, one row each; short texts are matched together."""
    scores = np.zeros((len(pairs), len(names)), np.int64)
    asked: dict[tuple[str, str], int] = {}
    ratios: list[tuple[int, int, int]] = []
    partial: list[tuple[int, int, int]] = []
    cleaned = {text: clean(text) for pair in pairs if None not in pair for text in pair}

    def ask(row: int, column: int, a: str, b: str, into=ratios) -> None:
        into.append((row, column, asked.setdefault((a, b), len(asked))))

    for row, (a, b) in enumerate(pairs):
        if a is None or b is None:
            continue
        x, y = cleaned[a], cleaned[b]
        if max(len(a), len(b), len(x), len(y)) >= SHORT:
            scores[row] = score_pair(a, b, autojunk, names)
            continue
        for column, name in enumerate(names):
            if name == "fuzz_partial_ratio":
                if a == b:
                    scores[row, column] = 100
                elif a and b:
                    ask(row, column, *((a, b) if len(a) <= len(b) else (b, a)), into=partial)
                continue
            if name == "token_sort_ratio":
                first, second = " ".join(sorted(x.split())), " ".join(sorted(y.split()))
            elif not x or not y:
                continue
            elif name == "fuzz_ratio":
                first, second = x, y
            else:
                left, right = set(x.split()), set(y.split())
                shared = sorted(left & right)
                first, second = (" ".join(shared + sorted(only)) for only in (left - right, right - left))
                # The shared tokens begin both texts, so they match as one block.
                start, least = len(" ".join(shared)), min(len(first), len(second))
                scores[row, column] = round(100 * (2.0 * start / (start + least)))
            if first == second:
                scores[row, column] = 100
            elif first and second and scores[row, column] < 100:
                ask(row, column, first, second)
    if asked:
        texts = list(asked)
        pair, i, j, size = _matched(texts)
        percent = _percent(np.bincount(pair, size, len(texts)), _lengths([a + b for a, b in texts]))
        if ratios:
            row, column, n = np.array(ratios).T
            scores[row, column] = np.maximum(scores[row, column], percent[n])
        if partial:
            row, column, n = np.array(partial).T
            wanted, n = np.unique(n, return_inverse=True)
            place = np.full(len(texts), -1)
            place[wanted] = np.arange(len(wanted))
            own = place[pair] >= 0
            blocks = place[pair[own]], i[own], j[own], size[own]
            scores[row, column] = _partial_ratios([texts[w] for w in wanted.tolist()], blocks)[n]
    return scores


def fuzzy_scores(a: Column, b: Column, autojunk: bool = True, names=tuple(SCORES)) -> Column:
    """Struct of the named fuzzy scores of two text columns; others are not computed."""

    @F.pandas_udf(T.StructType([T.StructField(name, T.IntegerType()) for name in names]))
    def scores(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        pairs = list(zip(left.tolist(), right.tolist()))
        numbers = {pair: n for n, pair in enumerate(dict.fromkeys(pairs))}
        scores = score_pairs(list(numbers), autojunk, names)
        return pd.DataFrame(scores[[numbers[pair] for pair in pairs]], columns=list(names), dtype="int32")

    return scores(a, b)


def common_lengths(a: Column, b: Column) -> Column:
    """Length in code points of the longest string contained in both texts; NULL if one is missing."""

    @F.pandas_udf(T.IntegerType())
    def lengths(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = list(zip(left.tolist(), right.tolist()))
        found = dict.fromkeys(pairs)
        short = [pair for pair in found if None not in pair and max(map(len, pair)) < SHORT]
        found.update({pair: longest_common(*pair)[2] for pair in found.keys() - set(short) if None not in pair})
        found.update(zip(short, longest_common_lengths(*_numbered(short)).tolist()))
        return pd.Series([found[pair] for pair in pairs], dtype="Int32")

    return lengths(a, b)
