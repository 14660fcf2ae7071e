"""The blocks that ``difflib`` matches, for many pairs of short texts at once.

Matching takes the longest common block of two texts and goes on with what is left of
them on both sides. Here each round takes the next block of all pairs together: parts
of about the same lengths are laid side by side in one array, and the lengths of their
common runs are counted character by character for all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np

from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Texts of fewer characters can be matched together; their runs fit in one byte each.
SHORT = 200
#: Parts of texts whose lengths lie between the same two of these are matched together.
SIDES = np.array([2, 4, 8, 16, 24, 32, 48, 64, 96, 128, SHORT])
#: The most runs that are held at once, small enough for a processor's cache.
CELLS = 1_000_000


def coded(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row with a small number from 2 for each character, and the place where each text ends."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    seen = np.zeros(points.max(initial=0) + 1, bool)
    seen[points] = True
    numbers = np.cumsum(seen) + 1
    codes = numbers.astype(np.min_scalar_type(numbers[-1]))[points]
    return codes, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))


def _part(codes: np.ndarray, start: np.ndarray, length: np.ndarray, filler: int) -> np.ndarray:
    """One column for each part of the texts, filled up to the longest."""
    place = np.arange(length.max())[:, None]
    part = codes[np.minimum(start + place, len(codes) - 1)]
    part[place >= length] = filler
    return part


def _longest(codes: np.ndarray, a: np.ndarray, la: np.ndarray, b: np.ndarray, lb: np.ndarray) -> tuple:
    """Start in both texts and length of each longest common block, the leftmost on a tie."""
    x, y = _part(codes, a, la, 0), _part(codes, b, lb, 1)
    # The length of the common run that ends at each character of one and of the other text.
    runs = np.zeros((len(x) + 1, len(y) + 1, len(a)), np.uint8)
    same = np.empty(y.shape, bool)
    for i, character in enumerate(x):
        np.equal(y, character, out=same)
        run = runs[i + 1, 1:]
        np.add(runs[i, :-1], 1, out=run)
        np.multiply(run, same.view(np.uint8), out=run)
    every = np.arange(len(a))
    best = runs.max(1)
    end = best.argmax(0)
    size = best[end, every].astype(np.int64)
    return a + end - size, b + runs[end, :, every].argmax(1) - size, size


def _longest_blocks(codes: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Start in both texts and length of the longest common block of each pair of parts.

    ``parts`` holds where each part begins and ends in the first text, then in the second.
    """
    la, lb = parts[1] - parts[0], parts[3] - parts[2]
    kind = np.searchsorted(SIDES, la) * len(SIDES) + np.searchsorted(SIDES, lb)
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    a, b, la, lb, kind = parts[0, order], parts[2, order], la[order], lb[order], kind[order]
    edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
    blocks = np.empty((3, len(kind)), np.int64)
    for start, end in zip(edges, edges[1:]):
        step = max(1, CELLS // max(1, int(la[start:end].max() * lb[start:end].max())))
        for at in range(start, end, step):
            own = slice(at, min(at + step, end))
            blocks[:, order[own]] = _longest(codes, a[own], la[own], b[own], lb[own])
    return blocks


def longest_common_lengths(texts: Sequence[str], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The length of the longest string that both texts of each pair contain."""
    codes, ends = coded(texts)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    parts = np.stack([starts[first], ends[first], starts[second], ends[second]])
    filled = np.flatnonzero((parts[0] < parts[1]) & (parts[2] < parts[3]))
    lengths = np.zeros(len(first), np.int64)
    if len(filled):
        lengths[filled] = _longest_blocks(codes, parts[:, filled])[2]
    return lengths


def all_blocks(texts: Sequence[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The matching blocks of pairs of texts: number of the pair, start in both of its texts, length.

    ``first`` and ``second`` say which of the texts each pair consists of.
    """
    codes, ends = coded(texts)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    todo = np.stack([np.arange(len(first)), starts[first], ends[first], starts[second], ends[second]])
    found = [np.zeros((4, 0), np.int64)]
    while True:
        todo = todo[:, (todo[1] < todo[2]) & (todo[3] < todo[4])]
        if not todo.shape[1]:
            break
        blocks = _longest_blocks(codes, todo[1:])
        hit = blocks[2] > 0
        (pair, a, a_end, b, b_end), (i, j, size) = todo[:, hit], blocks[:, hit]
        found.append(np.stack([pair, i, j, size]))
        todo = np.concatenate([np.stack([pair, a, i, b, j]), np.stack([pair, i + size, a_end, j + size, b_end])], axis=1)
    pair, i, j, size = np.concatenate(found, axis=1)
    return pair, i - starts[first][pair], j - starts[second][pair], size


def shared_characters(texts: Sequence[str], first: np.ndarray, second: np.ndarray, kinds: int = 64) -> np.ndarray:
    """How many characters each pair of texts can have in common at most, whatever their order."""
    codes, ends = coded(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    counts = np.bincount(owner * kinds + codes % kinds, minlength=len(texts) * kinds).reshape(-1, kinds).astype(np.uint8)
    return np.minimum(counts[first], counts[second]).sum(1)
