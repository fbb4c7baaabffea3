"""Enhanced suffix arrays of token sequences, built with array operations.

A suffix array lists all suffixes in sorted order; with it goes the length of
the prefix that each suffix shares with the one before. Sorting doubles the
compared length in each pass and touches only suffixes that are still tied.
"""

from __future__ import annotations

import numpy as np


def _group_starts(new: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _changes(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _tied(new: np.ndarray) -> np.ndarray:
    tied = ~new
    tied[:-1] |= ~new[1:]
    return tied


def suffix_array(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and common-prefix lengths of an integer sequence.

    `common[i]` is the length of the prefix shared by the suffixes at
    `order[i - 1]` and `order[i]`; `common[0]` is 0. The last key must occur
    once, as must the key that ends each of several joined sequences.
    """
    n = len(keys)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(keys)
    new = _changes(keys[order])
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(new)
    levels, active, step = [rank], order[_tied(new)], 1
    while len(active):
        key = rank[active] * (n + 1) + rank[np.minimum(active + step, n - 1)]
        by = np.argsort(key)
        active, key = active[by], key[by]
        old, new = rank[active], _changes(key)
        rank = rank.copy()
        rank[active] = old + _group_starts(new) - _group_starts(_changes(old))
        levels.append(rank)
        active, step = active[_tied(new)], step * 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    common = np.zeros(n, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][left] == levels[level][right]
        size = same.astype(np.int64) << level
        left, right = np.minimum(left + size, n - 1), np.minimum(right + size, n - 1)
        common[1:] += size
    return order, common


def shared_prefixes(text: bytes, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of the places `begin` alone, up to a common prefix of `length` bytes (8 or more).

    Gives the order of the suffixes and for each place in it where its
    interval begins. Suffixes in one interval agree in their first `length`
    bytes. Each pass compares eight more bytes of the suffixes still tied.
    """
    words = np.ndarray(max(len(text) - 7, 0), ">u8", text, strides=(1,))
    order, interval, active = np.arange(len(begin)), np.zeros(len(begin), np.int64), np.arange(len(begin))
    for at in [*range(0, length - 8, 8), length - 8]:
        if not len(active):
            break
        word = words[begin[order[active]] + at].astype(np.uint64)
        by = np.argsort(word)
        rank = np.empty(len(by), np.int64)
        rank[by] = np.cumsum(_changes(word[by]))
        key = interval[active] * (len(active) + 1) + rank
        by = np.argsort(key)
        order[active], new = order[active[by]], _changes(key[by])
        interval[active] = active[_group_starts(new)]
        active = active[_tied(new)]
    return order, interval
