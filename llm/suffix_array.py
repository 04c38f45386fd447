"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

A text is an array of small numbers whose last one is 0 and the only 0.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 6  # characters with their types that fit into one 64-bit key


def classify(text: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the next one; the last one counts as smaller."""
    differs = text[:-1] != text[1:]
    at = np.where(differs, np.arange(len(text) - 1), len(text))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.append((text[:-1] < text[1:])[following], True)


def refine(rank: np.ndarray, key: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Tell apart the members ``open_`` of equally ranked groups by a further key.

    A rank is the number of smaller members, so other groups keep theirs.
    Returns the members that still share their rank."""
    order = np.lexsort((key, rank[open_]))
    members, own, keys = open_[order], rank[open_][order], key[order]
    at = np.arange(len(order))
    new_group = np.diff(own, prepend=-1) != 0
    new_key = new_group.copy()
    new_key[1:] |= keys[1:] != keys[:-1]
    rank[members] = own + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
    alone = new_key & np.append(new_key[1:], True)
    return members[~alone]


def sort_leftmost(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the suffixes that begin at leftmost-smaller characters.

    First the substrings up to the next such start are ranked, then runs of 2, 4,
    8, ... substrings by the ranks of their halves."""
    symbols = text.astype(np.uint64) * np.uint64(2) + smaller + np.uint64(1)
    lengths = np.append(np.diff(starts) + 1, 1)
    rank = np.zeros(len(starts), np.int64)
    open_, shared, step = np.arange(len(starts)), [], 0
    while len(open_):
        key = np.zeros(len(open_), np.uint64)
        for k in range(step, step + SYMBOLS):
            symbol = symbols[np.minimum(starts[open_] + k, len(text) - 1)]
            key = key << np.uint64(10) | np.where(k < lengths[open_], symbol, np.uint64(0))
        open_ = refine(rank, key, open_)
        step += SYMBOLS
        whole = lengths[open_] <= step
        shared.append(open_[whole])
        open_ = open_[~whole]
    open_, reach = np.concatenate(shared), 1
    while len(open_):
        after = open_ + reach
        key = np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1)
        open_ = refine(rank, key, open_)
        reach *= 2
    return starts[np.argsort(rank)]


def put(array: np.ndarray, ends: np.ndarray, found: np.ndarray, letters: np.ndarray, step: int) -> None:
    """Append positions to the open ends of their letters' buckets, in order."""
    order = np.argsort(letters, kind="stable")
    letters = letters[order]
    counts = np.bincount(letters, minlength=len(ends))
    nth = np.arange(len(letters)) - (np.cumsum(counts) - counts)[letters]
    array[ends[letters] + step * nth] = found[order]
    ends += step * counts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order.  Sorted leftmost-smaller suffixes induce
    the larger ones from left to right, and those the smaller ones from right to left."""
    text = text.astype(np.int16)
    smaller = classify(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = sort_leftmost(text, smaller, starts)
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    heads = tails - counts
    array = np.full(len(text), -1, np.int64)

    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=len(counts)))[:-1])
    filled = heads.copy()
    for letter in range(len(counts)):
        done = heads[letter]
        while done < filled[letter]:
            batch, done = array[done:filled[letter]], filled[letter]
            before = batch[batch > 0] - 1
            before = before[~smaller[before]]
            put(array, filled, before, text[before], 1)
        before = seeds[letter] - 1
        before = before[before >= 0]
        before = before[~smaller[before]]
        put(array, filled, before, text[before], 1)

    left = tails - 1
    array[0] = len(text) - 1
    left[0] = -1
    for letter in range(len(counts) - 1, -1, -1):
        done = tails[letter] - 1
        while done > left[letter]:
            batch, done = array[left[letter] + 1:done + 1][::-1], left[letter]
            before = batch[batch > 0] - 1
            before = before[smaller[before]]
            put(array, left, before, text[before], -1)
        batch = array[heads[letter]:filled[letter]][::-1]
        before = batch[batch > 0] - 1
        before = before[smaller[before]]
        put(array, left, before, text[before], -1)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start in text order: the suffix before it in the array, and the length
    of their common prefix.  A prefix is compared only where it isn't the rest of the
    one before it."""
    n = len(text)
    before = np.full(n, n - 1)
    before[array[1:]] = array[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (before == 0) | (text[at - 1] != text[before - 1])
    fresh[array[0]] = True
    starts = np.flatnonzero(fresh)
    others = before[starts]
    lengths = np.zeros(len(starts), np.int64)
    padded = np.append(text.astype(np.uint64), np.zeros(4, np.uint64))
    fours = padded[:-4] << np.uint64(48) | padded[1:-3] << np.uint64(32) | padded[2:-2] << np.uint64(16) | padded[3:-1]
    active = np.flatnonzero(starts != others)
    for width, words in ((4, fours), (1, text)):
        still = active
        while len(still):
            a, b = starts[still] + lengths[still], others[still] + lengths[still]
            inside = np.maximum(a, b) < n
            same = inside & (words[np.minimum(a, n - 1)] == words[np.minimum(b, n - 1)])
            still = still[same]
            lengths[still] += width
    latest = np.maximum.accumulate(np.where(fresh, np.cumsum(fresh) - 1, 0))
    return before, np.maximum(lengths[latest] - (at - starts[latest]), 0)
