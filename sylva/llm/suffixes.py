"""Suffix arrays by induced sorting, in numpy.

The sequential scans of induced sorting are done one bucket at a time: all suffixes of a
bucket place their left neighbours at once, and neighbours with the same first byte form
the bucket's next wave.  The number of steps follows the alphabet and the longest run of
one byte, not the text.
"""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.ones(n, bool)
    if len(differs):
        upto = np.searchsorted(differs, np.arange(differs[-1] + 1))
        at = differs[upto]
        smaller[: differs[-1] + 1] = text[at] < text[at + 1]
    return smaller


def induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, from the order of the leftmost-smaller ones in ``seeds``."""
    by_byte = seeds[np.argsort(text[seeds], kind="stable")]
    ends = np.searchsorted(text[by_byte], np.arange(size + 1))
    none = np.empty(0, seeds.dtype)

    def spread(found: np.ndarray, queues: list[list[np.ndarray]], same: int) -> np.ndarray:
        """Queue suffixes by first byte, in order; return those of the bucket at hand."""
        first = text[found]
        order = np.argsort(first, kind="stable")
        found, first = found[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        mine = none
        for part, byte in zip(np.split(found, cuts), first[np.concatenate([[0], cuts])].tolist(), strict=True):
            if byte == same:
                mine = part
            else:
                queues[byte].append(part)
        return mine

    def scan(larger: bool, buckets: range, later) -> list[np.ndarray]:
        queues: list[list[np.ndarray]] = [[] for _ in range(size)]
        done = [none] * size
        for byte in buckets:
            wave = np.concatenate(queues[byte]) if queues[byte] else none
            own = []
            while len(wave):
                own.append(wave)
                left = wave[wave > 0] - 1
                left = left[smaller[left] != larger]
                wave = spread(left, queues, byte) if len(left) else none
            done[byte] = np.concatenate(own) if own else none
            after = later(byte)
            left = after[after > 0] - 1
            left = left[smaller[left] != larger]
            if len(left):
                spread(left, queues, byte)
        return done

    large = scan(True, range(size), lambda byte: by_byte[ends[byte] : ends[byte + 1]])
    small = scan(False, range(size - 1, -1, -1), lambda byte: large[byte][::-1])
    # The last suffix has no right neighbour that could place it.
    small[text[-1]] = np.append(small[text[-1]], seeds.dtype.type(len(text) - 1))
    return np.concatenate([part for byte in range(size) for part in (large[byte], small[byte][::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in order.

    The last value of ``text`` must be 0 and occur nowhere else.
    """
    text = np.asarray(text)
    size = int(text.max()) + 1
    smaller = suffix_types(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(starts) < 2:
        return induced(text, smaller, starts, size)
    order = induced(text, smaller, starts, size)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    order = order[is_start[order]]
    return induced(text, smaller, starts[sorted_names(text, starts, order)], size)


def sorted_names(text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The order of the suffixes at ``starts``, given that of their substrings.

    Equal substrings get equal names.  The string of names is sorted by doubling: ranks
    of one name, then of two, four and more, until all differ.
    """
    n = len(starts)
    number = np.zeros(len(text), np.int64)
    number[starts] = np.arange(n)
    length = np.append(np.diff(starts), 1) + 1
    turn = number[order]
    one, two = turn[:-1], turn[1:]
    same = length[one] == length[two]
    pairs, at = np.flatnonzero(same), 0
    while len(pairs):
        equal = text[starts[one[pairs]] + at] == text[starts[two[pairs]] + at]
        same[pairs[~equal]] = False
        at += 1
        pairs = pairs[equal]
        pairs = pairs[length[one[pairs]] > at]
    rank = np.zeros(n, np.int64)
    rank[turn] = np.concatenate([[0], np.cumsum(~same)])
    reach = 1
    while rank.max() < n - 1:
        key = rank * (n + 1)
        key[:-reach] += rank[reach:] + 1
        turn = np.argsort(key, kind="stable")
        rank[turn] = np.concatenate([[0], np.cumsum(np.diff(key[turn]) > 0)])
        reach *= 2
    return np.argsort(rank)


def repeats_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Permuted common prefixes, held against ``length``.

    For each start in the text, whether its suffix shares ``length`` values with the one
    before it in ``order``.  Eight bytes are compared at a time, and only where all before
    were equal.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words[: len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(8 * i)
    left = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(len(text))) + length <= len(text)))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[words[left + at] == words[before[left] + at]]
    found = np.zeros(len(text), bool)
    found[left] = True
    return found
