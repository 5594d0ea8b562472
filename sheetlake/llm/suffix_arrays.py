"""Suffix arrays in numpy: finds which positions of a text start a string that recurs."""

from __future__ import annotations

import numpy as np

# Bytes packed into the first sort key, nine bits each.
FIRST_SYMBOLS = 7
LANES = 4096


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the text that follows them, by Larsson-Sadakane refinement.

    ``symbols`` are from 0 to 510; the end of the text comes before all of them.  Suffixes are first sorted by a few symbols.
    Each pass then doubles the sorted length: suffixes still equal are ordered by
    the rank of what follows them, and only groups of several suffixes are sorted again.
    """
    n = len(symbols)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(FIRST_SYMBOLS, np.int64))
    keys = np.zeros(n, np.int64)
    for place in range(FIRST_SYMBOLS):
        keys = (keys << 9) | padded[place:place + n]
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    del keys
    sizes = np.diff(np.append(heads, n))
    # The rank of a suffix is where its group begins; one more entry stands for the end of the text.
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.repeat(heads, sizes)
    slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    sorted_length = FIRST_SYMBOLS
    while len(slots):
        members = order[slots]
        pair = (rank[members] << 32) | (rank[np.minimum(members + sorted_length, n)] + 1)
        by_pair = np.argsort(pair)
        members, pair = members[by_pair], pair[by_pair]
        order[slots] = members
        new = np.append(True, pair[1:] != pair[:-1])
        sizes = np.diff(np.append(np.flatnonzero(new), len(slots)))
        rank[members] = np.repeat(slots[new], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        sorted_length *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to ``limit``, of what each position shares with its predecessor in ``order``.

    Kasai's rule: going on by one position loses at most one symbol.  The text is
    cut into many stretches that advance together.
    """
    n = len(symbols)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(symbols, np.full(limit + 1, -1, symbols.dtype))
    found = np.zeros(n, np.int16)
    step = -(-n // LANES)
    starts = np.arange(0, n, step)
    shared = np.zeros(len(starts), np.int64)
    for offset in range(step):
        here = starts + offset
        if here[-1] >= n:
            here, shared, starts = here[:-1], shared[:-1], starts[:-1]
        shared = np.maximum(shared - 1, 0)
        other = before[here]
        shared[other < 0] = 0
        active = np.flatnonzero((other >= 0) & (shared < limit))
        while len(active):
            length = shared[active]
            active = active[padded[here[active] + length] == padded[other[active] + length]]
            shared[active] += 1
            active = active[shared[active] < limit]
        found[here] = shared
    return found


def recurring(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start at another position."""
    order = suffix_order(symbols)
    shared = common_prefixes(symbols, order, length) >= length
    with_next = np.zeros(len(symbols), bool)
    with_next[order[:-1]] = shared[order[1:]]
    return shared | with_next
