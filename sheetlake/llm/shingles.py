"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Texts and bytes hashed at once, unless a single text is longer; work arrays take about 60 times the bytes.
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking 64-bit value per byte, the same for A-Z as for a-z."""
    lower = np.arange(256)
    lower[65:91] += 32
    return scrambled((lower.astype(np.uint64) + np.uint64(1)) * _BASE)


_VALUES = _byte_values()
_POWERS = np.ones(1, np.uint64)


def _powers(count: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < count:
        steps = np.full(count, _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[:count]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of bytes that aren't ASCII white space; A-Z count as a-z."""
    solid = np.concatenate(([False], ~_WHITE[data], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    within = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    # White space between words gets the value 0, so each sum may run to the next word.
    values = np.where(solid[1:-1], _VALUES[data], np.uint64(0)) * _powers(int(within.max()) + 1)[within]
    return starts, scrambled(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes.

    A shingle is five words in a row; a text of one to four words is a single
    shorter shingle; a text without words, or null, has none.
    """
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        yield from _sets_of_slice(texts.slice(first, TEXTS_AT_ONCE))


def _sets_of_slice(texts: pa.Array) -> Iterator[np.ndarray]:
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, side="right")) - 1)
        # A separator after each text keeps words apart that would touch.
        bounds = offsets[first:last + 1]
        joined = np.insert(data[bounds[0]:bounds[-1]], bounds[1:] - bounds[0], 0x20)
        starts, words = word_hashes(joined)
        cuts = np.searchsorted(starts, bounds - bounds[0] + np.arange(len(bounds)))
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for place in range(SHINGLE_WORDS):
            rolled = rolled * _BASE + words[place:place + len(rolled)]
        rolled = scrambled(rolled)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                short = int(b - a)
                for word in words[a:b].tolist():
                    short = (short * int(_BASE) + word) & _MASK
                yield scrambled(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)
        first = last
