"""Hashed word shingles of whole texts, and when two sets of them count as near copies."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random number for each byte; capital letters A-Z have those of the small ones.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache
def _places(width: int) -> np.ndarray:
    """One odd factor for each place of a word in a shingle."""
    return mixed(np.arange(1001, 1001 + width, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            factors = np.full((2, size), ((_STEP,), (_BACK,)), np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up, self.down


_powers = _Powers()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``width`` words.

    Words are runs of characters other than spaces, tabs and line breaks, with A-Z as a-z. A
    text with fewer words than a shingle has one, the whole sequence; one without words has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(len(data))
    # A word's hash is a sum over its bytes by place, moved to where the text begins.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    places = _places(width)
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * places[i]
    return np.unique(mixed(total))


def are_near(common: int | np.ndarray, a: int | np.ndarray, b: int | np.ndarray, percent: int):
    """Whether sets of ``a`` and ``b`` shingles with ``common`` shared ones have a Jaccard similarity of ``percent``."""
    return 100 * common >= percent * (a + b - common)


def prefix_length(n: int, percent: int) -> int:
    """So many of a set's ``n`` shingles, first in any fixed order, hold one that every near copy has too."""
    return n - -(-percent * n // 100) + 1
