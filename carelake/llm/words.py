"""64-bit hashes of the words and word shingles of a text, computed in numpy.

Words are runs of characters other than the ASCII white space characters;
A-Z are lower-cased. Equal words have equal hashes everywhere; two different
words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up = np.cumprod(np.r_[_U(1), np.full(size - 1, _BASE, np.uint64)], dtype=np.uint64)
            cls.down = np.cumprod(np.r_[_U(1), np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)],
                                  dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, in order."""
    data = _LOWER[np.frombuffer((text or "").encode("utf-8"), np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. Fewer words, if
    any, make one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    combined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        combined = combined * _U(_BASE) + words[i:len(words) - size + 1 + i]
    return np.unique(mix(combined))
