"""Hashed character n-grams, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Characters turned into n-grams at a time, so that memory stays bounded for
# texts of any length.
PIECE_CHARS = 1_000_000


def gram_buckets(text: str, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers below ``2**bits`` of every character n-gram of ``text``
    with a length in ``sizes``, repeats included, one array for each size and
    piece of text.

    The text is lower-cased, and each run of white space, and the text's start
    and end, count as one blank, so n-grams tell word borders.
    """
    text = " " + " ".join(text.lower().split()) + " "
    longest = sizes[-1]
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS + longest - 1]
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = min(PIECE_CHARS, len(text) - start)
        hashed = np.zeros(len(chars), np.uint32)
        for size in range(1, longest + 1):
            if len(chars) < size:
                break
            hashed = hashed[:len(chars) - size + 1] * np.uint32(0x01000193) + chars[size - 1:]
            if size in sizes:
                mixed = (hashed[:starts] ^ (hashed[:starts] >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
                yield mixed >> np.uint32(32 - bits)


def gram_hashes(text: str, sizes: range) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams that :func:`gram_buckets` gives buckets of."""
    text = " " + " ".join(text.lower().split()) + " "
    longest = sizes[-1]
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS + longest - 1]
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = min(PIECE_CHARS, len(text) - start)
        hashed = np.zeros(len(chars), np.uint64)
        for size in range(1, longest + 1):
            if len(chars) < size:
                break
            hashed = hashed[:len(chars) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[size - 1:]
            if size in sizes:
                mixed = hashed[:starts] ^ (hashed[:starts] >> np.uint64(31))
                yield mixed * np.uint64(0xBF58476D1CE4E5B9 + 2 * size)
