"""Hashes of runs of words."""

from __future__ import annotations

import numpy as np

#: Odd multipliers, one for each independent hash.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text in UTF-8."""
    from xxhash import xxh64_intdigest

    words = text.split()
    return np.fromiter(map(xxh64_intdigest, words), "uint64", len(words))


def run_hashes(words: np.ndarray, size: int, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
    """A hash of every run of `size` consecutive words, from the words' hashes."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, "uint64")
    by, total = np.uint64(multiplier), words[:n].copy()
    for k in range(1, size):
        total *= by
        total += words[k:k + n]
    return total * by + np.uint64(size)
