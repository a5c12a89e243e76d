"""64-bit hashing of words and word n-grams, for processing a single text within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, in order. The result is empty if there are fewer words."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= HASH_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    return windows


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    equals_previous = values[order[1:]] == values[order[:-1]]
    repeated = np.zeros(len(values), bool)
    repeated[order[1:][equals_previous]] = repeated[order[:-1][equals_previous]] = True
    return repeated
