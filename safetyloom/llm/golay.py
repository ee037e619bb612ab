"""Fuzzy keys from the binary Golay code: words that differ in at most two bits always share a key.

The [23, 12] Golay code is perfect: every 23-bit word lies within three bits
of exactly one codeword.  Two words at distance two have a word between them,
one bit from each, so the codewords nearest to a word and to its one-bit
neighbours, named by their 12 data bits, are keys with that property.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


@functools.lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each data part, and the correctable error of each remainder."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    parts = np.array([remainder(data << 11) for data in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[parts[error >> 11] ^ (error & 0x7FF)] = error
    return parts, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12 data bits of the codeword nearest to each 23-bit word."""
    parts, errors = _tables()
    return (words ^ errors[parts[words >> 11] ^ (words & 0x7FF)]) >> 11


def fuzzy_keys(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words of at most 23 ``bits``: the position of each key's word, and the key; no key twice for a word."""
    around = np.stack([words] + [words ^ (1 << b) for b in range(bits)], axis=1)
    keys = np.sort(nearest_codeword(around), axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(first)[0], keys[first]
