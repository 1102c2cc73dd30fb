"""Word shingles of a text and their MinHash signature, as plain NumPy helpers.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct shingles of ``size`` consecutive words; a text of
fewer words has one shingle, the whole sequence; a text without words has none.
Shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 256


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_digest(shingles: np.ndarray) -> bytes:
    """128-bit name of a shingle set: equal sets, and only they, share it."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def multipliers(count: int, seed: int = 11) -> np.ndarray:
    """Odd 32-bit factors; each one permutes the 32-bit integers."""
    return np.random.default_rng(seed).integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest permuted 32-bit hash of a non-empty set under each factor."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for start in range(0, len(low), _CHUNK):
        part = factors[:, None] * low[None, start : start + _CHUNK]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def shared_count(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted distinct arrays."""
    return len(np.intersect1d(a, b, assume_unique=True))
