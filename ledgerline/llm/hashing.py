"""Hashes of words and word shingles, computed per text inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (two multiply and xor-shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order. Words end at ASCII white space; A-Z count as a-z; no text has no words."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k : len(words) - width + 1 + k]
    return np.unique(mix64(runs))
