"""Hashed word shingles of texts, computed with NumPy."""

from __future__ import annotations

import functools
import sys

import numpy as np

SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _alphanumeric() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(sys.maxunicode + 1)])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word: runs of letters and digits, in lower case."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    inside = _alphanumeric()[codes]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.empty(0, dtype="uint64")
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    letters = mix((codes[at].astype("uint64") << np.uint64(32)) + place.astype("uint64"))
    return mix(np.add.reduceat(letters, first))


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    A text with fewer words has one shingle of all its words, one without words has none.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, dtype="uint64")
    for i in range(size):
        runs = mix(runs + words[i : len(words) - size + 1 + i])
    return np.unique(runs)
