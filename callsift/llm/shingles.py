"""Words, word shingles and their 64-bit hashes, computed per document with numpy.

Words are maximal runs of non-space characters after lower-casing A-Z, where
space is U+0020 and U+0009 to U+000D. On UTF-8 bytes that is exactly
``bytes.lower().split()``, so no regular expression is needed.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hashes one Python worker keeps before it starts afresh.
WORD_CACHE = 500_000


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash, computed on first use; emptied when full, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(ids))
    out = np.full(len(ids) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + ids[i : len(ids) - width + 1 + i])
    return np.unique(out)


def shared_count(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct values."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
