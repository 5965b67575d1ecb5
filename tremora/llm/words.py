"""Words of a text as arrays of 64-bit hashes, and hashes of word windows.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. In UTF-8 these six never occur inside another
character, so whole texts are split as bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same words as a regular expression, for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class WordHasher(dict):
    """Hashes words, remembering up to ``limit`` of them between texts."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit and len(word) < 64:
            self[word] = value
        return value

    def hashes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words (none if there are fewer).

    Built by doubling: the hash of a window of 2n words joins those of its halves.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, have, size = None, 0, words, 1
    while True:
        if length & size:
            part = have[done : done + n]
            out = part if out is None else out + part * np.uint64(pow(_BASE, done, _MASK + 1))
            done += size
        if done == length:
            return mixed(out)
        have = have[:-size] + have[size:] * np.uint64(pow(_BASE, size, _MASK + 1))
        size *= 2


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any bits of them can serve as a key."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
