"""Minimal perfect hashing of fixed sets of 128-bit keys, in array arithmetic.

Every key of the set gets a number of its own from 0 to n - 1, from about four bits a key.
Keys are placed level by level: those that are alone at their place of a level's bit array set
a bit there, the others go on to the next level.  A key's number is how many bits are set
before its own ("Fast and scalable minimal perfect hashing for massive key sets", Limasset et
al., 2017).
"""

from __future__ import annotations

import numpy as np

from trendwindows.llm.textbytes import combine, mix

PLACES_PER_KEY = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.full(len(keys), level + 1, np.uint64)
    return combine(combine(mix(salt), keys[:, 0]), keys[:, 1]) % np.uint64(size)


class PerfectHash:
    """Numbers for the keys of a set; any other key gets some number too, or -1."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        ones = np.bitwise_count(words).astype(np.int64)
        self._before = np.cumsum(ones) - ones

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct ``keys``, an array of two uint64 columns."""
        levels = []
        while len(keys):
            size = -(-len(keys) * PLACES_PER_KEY // 64) * 64
            at = _places(keys, len(levels), size).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        return cls(words, np.array([len(x) for x in levels], np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        open_rows, first = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words.tolist()):
            at = _places(keys[open_rows], level, n_words * 64)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            rest = self.words[word] >> bit
            hit = (rest & np.uint64(1)).astype(bool)
            lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            number = self._before[word] + np.bitwise_count(lower)
            found[open_rows[hit]] = number[hit]
            open_rows, first = open_rows[~hit], first + n_words
        return found
