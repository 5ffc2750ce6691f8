"""A minimal perfect hash function over 128-bit keys, at about 3.3 bits per key.

Each level is a bitmap with two slots per unassigned key. A key that hashes to a slot without a
collision sets that bit, and colliding keys move to the next level. A key's index is its rank: the
number of set bits before its own (Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal
perfect hashing for massive key sets", 2017).
"""

from typing import NamedTuple

import numpy as np

from faultlens.llm.words import mix64

KEYS_PER_WORD = 32


class PerfectHash(NamedTuple):
    """Maps n keys to the indices 0 to n - 1. A key is a row of two 64-bit integers.

    ``words`` holds the concatenated bitmaps; ``set_before`` counts the set bits before each word.
    """

    words: np.ndarray
    set_before: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            n_words = len(keys) // KEYS_PER_WORD + 1
            slots = _hash_to_slots(keys, len(levels), n_words)
            is_singleton = np.bincount(slots, minlength=64 * n_words) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[slots]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        set_bits = np.bitwise_count(words).astype(np.int64)
        return cls(
            words,
            np.cumsum(set_bits) - set_bits,
            np.fromiter(map(len, levels), np.int64),
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. Unknown keys get either -1 or the index of an unrelated key."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word_idx, bit_idx = np.divmod(
                _hash_to_slots(keys[pending], level, n_words) + 64 * word_offset, 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self.words[word_idx] & mask != 0
            rank = self.set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - 1)
            )
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return indices


def _hash_to_slots(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    halves = keys.astype(np.uint64)
    return (mix64(halves[:, 0] + mix64(halves[:, 1] + level)) % (64 * n_words)).astype(
        np.int64
    )
