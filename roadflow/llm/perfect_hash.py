"""A minimal perfect hash, built as a cascade of bitmaps (Limasset et al., 2017).

Each level hashes the remaining keys into a bitmap. Keys without a collision set their bit, and
colliding keys move on to the next level. A key's slot is its rank: the number of set bits before
its own.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from roadflow.llm.arrays import mix64, sizes_to_offsets

# With two bits per remaining key, each level assigns about 60% of those keys.
BITS_PER_KEY = 2
MAX_LEVELS = 64


def key_hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash of each key, where a key is a row of integers."""
    hashes = mix64(np.full(len(keys), seed + 1))
    for column in keys.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (key_hashes(keys, level) % np.uint64(64 * num_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, using about 3.3 bits per key."""

    level_words: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash for the given distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_words = -(-BITS_PER_KEY * len(keys) // 64)
            bits = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(bits, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bits]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(sizes, np.concatenate([np.zeros(0, "<u8"), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.bitmap))
        level_starts = sizes_to_offsets(self.level_words)
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, num_words in enumerate(self.level_words):
            word, bit = np.divmod(_bit_positions(keys[pending], level, num_words), 64)
            word += level_starts[level]
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self.bitmap[word] & mask) != 0
            rank = word_ranks[word] + np.bitwise_count(self.bitmap[word] & (mask - 1))
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level sizes, then the bitmap."""
        header = np.array([len(self.level_words), *self.level_words], "<u8")
        return header.tobytes() + self.bitmap.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of :meth:`to_bytes`."""
        words = np.frombuffer(data, "<u8")
        bitmap_start = 1 + int(words[0])
        return cls(words[1:bitmap_start].astype(np.int64), words[bitmap_start:])
