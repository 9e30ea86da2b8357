"""CGK edit distance embedding (Chakraborty et al., 2016) with bit-sampling LSH.

At each step, a random walk emits the symbol at its pointer, and a random bit derived from the step
and the symbol decides whether the pointer advances. Two walks misaligned by an edit soon
resynchronize, so strings with a small edit distance have embeddings with a small Hamming distance.
An LSH key hashes the symbols emitted at sampled steps. Multiple walks, each with its own samples,
increase recall.

A window's walk doesn't depend on where the window ends, so one walk per start position yields the
keys for all item lengths. A walk is pruned once its key prefix matches no item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from roadflow.llm.arrays import ranges

# One step is sampled from each stratum. Strata widen so that keys are selective early on and long
# items don't have to match at many more positions than short ones.
MIN_STRATUM_WIDTH = 3
STRATUM_GROWTH = 1.3

# The standard embedding length, after which a walk has almost surely consumed its string.
STEPS_PER_SYMBOL = 3

# Keys with fewer samples match too many windows for a Bloom filter lookup to be worthwhile.
FIRST_CHECKED_SAMPLE = 4
FILTER_BITS_PER_KEY = 32
KEY_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class RandomWalk:
    """One LSH repetition: two random bytes per step (``coins``) and sampled steps (``samples``)."""

    coins: np.ndarray
    samples: list[int]

    @classmethod
    def draw(cls, rng: np.random.Generator, max_length: int) -> Self:
        """Generate a walk for strings of up to ``max_length`` symbols. Step 0 is always sampled."""
        samples, stratum_start = [0], MIN_STRATUM_WIDTH
        while stratum_start < STEPS_PER_SYMBOL * max_length:
            stratum_end = max(
                stratum_start + MIN_STRATUM_WIDTH, round(stratum_start * STRATUM_GROWTH)
            )
            samples.append(int(rng.integers(stratum_start, stratum_end)))
            stratum_start = stratum_end
        return cls(rng.integers(0, 256, (stratum_start, 2), np.uint8), samples)

    def advance(
        self, symbols: np.ndarray, pointers: np.ndarray, keys: np.ndarray, level: int
    ) -> None:
        """Advance ``pointers`` to the next sample and hash its symbol into ``keys``, in place."""
        for factor, addend in self.coins[
            self.samples[max(level - 1, 0)] : self.samples[level]
        ]:
            pointers += (symbols.take(pointers, mode="clip") * factor + addend) >> 7
        keys ^= keys >> 15
        keys += symbols.take(pointers, mode="clip")
        keys *= KEY_MULTIPLIER

    def keys_within(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each sample, yield the IDs and key prefixes of strings whose walk is in bounds."""
        string_ids = np.arange(len(starts))
        pointers = starts.copy()
        keys = np.ones(len(starts), np.uint32)
        for level in range(len(self.samples)):
            self.advance(symbols, pointers, keys, level)
            in_bounds = pointers < ends[string_ids]
            string_ids = string_ids[in_bounds]
            pointers = pointers[in_bounds]
            keys = keys[in_bounds]
            if not len(string_ids):
                return
            yield string_ids, keys.copy()


@dataclass(frozen=True)
class KeyTable:
    """LSH table of string keys for one random walk.

    ``begun`` is a Bloom filter of all key prefixes. For each sample count, ``keys`` holds the
    sorted complete keys and ``strings`` holds the corresponding string IDs.
    """

    walk: RandomWalk
    begun: np.ndarray
    keys: list[np.ndarray]
    strings: list[np.ndarray]

    @classmethod
    def build(
        cls,
        walk: RandomWalk,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_samples: np.ndarray,
    ) -> Self:
        """Index the strings in ``symbols`` whose keys meet their ``min_samples`` threshold."""
        levels = list(walk.keys_within(symbols, starts, ends))
        sample_counts = np.bincount(
            np.concatenate([string_ids for string_ids, _ in levels])
        )
        eligible = sample_counts >= min_samples
        prefixes = np.concatenate(
            [keys[eligible[string_ids]] for string_ids, keys in levels]
        )
        hash_bits = (FILTER_BITS_PER_KEY * len(prefixes)).bit_length()
        bloom_filter = np.zeros(2**hash_bits, bool)
        bloom_filter[prefixes >> (32 - hash_bits)] = True

        keys_by_level, ids_by_level = [], []
        for level, (string_ids, keys) in enumerate(levels):
            complete = np.flatnonzero(
                eligible[string_ids] & (sample_counts[string_ids] == level + 1)
            )
            complete = complete[np.argsort(keys[complete])]
            keys_by_level.append(keys[complete])
            ids_by_level.append(string_ids[complete])
        return cls(
            walk,
            np.packbits(bloom_filter, bitorder="little"),
            keys_by_level,
            ids_by_level,
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window starts and string IDs of LSH key collisions."""
        pointers = starts.copy()
        keys = np.ones(len(starts), np.uint32)
        shift = 32 - (8 * len(self.begun) - 1).bit_length()
        for level, (indexed_keys, string_ids) in enumerate(
            zip(self.keys, self.strings)
        ):
            self.walk.advance(symbols, pointers, keys, level)
            if level >= FIRST_CHECKED_SAMPLE:
                slots = keys >> shift
                filter_bits = self.begun.take(slots >> 3) >> (
                    slots.astype(np.uint8) & 7
                )
                candidates = np.flatnonzero((filter_bits & 1).view(bool))
                starts = starts[candidates]
                pointers = pointers[candidates]
                keys = keys[candidates]
                if not len(starts):
                    return
            if len(indexed_keys):
                lower_bounds = np.searchsorted(indexed_keys, keys)
                counts = np.searchsorted(indexed_keys, keys, "right") - lower_bounds
                yield np.repeat(starts, counts), string_ids[
                    ranges(lower_bounds, counts)
                ]
