"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020).

A text's profile is the sorted list of its shingle hashes, including duplicates: a shingle's weight
is its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from roadflow.llm.arrays import (
    GOLDEN_GAMMA,
    chain_hashes,
    list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    split_text_batches,
    window_hashes,
    word_hashes,
)

# The bits above the shingle hash hold the text index while a batch of texts is being sorted.
SHINGLE_BITS = 48
TEXT_BATCH_BYTES = 1024**2
SHINGLE_BATCH_SIZE = 4096

# Prevents rounding error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


def shingle_profiles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase up to 65,536 texts and return the offsets and values of their profiles.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    word_offsets, words = word_hashes(pc.utf8_lower(texts))
    lengths = np.diff(word_offsets)
    padded = np.maximum(lengths, width)
    words = np.insert(words, np.repeat(word_offsets[1:], padded - lengths), 0)
    sizes = padded - width + 1
    shingles = mix64(
        window_hashes(words, width)[ranges(sizes_to_offsets(padded)[:-1], sizes)]
    )

    offsets = sizes_to_offsets(sizes)
    packed = parent_indices(offsets).astype(np.uint64) << SHINGLE_BITS | shingles >> (
        64 - SHINGLE_BITS
    )
    return offsets, np.sort(packed) & (2**SHINGLE_BITS - 1)


def _compute_shingle_weights(
    offsets: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the profile index, hash and weight of each distinct shingle in each profile."""
    rows = parent_indices(offsets)
    runs = run_offsets(rows, shingles)
    return rows[runs[:-1]], shingles[runs[:-1]], np.diff(runs)


def compute_signatures(
    offsets: np.ndarray, shingles: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Compute a signature of ``size`` shingles for each profile.

    Two signatures match in a given slot with probability equal to their profiles' similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Every arrival
    goes to a random slot, and each slot keeps the earliest shingle. A process stops once its time
    passes the latest time held in any of its profile's slots.
    """
    rows, shingles, rates = _compute_shingle_weights(offsets, shingles)
    streams = shingles ^ mix64(np.array([seed]))
    elapsed = np.zeros(len(rows))

    min_times = np.full((len(offsets) - 1) * size, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    num_draws = 0
    while len(rows):
        # Few processes stay active for long, so draw more arrivals on each iteration.
        arrivals = np.arange(
            num_draws, num_draws := num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        bits = mix64(streams + (arrivals * GOLDEN_GAMMA)[:, None])
        times = (
            elapsed - np.cumsum(np.log(((bits >> 32) + 0.5) / 2**32), axis=0) / rates
        )
        slots = rows * size + ((bits & 0xFFFFFFFF) * np.uint64(size) >> 32).astype(
            np.int64
        )

        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = min_times[slots] == times
        signatures[slots[is_min]] = np.broadcast_to(shingles, is_min.shape)[is_min]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
        )
        rows = rows[active]
        shingles = shingles[active]
        rates = rates[active]
        streams = streams[active]
        elapsed = times[-1][active]
    return signatures.reshape(-1, size)


def probability_jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two profiles (Moulton and Jiang, 2018).

    For weights x and y, this sums 1 / sum_j max(x[j]/x[i], y[j]/y[i]) over shared shingles i.
    With shingles sorted by x/y, the maximum is the y term for j < i and the x term for j >= i.
    """
    first_runs = run_offsets(first)
    second_runs = run_offsets(second)
    _, first_indices, second_indices = np.intersect1d(
        first[first_runs[:-1]],
        second[second_runs[:-1]],
        assume_unique=True,
        return_indices=True,
    )
    x = np.diff(first_runs)[first_indices]
    y = np.diff(second_runs)[second_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = len(first) - (np.cumsum(x) - x)
    y_prefix_sum = len(second) - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Compute pairwise similarity upper bounds by treating a pair's shared shingles as one.

    The bound is exact when no shingle is repeated.
    """
    rows, shingles, weights = _compute_shingle_weights(offsets, shingles)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    entries = order[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = parent_indices(sizes_to_offsets(doc_freqs[doc_freqs > 1]))

    shared_weights = np.zeros((len(offsets) - 1,) * 2)
    for start, end in pairwise(run_offsets(columns // SHINGLE_BATCH_SIZE)):
        batch_entries = entries[start:end]
        batch_columns = columns[start:end] - columns[start]
        matrix = np.zeros((len(shared_weights), batch_columns[-1] + 1))
        matrix[rows[batch_entries], batch_columns] = weights[batch_entries]
        shared_weights += matrix @ np.sign(matrix).T
    overlap = shared_weights / np.diff(offsets)[:, None]
    return (
        overlap
        * overlap.T
        / np.maximum(overlap + overlap.T - overlap * overlap.T, TOLERANCE)
    )


def find_spanning_edges(
    offsets: np.ndarray, shingles: np.ndarray, components: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a spanning forest over ``components`` from profile pairs that meet ``threshold``."""
    profiles = np.split(shingles, offsets[1:-1])
    components = components.copy()
    edges = []
    cutoff = threshold - TOLERANCE
    for row, is_candidate in enumerate(
        np.triu(similarity_upper_bounds(offsets, shingles) >= cutoff, 1)
    ):
        for other in np.flatnonzero(is_candidate & (components != components[row])):
            disconnected = components[other] != components[row]
            if (
                disconnected
                and probability_jaccard(profiles[row], profiles[other]) >= cutoff
            ):
                components[components == components[other]] = components[row]
                edges.append((row, other))
    return np.array(edges, np.int64).reshape(-1, 2)


@dataclass(frozen=True)
class ProbMinHash:
    """LSH over ``shingle_words``-word shingles, with ``bands`` bands of ``rows`` signature slots.

    A pair with similarity s shares at least one bucket with probability 1 - (1 - s**rows)**bands.
    With the defaults, that is 0.9999 for a similarity of 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 42

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its profile ``digest`` and LSH ``buckets``, one per band."""
        return texts.mapInArrow(
            self._sketch, "doc_id long, digest binary, buckets array<long>"
        )

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its shingle ``profile``."""
        return texts.mapInArrow(self._profile, "doc_id long, profile array<long>")

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TEXT_BATCH_BYTES):
            offsets, shingles = shingle_profiles(batch["text"], self.shingle_words)
            signature = compute_signatures(
                offsets, shingles, self.bands * self.rows, self.seed
            )
            band_seeds = np.tile(mix64(np.arange(self.bands)), len(batch))
            buckets = reduce(
                chain_hashes, mix64(signature).reshape(-1, self.rows).T, band_seeds
            )
            digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": list(digests),
                    "buckets": list_array(
                        self.bands * np.arange(len(batch) + 1), buckets
                    ),
                }
            )

    def _profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, TEXT_BATCH_BYTES):
            profile = list_array(*shingle_profiles(batch["text"], self.shingle_words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "profile": profile})
