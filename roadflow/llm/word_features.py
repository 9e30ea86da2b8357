"""Text featurization for the toxicity network: sliding word windows and per-word features.

Each word has two kinds of feature: the word itself and its character n-grams, which generalize to
spellings and suffixes not seen in training.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadflow.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    ranges,
    split_bytes,
    split_words,
    string_hashes,
    window_hashes,
)

WORDS, CHARACTERS = KINDS = ("words", "characters")

# Sizes are in UTF-8 bytes. Each word is padded with a space on both sides to mark its boundaries.
NGRAM_SIZES = (3, 4, 5)
EDGE_PUNCTUATION = "!\"'(),.:;?[]{}"

WORD_BATCH_SIZE = 10_000
MEMBER_BATCH_SIZE = 2**16


def _scatter_sum(
    targets: np.ndarray, sources: np.ndarray, values: np.ndarray, num_targets: int
) -> np.ndarray:
    """Sum ``values[sources]`` by target index into an array of length ``num_targets``."""
    sums = np.zeros(num_targets)
    for start in range(0, len(targets), MEMBER_BATCH_SIZE):
        batch = slice(start, start + MEMBER_BATCH_SIZE)
        np.add.at(
            sums,
            targets[batch],
            values.take(sources[batch]).astype(np.float64, copy=False),
        )
    return sums


@dataclass(frozen=True)
class FeatureBags:
    """A bag of features per distinct word, stored as parallel ``words`` and ``features`` arrays."""

    words: np.ndarray
    features: np.ndarray

    def among(self, known_hashes: np.ndarray) -> Self:
        """Keep only known features, encoded as indices into ``known_hashes`` and sorted by word."""
        feature_ids = (
            pc.index_in(self.features, pa.array(known_hashes)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(feature_ids >= 0)
        matches = matches[np.argsort(self.words[matches], kind="stable")]
        return type(self)(self.words[matches], feature_ids[matches])

    def of_words(self, word_ids: np.ndarray) -> Self:
        """Select the bags for ``word_ids``, reindexed by position. Bags must be sorted by word."""
        starts = np.searchsorted(self.words, word_ids)
        sizes = np.searchsorted(self.words, word_ids, "right") - starts
        return type(self)(
            parent_indices(sizes_to_offsets(sizes)),
            self.features[ranges(starts, sizes)],
        )

    def sum_by_word(self, values: np.ndarray, num_words: int) -> np.ndarray:
        """Sum the values of each word's features."""
        return _scatter_sum(self.words, self.features, values, num_words)

    def sum_by_feature(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum the values of the words that contain each feature."""
        return _scatter_sum(self.features, self.words, values, num_features)


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram in the vocabulary."""
    offsets, data = split_bytes(pc.binary_join_element_wise(" ", vocabulary, " ", ""))
    word_ids = parent_indices(offsets)
    byte_hashes = mix64(data)
    ngrams = []
    for size in NGRAM_SIZES:
        valid_starts = np.flatnonzero(word_ids[: 1 - size] == word_ids[size - 1 :])
        ngrams.append(
            (word_ids[valid_starts], window_hashes(byte_hashes, size)[valid_starts])
        )
    return tuple(map(np.concatenate, zip(*ngrams)))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, with words lowercased and surrounding punctuation stripped."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize an array of non-null texts."""
        offsets, codes, raw_vocabulary = split_words(texts)
        normalized = pc.ascii_trim(
            pc.utf8_lower(raw_vocabulary), EDGE_PUNCTUATION
        ).dictionary_encode()
        return cls(offsets, normalized.indices.to_numpy()[codes], normalized.dictionary)

    def hashed_bags(self, kind: str) -> Iterator[FeatureBags]:
        """Yield all hashed features of the given kind, one vocabulary batch at a time."""
        for start in range(0, len(self.vocabulary) + 1, WORD_BATCH_SIZE):
            batch = self.vocabulary[start : start + WORD_BATCH_SIZE]
            if kind == CHARACTERS:
                word_ids, hashes = _hash_char_ngrams(batch)
            else:
                word_ids = np.arange(len(batch))
                hashes = string_hashes(batch)
            yield FeatureBags(start + word_ids.astype(np.int32), hashes)

    def known_bags(
        self, known_hashes: Mapping[str, np.ndarray]
    ) -> dict[str, FeatureBags]:
        """Return the vocabulary's feature bags by kind, restricted to known features."""
        bags = {}
        for kind in KINDS:
            batches = [
                hashed.among(known_hashes[kind]) for hashed in self.hashed_bags(kind)
            ]
            word_ids, feature_ids = zip(
                *((batch.words, batch.features) for batch in batches)
            )
            bags[kind] = FeatureBags(
                np.concatenate(word_ids), np.concatenate(feature_ids)
            )
        return bags

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text window offsets and a matrix of token codes, one row per sliding window.

        The last window is aligned to the end of its text. A text shorter than ``width``, even an
        empty one, gets a single window padded with the code ``len(vocabulary)``.
        """
        max_starts = np.maximum(np.diff(self.offsets) - width, 0)
        counts = 1 - (-max_starts // stride)
        text_ids = parent_indices(sizes_to_offsets(counts))
        starts = np.minimum(
            stride * ranges(np.zeros_like(counts), counts), max_starts[text_ids]
        )
        indices = (self.offsets[text_ids] + starts)[:, None] + np.arange(width)
        indices[indices >= self.offsets[text_ids + 1, None]] = len(self.codes)
        return (
            sizes_to_offsets(counts),
            np.append(self.codes, len(self.vocabulary))[indices],
        )
