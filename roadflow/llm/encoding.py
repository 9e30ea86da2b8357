"""Task-local encoding of texts to token ids with a given tokenizer."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadflow.llm.arrays import sizes_to_offsets, ranges, split_words, text_slices

# Words separated by every kind of ASCII whitespace, to detect whitespace-sensitive tokenizers.
SPACING_PROBE = " The  road's\tbusy,\n\nat 17:45 \r\nété\x0bof the\x0c- . 車 "

MOST_REMEMBERED_WORDS = 1_500_000
BYTES_PER_CALL = 2 * 1024**2


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer does, without special tokens or truncation.

    If the tokenizer splits on whitespace and discards it, token ids are cached per distinct word.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self._ignores_spacing()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if not self.by_word:
            sizes, ids = self._encode_each(texts)
            return sizes_to_offsets(sizes), ids
        word_offsets, codes, vocabulary = split_words(texts)
        cache_idx = self._remember(vocabulary)
        starts = sizes_to_offsets(self._sizes)[cache_idx][codes]
        sizes = self._sizes[cache_idx][codes]
        return sizes_to_offsets(sizes)[word_offsets], self._ids[ranges(starts, sizes)]

    def _ignores_spacing(self) -> bool:
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        _, full_text_ids = self._encode_each(pa.array([SPACING_PROBE]))
        _, per_word_ids = self._encode_each(pa.array(SPACING_PROBE.split()))
        return np.array_equal(full_text_ids, per_word_ids)

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = [np.zeros(0, np.int32)]
        ids = [np.zeros(0, np.uint32)]
        for row_slice in text_slices(strings, BYTES_PER_CALL):
            batch = strings[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            sizes.append(np.fromiter(map(len, id_lists), np.int32))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return np.concatenate(sizes), np.concatenate(ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._sizes, self._ids = self._encode_each(self._words)

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache new words, and return the cache index of each vocabulary word."""
        if len(self._words) > MOST_REMEMBERED_WORDS:
            self._forget()
        # Build the hash table on the smaller side to keep it small.
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = vocabulary.take(cache_misses)
        sizes, ids = self._encode_each(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._sizes, self._ids = np.append(self._sizes, sizes), np.append(
            self._ids, ids
        )
        return cache_idx
