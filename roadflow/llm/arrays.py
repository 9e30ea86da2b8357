"""NumPy and Arrow helpers for use inside Spark tasks.

Nested lists use the Arrow layout: a flat array of values, and an ``offsets`` array holding the
start of each list followed by the end of the last one.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadflow.memory import release_freed_memory

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Per-row overhead added to the text size, to cap the number of short rows in a slice.
ROW_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer, which is collision-free."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= MIX_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= MIX_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sorted_order(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort over unsigned integer columns, with the first as the primary sort key.

    Packing the row index into each key and sorting the keys directly is several times faster than
    an indirect sort.
    """
    index_bits = len(columns[0]).bit_length()
    order = None
    indices = np.arange(len(columns[0]), dtype=np.uint64)
    for column in (column.view(np.uint64) for column in reversed(columns)):
        for shift in range(0, int(column.max(initial=1)).bit_length(), 64 - index_bits):
            keys = column.copy() if order is None else column.take(order)
            if shift:
                keys >>= shift
            keys <<= index_bits
            keys |= indices
            keys.sort()
            keys &= 2**index_bits - 1
            permutation = keys.view(np.int64)
            order = permutation if order is None else order.take(permutation)
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct value's first index, in unsigned order, and every value's dense rank."""
    order = sorted_order(values)
    is_first = run_start_mask(values.take(order))
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), ranks


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    bits = left * GOLDEN_GAMMA
    bits ^= bits >> 29
    bits += right
    return bits


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    return reduce_windows(hashes, width, chain_hashes)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array, reinterpreting NumPy uint64 as int64 as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array holding the raw bytes of each list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    return (
        slice(*span)
        for span in pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit))
    )


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes`` to bound task memory."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``target_bytes``, sized by the ``text`` column."""
    for batch in batches:
        release_freed_memory()
        yield from (batch[rows] for rows in text_slices(batch["text"], target_bytes))


def split_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the texts and a zero-copy view of their bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize on ASCII whitespace and return the offsets, dictionary codes and vocabulary."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return (
        offsets - np.searchsorted(blanks, offsets),
        np.delete(codes, blanks),
        encoded.dictionary,
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return the offsets and word hashes."""
    offsets, codes, vocabulary = split_words(texts)
    return offsets, string_hashes(vocabulary)[codes]


def flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each of the named list columns into a NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]
