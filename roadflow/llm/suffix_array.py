"""Exact substring deduplication using a suffix array built by distributed prefix doubling.

A position's rank orders its suffix by the first h bytes. Sorting the rank pairs at (i, i + h)
gives the ranks by 2h bytes (Manber and Myers, 1993). Each round range-partitions the pairs, sorts
each partition and assigns new ranks. Positions with a unique rank are discarded
(Dementiev et al., 2008); those that still share a rank at the length threshold start a duplicate
substring.
"""

from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    inline,
    octet_length,
    substring,
    transform,
)

from roadflow.functions.barrier import let
from roadflow.llm.arrays import (
    distinct,
    parent_indices,
    ranges,
    run_start_mask,
    sorted_order,
    split_bytes,
)
from roadflow.llm.blocks import (
    BLOCK_SCHEMA,
    REPEAT_SPAN_SCHEMA,
    Block,
    BlockRequests,
    exchange_requests,
    map_blocks,
)
from roadflow.llm.corpus import prepare_document_texts
from roadflow.llm.passages import TextUnit, find_repeated_spans
from roadflow.llm.spans import complement_spans
from roadflow.llm.workspace import Workspace
from roadflow.memory import retain_freed_memory
from roadflow.operators.joins import join_lookup


def _slice_bytes(data: Column, start: Column, size: Column) -> Column:
    return substring(data, start + 1, size)


BYTES = TextUnit(split_bytes, lambda text: text.cast("binary"), _slice_bytes)

# Number of leading bytes packed into an integer to form a position's initial rank.
FIRST_WIDTH = 7

# Later ranks hold the range id in the high bits and the rank within the range in this many low bits.
PLACE_BITS = 32

SAMPLES_PER_RANGE = 64
RANKED = f"{BLOCK_SCHEMA}, first array<long>, second array<long>"


def doubling_offsets(length: int) -> list[int]:
    """Return each round's offset. The last round overlaps so ranks cover exactly ``length``."""
    width, offsets = min(FIRST_WIDTH, length), []
    while width < length:
        offsets.append(min(width, length - width))
        width += offsets[-1]
    return offsets or [0]


def _paired_codes(block: Block, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes at ``i`` and ``i + offset`` for each ``i``. The first is 0 if either is."""
    second = block.codes[offset:].astype(np.int32)
    first = block.codes[: len(second)].astype(np.intp)
    first[second == 0] = 0
    return first, second


def _distinct_pairs(
    block: Block, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct code pairs and each position's 1-based pair id (0 if none).

    Most codes have a single successor, so their pairs are already in order. Only positions whose
    code has multiple successors need sorting. All indices are in range; ``mode="clip"`` is only
    used to skip NumPy's slower bounds check.
    """
    retain_freed_memory()
    first, second = _paired_codes(block, offset)
    successor = np.zeros(len(block.names) + 1, np.int32)
    successor[first] = second
    is_branching = np.zeros(len(successor), bool)
    is_branching[first.compress(successor.take(first, mode="clip") != second)] = True
    successor[0] = is_branching[0] = 0

    branch_indices = np.flatnonzero(is_branching.take(first, mode="clip"))
    branch_first = first.take(branch_indices)
    branch_second = second.take(branch_indices)
    unique_indices, inverse = distinct(
        branch_first << len(successor).bit_length() | branch_second
    )
    counts = np.bincount(branch_first.take(unique_indices), minlength=len(successor))
    counts += (successor > 0) & ~is_branching
    first_codes = np.repeat(np.arange(len(counts)), counts)
    second_codes = successor.take(first_codes, mode="clip")
    branch_pair_indices = np.flatnonzero(is_branching.take(first_codes, mode="clip"))
    second_codes[branch_pair_indices] = branch_second.take(unique_indices)
    pair_ids = np.cumsum(counts, dtype=np.int32).take(first)
    pair_ids[branch_indices] = (branch_pair_indices + 1).take(inverse)
    return first_codes, second_codes, pair_ids


def _sort_range(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rank pairs and a mask of where each run of equal pairs starts.

    Sorts by the first rank, then breaks ties by the second only where it varies.
    """
    order = sorted_order(first - first.min())
    is_run_start = run_start_mask(first.take(order))
    second = second.take(order)
    run_ids = np.cumsum(is_run_start)
    is_branching = np.zeros(run_ids[-1] + 1, bool)
    is_branching[run_ids.compress(run_start_mask(second) & ~is_run_start)] = True

    branch_indices = np.flatnonzero(is_branching.take(run_ids, mode="clip"))
    second = second.take(branch_indices)
    high = second >> PLACE_BITS
    low = second & (2**PLACE_BITS - 1)
    tie_order = sorted_order(
        run_ids.take(branch_indices) << int(high.max(initial=0)).bit_length() | high,
        low,
    )
    order[branch_indices] = order.take(branch_indices).take(tie_order)
    is_run_start[branch_indices] |= run_start_mask(second.take(tie_order))
    return order, is_run_start


def _rank_range(
    number: int, first: np.ndarray, second: np.ndarray, repeated: np.ndarray
) -> np.ndarray:
    """Return new ranks for one range of pairs, with an extra low bit that flags shared ranks."""
    retain_freed_memory()
    order, is_run_start = _sort_range(first, second)
    is_shared = repeated.astype(bool).take(order, mode="clip") | ~is_run_start
    is_shared[:-1] |= ~is_run_start[1:]
    ranks = np.cumsum(is_run_start & is_shared)
    ranks += number << PLACE_BITS
    ranks <<= 1
    ranks |= is_shared
    packed_ranks = np.empty_like(ranks)
    packed_ranks[order] = ranks
    return packed_ranks


def _serialize_ranked_block(
    number: int, block: Block, offset: int, range_size: int
) -> pa.Table:
    """Build a ``RANKED`` row: the block and a sample of next-round pairs for range partitioning."""
    rng = np.random.default_rng(number)
    size = len(block.codes[offset:])
    indices = rng.choice(
        size, rng.binomial(size, min(1, SAMPLES_PER_RANGE / range_size))
    )
    indices = indices[(block.codes[indices] > 0) & (block.codes[indices + offset] > 0)]
    first, second = (
        pa.array([block.names[block.codes[i] - 1]]) for i in (indices, indices + offset)
    )
    return pa.table(
        {"block": [number], "state": block.state(), "first": first, "second": second}
    )


def _compute_initial_ranks(passages: pa.Table, width: int) -> Block:
    """Rank a block's positions by their first ``width`` bytes."""
    offsets, data = split_bytes(passages["passage"].combine_chunks())
    positions = ranges(offsets[:-1], np.diff(offsets) - width + 1)
    byte_windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=1)
    prefixes = (byte_windows >> 8 * (8 - width)).view(np.int64).take(positions)
    unique_indices, inverse = distinct(prefixes)
    codes = np.zeros(len(data), np.int32)
    codes[positions] = inverse + 1
    return Block.of(passages, offsets, codes, prefixes[unique_indices])


def _compute_range_boundaries(blocks: DataFrame) -> np.ndarray:
    """Return the lower-bound pair of every range partition except the first."""
    sample = blocks.select(inline(arrays_zip("first", "second"))).toArrow()
    pairs = np.rec.fromarrays([column.to_numpy() for column in sample.columns])
    return np.sort(pairs)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _local_range_boundaries(
    block: Block, splitters: np.ndarray, code_bits: int
) -> np.ndarray:
    """Map each splitter to the smallest block-local code pair that does not sort before it."""
    first, second = (splitters[name] for name in splitters.dtype.names)
    left, right = (
        np.searchsorted(block.names, first, side) for side in ("left", "right")
    )
    return (left + 1) << code_bits | (np.searchsorted(block.names, second) + 1) * (
        right > left
    )


def _pairs_by_range(offset: int, splitters: np.ndarray, block: Block) -> BlockRequests:
    first, second, pair_ids = _distinct_pairs(block, offset)
    repeated = np.bincount(pair_ids, minlength=1) > 1
    repeated[
        pair_ids[np.repeat(block.copies > 1, block.sizes + 1)[: len(pair_ids)]]
    ] = True
    code_bits = (len(block.names) + 1).bit_length()
    rank_by_code = np.pad(block.names, (1, 0))
    splits = np.searchsorted(
        first << code_bits | second,
        _local_range_boundaries(block, splitters, code_bits),
    )
    range_ids = parent_indices(np.concatenate([[0], splits, [len(first)]]))
    ranks = {
        "first": rank_by_code.take(first, mode="clip"),
        "second": rank_by_code.take(second),
    }
    return range_ids, ranks | {"repeated": repeated[1:]}


def _rerank_block(block: Block, offset: int, packed_ranks: np.ndarray) -> Block:
    """Return the block with new ranks for its distinct pairs. Unique positions get code 0."""
    *_, pair_ids = _distinct_pairs(block, offset)
    is_shared = (packed_ranks & 1).astype(bool)
    code_by_pair = np.pad(np.cumsum(is_shared, dtype=np.int32) * is_shared, (1, 0))
    codes = np.zeros(len(block.codes), np.int32)
    codes[: len(pair_ids)] = code_by_pair.take(pair_ids)
    return replace(block, codes=codes, names=packed_ranks.compress(is_shared) >> 1)


def _run_doubling_round(
    workspace: Workspace,
    blocks: DataFrame,
    rank_bytes: int,
    offsets: tuple[int, int],
    range_size: int,
) -> tuple[DataFrame, int]:
    """Run one round with (current, next) ``offsets``; return the new blocks and bytes per rank."""
    offset, next_offset = offsets

    def apply_ranks(number: int, block: Block, packed_ranks: np.ndarray) -> pa.Table:
        return _serialize_ranked_block(
            number, _rerank_block(block, offset, packed_ranks), next_offset, range_size
        )

    splitters = _compute_range_boundaries(blocks)
    build_requests = partial(_pairs_by_range, offset, splitters)
    widths = {"first": rank_bytes, "second": rank_bytes, "repeated": 1}
    response_bytes = (len(splitters).bit_length() + PLACE_BITS) // 8 + 1
    reranked = exchange_requests(
        workspace,
        blocks,
        build_requests,
        widths,
        _rank_range,
        apply_ranks,
        RANKED,
        response_bytes,
    )
    workspace.release(blocks)
    return reranked, response_bytes


def rank_suffixes(
    workspace: Workspace, catalog: DataFrame, length: int, range_size: int
) -> DataFrame:
    """Return blocks that rank each position by its next ``length`` bytes, unless those are unique.

    Ranks follow lexicographic byte order, so sorting positions by rank gives their suffix array.
    """
    offsets = doubling_offsets(length)

    def initialize_block(passages: pa.Table) -> pa.Table:
        block = _compute_initial_ranks(passages, min(FIRST_WIDTH, length))
        return _serialize_ranked_block(
            passages["block"][0].as_py(), block, offsets[0], range_size
        )

    blocks = workspace.table(
        catalog.groupBy("block").applyInArrow(initialize_block, RANKED)
    )
    rank_bytes = FIRST_WIDTH
    for offset_pair in pairwise([*offsets, 0]):
        blocks, rank_bytes = _run_doubling_round(
            workspace, blocks, rank_bytes, offset_pair, range_size
        )
    return blocks


def _extract_repeated_spans(_: int, block: Block) -> pa.Table:
    return block.runs(np.flatnonzero(block.codes))


def drop_repeated_bytes(
    docs: DataFrame, length: int = 200, task_size: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are UTF-8 and substrings never span documents. All occurrences are removed, including
    overlapping ones and those within one document. Returns one row per document with ``doc_id``,
    ``n_bytes``, the ``bounds`` of the removed spans, and the ``kept`` bytes, which may contain
    partial characters. Each task processes about ``task_size`` positions at a time; this does not
    affect the result.

    Nothing is removed from texts that are null, empty or shorter than ``length``. Duplicate rows
    count as a single document, and rows with a null id are dropped.
    """

    def find_duplicates(workspace: Workspace, catalog: DataFrame) -> DataFrame:
        ranked = rank_suffixes(workspace, catalog, length, task_size)
        return workspace.replace(
            ranked, map_blocks(ranked, _extract_repeated_spans, REPEAT_SPAN_SCHEMA)
        )

    texts = prepare_document_texts(docs)
    repeated_spans = find_repeated_spans(
        texts, BYTES, length, task_size, find_duplicates
    )

    def remove_spans(data: Column) -> Column:
        retained_spans = complement_spans(col("bounds"), F.length(data))
        parts = transform(
            retained_spans,
            lambda span: _slice_bytes(data, span.start, span.size).cast("string"),
        )
        # array_join copies bytes verbatim, even if they are incomplete UTF-8 sequences.
        return array_join(parts, "").cast("binary")

    return join_lookup(texts, repeated_spans, "doc_id").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("bounds", array()).alias("bounds"),
        let(BYTES.sequence(col("text")), remove_spans).alias("kept"),
    )
