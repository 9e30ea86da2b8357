"""Tests for the sorting and memory cost of a prefix-doubling round."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import arrays, suffix_array
from roadflow.llm.blocks import Block, _BytePlaneLists
from tests.support import record_calls


def test_sorts_only_positions_whose_code_has_multiple_successors(monkeypatch):
    passage = np.random.default_rng(0).permutation(1000) + 1
    codes = np.concatenate([passage, [0], np.delete(passage, 500), [0]])
    block = Block(
        np.arange(2), np.array([1000, 999]), np.ones(2, int), codes, np.arange(1000)
    )
    sort_calls = [
        record_calls(monkeypatch, module, "sorted_order")
        for module in (arrays, suffix_array)
    ]
    _, pairs = suffix_array._pairs_by_range(1, np.rec.fromarrays([[300], [0]]), block)
    assert (len(pairs["first"]), pairs["repeated"].sum()) == (1000, 997)
    assert sum(len(column) for calls in sort_calls for column, *_ in calls) == 2


@pytest.mark.parametrize("bits", [4, 40, 56])
def test_repeated_pairs_are_ranked_in_order_within_range(bits):
    rng = np.random.default_rng(bits)
    first, second = (
        rng.choice(rng.integers(2**bits, size=cardinality), 400)
        for cardinality in (150, 3)
    )
    repeated = rng.integers(5, size=400) // 4
    pairs = list(zip(first, second))
    counts = Counter(pairs) + Counter(
        pair for pair, is_repeated in zip(pairs, repeated) if is_repeated
    )
    repeated_pairs = sorted(pair for pair, count in counts.items() if count > 1)
    ranks = {
        pair: rank for rank, pair in enumerate(repeated_pairs, start=(9 << 32) + 1)
    }
    packed_ranks = suffix_array._rank_range(9, first, second, repeated)
    assert [r >> 1 if r & 1 else None for r in packed_ranks] == [
        ranks.get(pair) for pair in pairs
    ]


@pytest.mark.parametrize("width", range(1, 9))
def test_byte_plane_round_trip_for_all_widths(width):
    values = np.array([0, 1, 256 ** (width - 1), 256**width - 1], np.uint64).view(
        np.int64
    )
    codec = _BytePlaneLists("rank", width)
    _, decoded = codec.read(pa.table(codec.write(np.array([0, 1, 4]), values)))
    assert decoded.tolist() == values.tolist()
