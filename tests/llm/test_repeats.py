"""Tests for suffix array and suffix tree deduplication against brute-force and SQL references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import queries, queries_sql, suffix_array
from roadflow.llm.blocks import Block
from roadflow.llm.suffix_array import (
    doubling_offsets,
    drop_repeated_bytes,
    rank_suffixes,
)
from roadflow.llm.suffix_trees import (
    PrefixPartition,
    drop_repeated_words,
    build_word_blocks,
)
from roadflow.llm.workspace import Workspace
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    make_df,
    generate_text,
    read_texts,
    with_edge_case_rows,
)


def reference_remove_repeats(sequences, length):
    """Return the repeated span bounds and the remaining bytes or words, keyed by document ID."""

    def sliding_windows(tokens):
        return (tokens[pos : pos + length] for pos in range(len(tokens) - length + 1))

    counts = Counter(
        hash(window)
        for tokens in sequences.values()
        for window in sliding_windows(tokens)
    )
    results = {}
    for doc_id, tokens in sequences.items():
        repeat_mask = np.zeros(len(tokens), bool)
        for pos, window in enumerate(sliding_windows(tokens)):
            if counts[hash(window)] > 1:
                repeat_mask[pos : pos + length] = True
        bounds = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        results[doc_id] = bounds, [
            token for token, is_repeated in zip(tokens, repeat_mask) if not is_repeated
        ]
    return results


def make_overlapping_texts():
    """Build exact and near duplicates, variable-length overlaps, periodic texts and edge cases."""
    rng = random.Random(3)
    shared_words = generate_text("shared", 400).split()
    texts = {
        0: generate_text(0, 300),
        1: None,
        2: "",
        3: " \n",
        4: generate_text(4, 90),
        5: generate_text(4, 90),
    }
    for doc_id in range(10, 70):
        start = rng.randrange(340)
        passage = rng.choice([" ", " \t\n"]).join(shared_words[start : start + doc_id])
        texts[doc_id] = (
            f"{generate_text(doc_id, rng.randrange(50))} {passage} {generate_text(-doc_id - 99, 9)}"
        )
    long_text = generate_text("long", 30_000)
    return texts | {
        80: "a" * 300,
        81: "ha " * 36 + "車" * 68,
        82: long_text,
        83: long_text[:90_000] + "!" + long_text[90_000:],
        84: "".join(rng.choices("ab ", k=3000)),
        85: generate_text(0, 300)[:150],
        2**62: generate_text(0, 300)[150:310] + "\0" * 200,
    }


def make_catalog(spark, passages, passages_per_block):
    rows = [
        (item // passages_per_block, item, 1, text.encode())
        for item, text in enumerate(passages)
    ]
    return spark.createDataFrame(
        rows, "block long, item long, copies long, passage binary"
    )


@pytest.mark.parametrize("length", [5, 200])
def test_suffix_array_matches_brute_force(spark, as_if_huge, length):
    texts = make_overlapping_texts()
    result = drop_repeated_bytes(
        make_df(spark, with_edge_case_rows(texts)), length, task_size=20_000
    )
    expected = reference_remove_repeats(
        {i: (text or "").encode() for i, text in texts.items()}, length
    )
    actual = collect_by_id(result, "bounds", "kept")
    assert {
        doc_id: (bounds, list(retained))
        for doc_id, (bounds, retained) in actual.items()
    } == expected


def test_doubling_offsets_stop_at_length_threshold():
    assert doubling_offsets(200) == [7, 14, 28, 56, 88]


def test_repeated_suffixes_are_ranked_lexicographically(spark):
    passages = [generate_text(seed % 7, 30 + seed) for seed in range(10)]
    with Workspace(spark, "test") as workspace:
        states = rank_suffixes(
            workspace, make_catalog(spark, passages, 3), 20, 300
        ).toArrow()["state"]
    ranked = set()
    for block in map(Block.load, states):
        data = b"".join(passages[item].encode() + b"\0" for item in block.items)
        ranked |= {
            (block.names[code - 1], data[pos : pos + 20])
            for pos, code in enumerate(block.codes)
            if code
        }

    all_windows = [
        text.encode()[pos : pos + 20]
        for text in passages
        for pos in range(len(text.encode()) - 19)
    ]
    repeated = sorted(
        window for window, count in Counter(all_windows).items() if count > 1
    )
    assert [window for _, window in sorted(ranked)] == repeated


def test_suffix_array_query_matches_brute_force(spark, supplied_dir):
    data = {doc_id: text.encode() for doc_id, text in read_texts(supplied_dir).items()}
    expected = {
        i: (
            len(data[i]),
            len(data[i]) - len(retained),
            len(bounds) // 2,
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for i, (bounds, retained) in reference_remove_repeats(data, 200).items()
    }
    result = queries.suffix_array_dedup(spark, supplied_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("length", [1, 35])
def test_suffix_trees_match_brute_force(spark, as_if_huge, length):
    texts = make_overlapping_texts()
    result = drop_repeated_words(
        make_df(spark, with_edge_case_rows(texts)), length, group_size=2000
    )
    expected = reference_remove_repeats(
        {i: tuple((text or "").split()) for i, text in texts.items()}, length
    )
    assert collect_by_id(result, "bounds", "text") == {
        doc_id: (bounds, " ".join(retained))
        for doc_id, (bounds, retained) in expected.items()
    }


def test_frequent_prefix_does_not_skew_groups(spark):
    passages = [
        " ".join(f"the the {word}" for word in generate_text(seed, 200).split())
        for seed in range(20)
    ]
    blocks = build_word_blocks(make_catalog(spark, passages, 5), 35)
    partition = PrefixPartition.fit(blocks, 35, group_size=1000)
    groups = [
        partition.questions(Block.load(state))[0] for state in blocks.toArrow()["state"]
    ]
    assert len(partition.crowded) >= 2
    assert np.bincount(np.concatenate(groups)).max() < 1600


def test_block_serialization_round_trip():
    passages = pa.table({"item": [2**40, 7], "copies": [1, 3]})
    block = Block.of(
        passages,
        np.array([0, 2, 3]),
        np.array([2, 1, 2]),
        np.array([-(2**63), 2**63 - 1]),
    )
    loaded = Block.load(block.state()[0])
    assert loaded.codes.tolist() == [2, 1, 0, 2, 0]
    assert loaded.names.tolist() == block.names.tolist()


def test_suffix_tree_query_matches_sql_reference(spark, supplied_dir):
    result = queries.substring_dedup(spark, supplied_dir)
    assert_matches_sql(result, supplied_dir, queries_sql.SUBSTRING_DEDUP)


def test_pairs_are_range_partitioned_without_record_array_copy(monkeypatch):
    rng = np.random.default_rng(0)
    ranks = np.array([0, 3, 4, 9, 12, 13, 17])
    codes = rng.integers(8, size=82)
    codes[[60, 81]] = 0
    block = Block(np.arange(2), np.array([60, 20]), np.array([1, 2]), codes, ranks)
    splitters = np.sort(np.rec.fromarrays(rng.integers(20, size=(2, 60))))
    counts = Counter()
    for pos in np.flatnonzero(codes[:-2] * codes[2:]):
        counts[ranks[codes[pos] - 1], ranks[codes[pos + 2] - 1]] += 1 if pos < 60 else 2
    expected = [
        (sum(splitter <= pair for splitter in splitters.tolist()), *pair, count > 1)
        for pair, count in sorted(counts.items())
    ]

    monkeypatch.setattr(np.rec, "fromarrays", lambda *_: pytest.fail("copied"))
    range_ids, columns = suffix_array._pairs_by_range(2, splitters, block)
    assert list(zip(range_ids, *columns.values())) == expected
