"""Word sequence deduplication using a suffix tree partitioned by prefix.

As in ERa (Mansour et al., 2011), the tree is split into subtrees that fit in a task's memory. A
prefix shared by too many suffixes is extended until it is infrequent enough, and the subtrees of
many infrequent prefixes are batched into one group. Each subtree is built top-down. An internal
node whose depth equals the window length is a repeated window, and adjacent suffixes below such
nodes merge into the maximal repeats.

The tree branches at depths of 1, 2, 4, 8, ... words and is truncated at the window length. Each edge
is labelled with a 64-bit hash of its words, so only a few integers are shuffled per suffix.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, col, flatten, transform

from roadflow.functions.barrier import computed_once
from roadflow.llm.arrays import (
    chain_hashes,
    distinct,
    mix64,
    sizes_to_offsets,
    ranges,
    run_start_mask,
    sorted_order,
    window_hashes,
    word_hashes,
)
from roadflow.llm.blocks import (
    BLOCK_SCHEMA,
    REPEAT_SPAN_SCHEMA,
    Block,
    BlockRequests,
    exchange_requests,
    map_blocks,
)
from roadflow.llm.corpus import prepare_document_texts, words
from roadflow.llm.passages import TextUnit, find_repeated_spans
from roadflow.llm.spans import complement_spans
from roadflow.llm.workspace import Workspace
from roadflow.operators.joins import join_lookup


def _slice_words(sequence: Column, start: Column, size: Column) -> Column:
    return array_join(F.slice(sequence, start + 1, size), " ").cast("binary")


WORDS = TextUnit(word_hashes, words, _slice_words)

# Limit each prefix to 1 / PREFIXES_PER_GROUP of a group to avoid skew.
PREFIXES_PER_GROUP = 8
BLOCK_BYTES_PER_SUFFIX = 4


def branching_depths(length: int) -> list[int]:
    """Return the depths, in words, at which the tree has nodes, starting with the root."""
    return [0, *(2**power for power in range(length.bit_length() - 1)), length]


def repeated_prefix_mask(edges: list[np.ndarray], repeated: np.ndarray) -> np.ndarray:
    """Build a suffix subtree and flag the suffixes below an internal node at maximum depth.

    ``edges`` holds each suffix's edge label per level, and ``repeated`` flags suffixes that
    represent multiple occurrences. A child with a single suffix is a leaf and is not expanded.
    """
    suffixes = np.arange(len(repeated))
    nodes = np.zeros(len(repeated), np.int64)
    for labels in edges:
        order = sorted_order(nodes, labels[suffixes])
        suffixes = suffixes[order]
        children = np.cumsum(run_start_mask(nodes[order], labels[suffixes]))
        is_internal = np.bincount(children, 1 + repeated[suffixes])[children] > 1
        suffixes = suffixes[is_internal]
        nodes = children[is_internal]
    return np.bincount(suffixes, minlength=len(repeated))


@dataclass(frozen=True)
class _Suffixes:
    """The deduplicated suffixes of a block.

    ``positions`` holds the window start positions, ``which`` maps each position to its distinct
    suffix, and ``edges`` holds the edge labels of the distinct suffixes per level.
    """

    positions: np.ndarray
    which: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class PrefixPartition:
    """Partitions suffixes into ``groups``. ``crowded`` lists hot prefixes to extend per level."""

    length: int
    groups: int = 1
    crowded: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(cls, blocks: DataFrame, length: int, group_size: int) -> "PrefixPartition":
        """Count suffixes by prefix, level by level, until no prefix exceeds the frequency limit.

        Each level has at most ``PREFIXES_PER_GROUP`` hot prefixes per group.
        """
        num_suffixes = blocks.agg(F.sum("suffixes")).first()[0] or 0
        partitioner = cls(length, groups=1 + num_suffixes // group_size)
        for _ in branching_depths(length)[2:]:
            hot_prefixes = (
                map_blocks(
                    blocks, partitioner._count_longest, "prefix long, suffixes long"
                )
                .groupBy("prefix")
                .agg(F.sum("suffixes").alias("suffixes"))
                .filter(col("suffixes") > max(1, group_size // PREFIXES_PER_GROUP))
                .toArrow()["prefix"]
                .to_numpy()
            )
            if not len(hot_prefixes):
                break
            partitioner = replace(
                partitioner,
                crowded=(*partitioner.crowded, hot_prefixes.view(np.uint64)),
            )
        return partitioner

    def questions(self, block: Block) -> BlockRequests:
        """Build one request per distinct suffix in the block, sorted by group."""
        suffixes, group_ids, order = self._dealt(block)
        labels = {
            f"edge_{level}": edge[order] for level, edge in enumerate(suffixes.edges)
        }
        repeated = block.is_repeated(suffixes.positions, suffixes.which)
        return group_ids[order], {"repeated": repeated[order], **labels}

    def repeats(self, _: int, block: Block, responses: np.ndarray) -> pa.Table:
        """Return the block's runs of repeated windows, given a duplicate flag for each request."""
        suffixes, _, order = self._dealt(block)
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = responses
        return block.runs(suffixes.positions[is_repeated[suffixes.which]])

    def _suffixes(self, block: Block) -> _Suffixes:
        positions = ranges(
            sizes_to_offsets(block.sizes + 1)[:-1], block.sizes - self.length + 1
        )
        hashes = block.names.view(np.uint64)[block.codes - 1]
        unique_indices, inverse = distinct(
            window_hashes(hashes, self.length)[positions]
        )
        levels = pairwise(branching_depths(self.length))
        edges = [
            window_hashes(hashes, end - start)[positions[unique_indices] + start]
            for start, end in levels
        ]
        return _Suffixes(positions, inverse, edges)

    def _prefixes(self, edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and whether it was extended at every level so far."""
        prefixes = edges[0].copy()
        is_longest = np.ones(len(edges[0]), bool)
        for hot_prefixes, labels in zip(self.crowded, edges[1:]):
            is_longest &= np.isin(prefixes, hot_prefixes)
            prefixes[is_longest] = chain_hashes(
                prefixes[is_longest], labels[is_longest]
            )
        return prefixes, is_longest

    def _count_longest(self, _: int, block: Block) -> pa.Table:
        prefixes, is_longest = self._prefixes(self._suffixes(block).edges)
        unique_prefixes, counts = np.unique(prefixes[is_longest], return_counts=True)
        return pa.table({"prefix": unique_prefixes.view(np.int64), "suffixes": counts})

    def _dealt(self, block: Block) -> tuple[_Suffixes, np.ndarray, np.ndarray]:
        suffixes = self._suffixes(block)
        group_ids = (
            mix64(self._prefixes(suffixes.edges)[0]) % np.uint64(self.groups)
        ).astype(np.int64)
        return suffixes, group_ids, sorted_order(group_ids)


def build_word_blocks(catalog: DataFrame, length: int) -> DataFrame:
    """Build blocks from a passage catalog, with each block's suffix count in ``suffixes``."""

    def build_block(passages: pa.Table) -> pa.Table:
        offsets, hashes = word_hashes(passages["passage"].combine_chunks())
        unique_hashes, inverse = np.unique(hashes.view(np.int64), return_inverse=True)
        block = Block.of(passages, offsets, inverse + 1, unique_hashes)
        suffix_counts = [np.sum(block.sizes - length + 1)]
        return pa.table(
            {
                "block": passages["block"][:1],
                "state": block.state(),
                "suffixes": suffix_counts,
            }
        )

    return catalog.groupBy("block").applyInArrow(
        build_block, f"{BLOCK_SCHEMA}, suffixes long"
    )


def drop_repeated_words(
    docs: DataFrame, length: int = 35, group_size: int = 2**18
) -> DataFrame:
    """Remove every word covered by a ``length``-word sequence that occurs more than once.

    Words are matched exactly, ignoring the whitespace between them. All occurrences are removed,
    including those within one document. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_removed``, the ``bounds`` of the removed spans, and ``text``, the remaining words joined by
    spaces. Each task builds the tree for about ``group_size`` suffixes at a time; this does not
    affect the result.

    No words are removed from texts that are null, empty or shorter than ``length``. Duplicate rows
    count as a single document, and rows with a null id are dropped.
    """

    def find_duplicates(workspace: Workspace, catalog: DataFrame) -> DataFrame:
        blocks = workspace.table(build_word_blocks(catalog, length))
        partitioner = PrefixPartition.fit(blocks, length, group_size)
        levels = range(len(branching_depths(length)) - 1)
        return exchange_requests(
            workspace,
            blocks,
            ask=partitioner.questions,
            widths={"repeated": 1} | {f"edge_{level}": 8 for level in levels},
            answer=lambda _, repeated, *edges: repeated_prefix_mask(edges, repeated),
            conclude=partitioner.repeats,
            schema=REPEAT_SPAN_SCHEMA,
        )

    texts = prepare_document_texts(docs)
    repeated_spans = find_repeated_spans(
        texts, WORDS, length, BLOCK_BYTES_PER_SUFFIX * group_size, find_duplicates
    )
    retained_spans = complement_spans(col("bounds"), F.size("words"))
    retained_words = flatten(
        transform(
            retained_spans, lambda span: F.slice("words", span.start + 1, span.size)
        )
    )
    return (
        join_lookup(texts, repeated_spans, "doc_id")
        .select("doc_id", "bounds", computed_once(words=words(col("text"))))
        .select(
            "doc_id",
            "bounds",
            F.size("words").cast("long").alias("n_words"),
            retained_words.alias("kept"),
        )
        .select(
            "doc_id",
            "n_words",
            (col("n_words") - F.size("kept")).alias("n_removed"),
            coalesce("bounds", array()).alias("bounds"),
            array_join("kept", " ").alias("text"),
        )
    )
