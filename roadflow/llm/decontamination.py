"""Detect benchmark contamination in documents using approximate string matching.

Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters into one
space. Windows starting at each word of a document are embedded and hashed as described in
:mod:`roadflow.llm.cgk`. As in EmbedJoin+ (Zhang and Zhang, 2017), each item is indexed along with
its word-aligned suffixes, so edits at its start cannot prevent a match. Each LSH collision gives an
item-sized candidate window, which is verified by exact edit distance. Matching runs map-side.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from roadflow.functions.barrier import computed_once
from roadflow.llm.arrays import sizes_to_offsets, run_offsets, text_slices
from roadflow.llm.cgk import KeyTable, RandomWalk
from roadflow.llm.corpus import spread, select_texts, text_or_empty
from roadflow.llm.edit_distance import best_match
from roadflow.llm.workspace import limit_text_batches
from roadflow.operators.joins import join_lookup
from roadflow.sources.storage import materialize

log = logging.getLogger(__name__)

SPACE = ord(" ")

# From this code point on, most scripts are written without spaces, so every character starts a
# window.
FIRST_UNSPACED_CODE_POINT = 0x0E00

# Minimum key samples needed to index an item suffix; shorter keys would collide by chance.
SHIFTED_MIN_SAMPLES = 9

RECALL_TRIALS = 500
MAX_REPETITIONS = 128
TEXT_BATCH_BYTES = 2 * 1024**2

MATCH_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]
)
MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long>>"


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def build_normalization_table() -> np.ndarray:
    """Map each code point below 65,536 to its lowercase form, or a space if not alphanumeric."""
    characters = map(chr, range(2**16))
    return _to_code_points(
        "".join(c.lower()[0] if c.isalnum() else " " for c in characters)
    )


@dataclass(frozen=True)
class NormalizedTexts:
    """Concatenated normalized texts, each followed by a space unless it is blank.

    ``kept`` is a mask over the original texts, with a separator appended to each, marking the
    characters retained in ``points``.
    """

    points: np.ndarray
    offsets: np.ndarray
    kept: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], table: np.ndarray) -> Self:
        """Normalize texts using a code point lookup table."""
        original = _to_code_points(" ".join([*texts, ""]))
        code_points = table.take(original, mode="clip")
        np.copyto(code_points, original, where=original >= len(table))
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        original_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        sizes = [
            np.count_nonzero(keep_mask[start:end])
            for start, end in pairwise(original_offsets)
        ]
        return cls(
            code_points[keep_mask], sizes_to_offsets(sizes), keep_mask, original_offsets
        )

    def text(self, row: int, start: int = 0, end: int | None = None) -> str:
        """Return one normalized text, or a substring of it."""
        return _from_code_points(
            self.points[self.offsets[row] : self.offsets[row + 1]][:-1][start:end]
        )

    def original_span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Map a span of a normalized text back to offsets in the original text."""
        positions = np.flatnonzero(self.kept[self.origins[row] : self.origins[row + 1]])
        return int(positions[start]), int(positions[end - 1]) + 1

    def symbols(self) -> np.ndarray:
        """Hash each character to a one-byte symbol for the random walks."""
        return (self.points * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)

    def window_starts(self) -> np.ndarray:
        """Return the positions of word starts and of all characters in scripts without spaces."""
        is_start = self.points >= FIRST_UNSPACED_CODE_POINT
        is_start[1:] |= self.points[:-1] == SPACE
        is_start[:1] = True
        return np.flatnonzero(is_start)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


class ItemIndex:
    """LSH index of benchmark items, with the number of repetitions tuned to the target recall.

    ``recall`` is estimated on items with the maximum allowed edits applied at random positions.
    """

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        max_edit_share: float,
        target_recall: float,
        seed: int,
    ):
        self.folding = build_normalization_table()
        item_texts = NormalizedTexts.of([text for _, text in items], self.folding)
        ids_by_text = defaultdict(list)
        for row, (item_id, _) in enumerate(items):
            ids_by_text[item_texts.text(row)].append(item_id)
        self.texts = sorted(filter(None, ids_by_text))
        self.ids = [list(dict.fromkeys(ids_by_text[text])) for text in self.texts]
        self.sizes = np.array([len(text) for text in self.texts], np.int64)
        self.max_edits = (self.sizes * max_edit_share + 1e-9).astype(np.int64)

        normalized = NormalizedTexts.of(self.texts, self.folding)
        starts = normalized.window_starts()
        self.entry_items = normalized.rows_at(starts)
        self.entry_shifts = starts - normalized.offsets[self.entry_items]
        self.tables: list[KeyTable] = []
        self.recall = 1.0
        if self.texts:
            self._repeat_until(
                target_recall, normalized.symbols(), starts, np.random.default_rng(seed)
            )

    def _repeat_until(
        self,
        target: float,
        symbols: np.ndarray,
        starts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        ends = starts - self.entry_shifts + self.sizes[self.entry_items]
        min_samples = np.where(self.entry_shifts > 0, SHIFTED_MIN_SAMPLES, 1)
        trial_items = rng.integers(len(self.texts), size=RECALL_TRIALS)
        trials = NormalizedTexts.of(
            [self._edited(item, rng) for item in trial_items], self.folding
        )
        found = np.zeros(len(trial_items), bool)
        # Add two standard errors so that sampling noise doesn't stop the search early.
        threshold = min(
            1, target + 2 * np.sqrt(target * (1 - target) / len(trial_items))
        )
        while not self.tables or (
            found.mean() < threshold and len(self.tables) < MAX_REPETITIONS
        ):
            walk = RandomWalk.draw(rng, self.sizes.max())
            self.tables.append(KeyTable.build(walk, symbols, starts, ends, min_samples))
            rows, items, _ = self._placements(trials, self.tables[-1:])
            found[rows[trial_items[rows] == items]] = True
        self.recall = float(found.mean())
        if self.recall < target:
            log.warning(
                "recall stays at %.3f after %d repetitions",
                self.recall,
                len(self.tables),
            )

    def _edited(self, item: int, rng: np.random.Generator) -> str:
        """Apply the maximum allowed random insertions, deletions and substitutions to an item."""
        text = original = self.texts[item]
        for op_draw, position_draw, char_draw in rng.random((self.max_edits[item], 3)):
            position = int(position_draw * len(text))
            new_char = (
                "" if op_draw < 1 / 3 else original[int(char_draw * len(original))]
            )
            text = text[:position] + new_char + text[position + (op_draw < 2 / 3) :]
        return text

    def _placements(
        self, normalized: NormalizedTexts, tables: list[KeyTable]
    ) -> np.ndarray:
        """Return the sorted, distinct (row, item, start) candidates from LSH collisions."""
        symbols = normalized.symbols()
        starts = normalized.window_starts()
        collisions = [
            pair for table in tables for pair in table.collisions(symbols, starts)
        ]
        positions, entries = np.concatenate(
            [np.zeros((2, 0), np.int64), *collisions], axis=1
        )
        rows = normalized.rows_at(positions)
        candidate_starts = (
            positions - normalized.offsets[rows] - self.entry_shifts[entries]
        )
        return np.unique([rows, self.entry_items[entries], candidate_starts], axis=1)

    def _closest(
        self, normalized: NormalizedTexts, row: int, item: int, starts: np.ndarray
    ) -> tuple | None:
        """Return (edits, start, end) of an item's best match near the sorted ``starts``, if any."""
        max_edits = int(self.max_edits[item])
        width = self.sizes[item] + 2 * max_edits
        matches = []
        for cluster in np.split(
            starts - max_edits, np.flatnonzero(np.diff(starts) > width) + 1
        ):
            low = max(int(cluster[0]), 0)
            high = max(int(cluster[-1] + width), 0)
            if match := best_match(
                self.texts[item], normalized.text(row, low, high), max_edits
            ):
                matches.append((match[0], low + match[1], low + match[2]))
        return min(matches, default=None)

    def matches(self, texts: Sequence[str]) -> list[list[tuple]]:
        """For each text, return the best match per item as (item_id, start, end, edits)."""
        normalized = NormalizedTexts.of(texts, self.folding)
        rows, items, candidate_starts = self._placements(normalized, self.tables)
        matches: list[list[tuple]] = [[] for _ in texts]
        for start, end in pairwise(run_offsets(rows, items)):
            row, item = rows[start], items[start]
            if closest := self._closest(
                normalized, row, item, candidate_starts[start:end]
            ):
                span = normalized.original_span(row, *closest[1:])
                matches[row] += [
                    (item_id, *span, closest[0]) for item_id in self.ids[item]
                ]
        return matches


@dataclass(frozen=True)
class Decontamination:
    """Detect leaks: passages within ``max_edit_share`` edits per character of a benchmark item.

    Exact matches that start at a word boundary are always found, and there are no false positives.
    Recall is about ``target_recall`` at the maximum edit distance, and higher with fewer edits.
    Items that are null or have no alphanumeric characters never match.

    The benchmark is indexed in blocks of about ``block_chars`` characters. Each block takes one
    pass over the documents, and only one is broadcast at a time, so memory use doesn't grow with
    the benchmark.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.95
    block_chars: int = 1_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share < 1:
            raise ValueError("max_edit_share must be at least 0 and below 1")

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per benchmark item found in each row of ``docs``.

        The columns are ``doc_id``, ``item_id``, the ``start`` and ``end`` of the best match in code
        points, and its edit distance, ``edits``.

        Each row is checked independently, including rows with null or duplicate IDs.
        """
        contaminated = self._search(docs, self._blocks(benchmark))
        return contaminated.select("doc_id", inline("matches"))

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all columns. Rows with null or empty text are kept."""
        *earlier_blocks, last_block = self._blocks(benchmark)
        if earlier_blocks:
            leak_digests = materialize(
                self._search(docs, earlier_blocks).select("digest").distinct(), "leaks"
            )
            rows = docs.select(struct("*").alias("row"), _digest(text_or_empty()))
            docs = join_lookup(rows, leak_digests, "digest", how="anti").select("row.*")
        docs_with_matches = _with_matches(docs, self._shared_index(last_block))
        return docs_with_matches.filter(size("matches") == 0).select("row.*")

    def _blocks(self, benchmark: DataFrame) -> list[DataFrame]:
        """Hash-partition the distinct benchmark items into one or more blocks."""
        items = benchmark.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        )
        total_chars = items.distinct().agg(F.sum(length("text") + 1)).first()[0] or 0
        num_blocks = 1 + total_chars // self.block_chars
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        return [items.filter(block_id == i).distinct() for i in range(num_blocks)]

    def _shared_index(self, block: DataFrame) -> Broadcast:
        index = ItemIndex(
            block.collect(), self.max_edit_share, self.target_recall, self.seed
        )
        return block.sparkSession.sparkContext.broadcast(index)

    def _search(self, docs: DataFrame, blocks: list[DataFrame]) -> DataFrame:
        """Return ``doc_id``, ``digest`` and ``matches`` of contaminated rows, one pass per block."""
        results = []
        for block in blocks:
            index = self._shared_index(block)
            contaminated = _with_matches(select_texts(docs), index).filter(
                size("matches") > 0
            )
            block_matches = contaminated.select(
                "row.doc_id", _digest(col("row.text")), "matches"
            )
            results.append(materialize(block_matches, "leaks"))
            index.destroy()
        return reduce(DataFrame.union, results)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _with_matches(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Return each input as a ``row`` struct, with its text's ``matches`` in the broadcast index."""

    @arrow_udf(MATCHES_SCHEMA)
    def item_matches(texts: pa.Array) -> pa.Array:
        batches = (
            texts[rows].to_pylist() for rows in text_slices(texts, TEXT_BATCH_BYTES)
        )
        results = [
            matches for batch in batches for matches in index.value.matches(batch)
        ]
        return pa.array(results, pa.list_(MATCH_ARROW_TYPE))

    limit_text_batches(docs.sparkSession)
    rows = spread(docs).select(struct("*").alias("row"), text_or_empty().alias("text"))
    return rows.select("row", computed_once(matches=item_matches("text")))
