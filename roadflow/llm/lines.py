"""Removal of boilerplate lines shared by many documents, such as menus, footers and licences.

Only line hashes are shuffled. They are range-partitioned by hash and document to avoid skew, even
for a line that occurs in every document, and sorted by hash, document and position. A single
streaming pass then finds each key's first occurrence in each document, and the keep/drop decisions
are joined back to the texts as run-length encoded bitmaps.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    count_if,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from roadflow.functions.barrier import let
from roadflow.llm.arrays import run_start_mask
from roadflow.llm.corpus import prepare_document_texts
from roadflow.llm.spans import complement_spans, merge_adjacent
from roadflow.llm.workspace import Workspace
from roadflow.operators.joins import join_lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each line key is represented by two 64-bit hashes.
HASH_KEY_COLUMNS = ("high", "low")
FLAGGED_LINE_SCHEMA = (
    "high long, low long, doc_id long, position int, first_in_doc boolean, open boolean"
)


def line_key(line: Column) -> Column:
    """Normalise a line for comparison by trimming ASCII whitespace and lowercasing A to Z."""
    return translate(btrim(line, lit(WHITE_SPACE)), UPPER_CASE, UPPER_CASE.lower())


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    keys = transform(split("text", "\n"), line_key)
    return (
        texts.select("doc_id", posexplode_outer(keys).alias("position", "key"))
        .filter(length("key") >= min_chars)
        .select(
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low"),
            "doc_id",
            "position",
        )
    )


def _flag_common_lines(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines and yield those to drop, plus unresolved ones flagged as ``open``.

    Only a batch's first and last keys are unresolved, as they may span other batches or tasks.
    """
    previous = None
    for batch in batches:
        high, low, doc_ids = (
            batch[name].to_numpy() for name in (*HASH_KEY_COLUMNS, "doc_id")
        )
        first_of_key = run_start_mask(high, low)
        first_in_doc = run_start_mask(high, low, doc_ids)
        first_in_doc[0] = previous != (high[0], low[0], doc_ids[0])
        previous = (high[-1], low[-1], doc_ids[-1])

        run_ids = np.cumsum(first_of_key) - 1
        is_unresolved = (run_ids == 0) | (run_ids == run_ids[-1])
        should_drop = (
            np.bincount(run_ids, first_in_doc)[run_ids] >= min_documents
        ) & ~(first_of_key & keep_first)
        flagged = batch.append_column("first_in_doc", pa.array(first_in_doc))
        yield flagged.append_column("open", pa.array(is_unresolved)).filter(
            is_unresolved | should_drop
        )


def _compute_bitmaps(
    texts: DataFrame, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    with Workspace(texts.sparkSession, "lines") as workspace:
        # Range partitioning scans its input twice, and rereading hashes is cheaper than rehashing.
        hashed = workspace.table(_hash_lines(texts, min_chars))
        flagged = workspace.replace(
            hashed,
            hashed.repartitionByRange(*HASH_KEY_COLUMNS, "doc_id")
            .sortWithinPartitions(*HASH_KEY_COLUMNS, "doc_id", "position")
            .mapInArrow(
                partial(_flag_common_lines, min_documents, keep_first),
                FLAGGED_LINE_SCHEMA,
            ),
        )
        line_id = struct("doc_id", "position")
        unresolved = flagged.filter("open")
        common_keys = workspace.table(
            unresolved.groupBy(*HASH_KEY_COLUMNS)
            .agg(
                count_if("first_in_doc").alias("documents"),
                F.min(line_id).alias("first"),
            )
            .filter(col("documents") >= min_documents)
        )
        boundary_drops = join_lookup(
            unresolved, common_keys, *HASH_KEY_COLUMNS, how="inner"
        )
        if keep_first:
            boundary_drops = boundary_drops.filter(line_id != col("first"))
        dropped = flagged.filter(~col("open")).unionByName(
            boundary_drops.select(flagged.columns)
        )
        spans = dropped.withColumns(
            {"start": col("position"), "end": col("position") + 1}
        )
        return workspace.result(merge_adjacent(spans))


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return the keep bitmap of each document with dropped lines, as ``doc_id`` and ``bounds``.

    A bitmap starts with ones and flips at each of its ``bounds``: [2, 5] drops lines 2, 3 and 4
    (zero-based). See :func:`drop_common_lines` for the arguments.
    """
    return _compute_bitmaps(
        prepare_document_texts(docs), min_documents, min_chars, keep_first
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Drop lines whose normalised key occurs in at least ``min_documents`` documents.

    Keys shorter than ``min_chars`` are ignored. With ``keep_first``, the first occurrence in the
    document with the lowest id is kept. Returns ``doc_id``, the remaining ``text``, ``n_lines`` and
    ``n_dropped`` for every document. A null or empty text counts as one empty line. Repeats within
    a document and duplicate rows count as one document; rows with a null id are excluded.
    """
    texts = prepare_document_texts(docs)
    bitmaps = _compute_bitmaps(texts, min_documents, min_chars, keep_first)

    def apply_bitmap(lines: Column) -> Column:
        spans = complement_spans(col("bounds"), size(lines))
        kept_lines = flatten(
            transform(spans, lambda span: F.slice(lines, span.start + 1, span.size))
        )
        return struct(
            kept_lines.alias("kept"), size(lines).cast("long").alias("n_lines")
        )

    return (
        join_lookup(texts, bitmaps, "doc_id")
        .select("doc_id", inline(array(let(split("text", "\n"), apply_bitmap))))
        .select(
            "doc_id",
            array_join("kept", "\n").alias("text"),
            "n_lines",
            (col("n_lines") - size("kept")).alias("n_dropped"),
        )
    )
