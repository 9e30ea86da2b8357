"""Select candidate passages for the suffix array and suffix trees, and map repeats to documents.

Most text has no repeats, so sorting its suffixes is wasted work. Winnowing (Schleimer et al., 2003)
filters it out more cheaply. Each window's anchor is its k-gram with the smallest hash. Equal
windows have equal anchors, so a window whose anchor occurs once in the corpus is unique. The filter
has no false negatives, but the remaining windows are only candidates: they are extracted as
passages, identical passages are deduplicated and counted, and the index determines which of their
windows repeat.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
)

from roadflow.functions.barrier import let
from roadflow.llm.arrays import (
    flatten_list_columns,
    reduce_windows,
    list_array,
    mix64,
    run_start_mask,
    run_offsets,
    sorted_order,
    split_bytes,
    split_text_batches,
    text_slices,
    window_hashes,
)
from roadflow.llm.spans import extend_spans, merge_adjacent, spans
from roadflow.llm.workspace import Workspace, limit_text_batches
from roadflow.operators.joins import join_lookup

TEXT_BATCH_BYTES = 4 * 1024**2
WINDOW_BATCH_SIZE = 2**15
TEXT_BYTES_PER_BUCKET = 16 * 1024**2

# Longer spans are split into overlapping passages so that each window falls in exactly one.
PASSAGE_WINDOWS = 2**16

# Shingle size of the MinHash used to sort passages.
MINHASH_SHINGLE_BYTES = 32

# Sentinel for an anchor that the same task has already seen twice.
KNOWN_REPEAT = 0

SEGMENT_SCHEMA = "bucket long, anchor array<long>, doc_id array<long>, start array<int>, size array<int>"


@dataclass(frozen=True)
class TextUnit:
    """The unit in which windows are measured, such as bytes or words.

    ``split`` returns the offsets and symbols of an Arrow array of texts. ``sequence`` converts a
    text column to units, and ``cut`` slices those by start and size, returning bytes. ``slack`` is
    the fraction by which an anchor is shorter than its window.
    """

    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    sequence: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    slack: float = 0.3


def _split_anchor_segments(
    offsets: np.ndarray, symbols: np.ndarray, length: int, kgrams_per_window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor hash, text index, start and size of runs of windows sharing an anchor."""
    for base in range(0, len(symbols) - length + 1, WINDOW_BATCH_SIZE):
        chunk = symbols[base : base + WINDOW_BATCH_SIZE + length - 1]
        hashes = window_hashes(mix64(chunk), length - kgrams_per_window + 1)
        packed = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchors = reduce_windows(packed, kgrams_per_window, np.minimum).astype(
            np.uint32
        )

        is_run_start = run_start_mask(anchors)
        low, high = np.searchsorted(offsets, [base, base + len(anchors)])
        is_run_start[offsets[low:high] - base] = True
        run_starts = np.flatnonzero(is_run_start)
        starts = base + run_starts
        ends = base + np.append(run_starts[1:], len(anchors))
        rows = np.searchsorted(offsets, starts, "right") - 1
        sizes = np.minimum(ends, offsets[rows + 1] - length + 1) - starts
        columns = hashes[anchors[run_starts]], rows, starts - offsets[rows], sizes
        yield tuple(column[sizes > 0] for column in columns)


def _bucket_segments(
    unit: TextUnit, length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket segments by anchor. Two occurrences prove a repeat, so the rest can use any bucket."""
    for batch in split_text_batches(batches, TEXT_BATCH_BYTES):
        segments = list(
            _split_anchor_segments(
                *unit.split(batch["text"]), length, 1 + int(unit.slack * length)
            )
        )
        if not segments:
            continue
        anchors, rows, starts, sizes = map(np.concatenate, zip(*segments))
        by_anchor = sorted_order(anchors)
        surplus = by_anchor[2:][anchors[by_anchor[2:]] == anchors[by_anchor[:-2]]]
        bucket = (mix64(anchors) % np.uint64(buckets)).astype(np.int64)
        bucket[surplus], anchors[surplus] = surplus % buckets, KNOWN_REPEAT

        order = sorted_order(bucket)
        offsets = run_offsets(bucket[order])
        yield pa.record_batch(
            {
                "bucket": bucket[order[offsets[:-1]]],
                "anchor": list_array(offsets, anchors[order]),
                "doc_id": list_array(offsets, batch["doc_id"].take(rows[order])),
                "start": list_array(offsets, starts[order].astype(np.int32)),
                "size": list_array(offsets, sizes[order].astype(np.int32)),
            }
        )


def _filter_candidate_segments(bucket: pa.Table) -> pa.Table:
    """Return the segments in a bucket whose anchor occurs more than once."""
    anchors, doc_ids, starts, sizes = flatten_list_columns(
        bucket, "anchor", "doc_id", "start", "size"
    )
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    segments = pa.table({"doc_id": doc_ids, "start": starts, "end": starts + sizes})
    return segments.filter((counts[inverse] > 1) | (anchors == KNOWN_REPEAT))


def find_candidate_windows(texts: DataFrame, unit: TextUnit, length: int) -> DataFrame:
    """Return per-document ``bounds`` covering the start positions of windows that may repeat."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    assign_buckets = partial(
        _bucket_segments, unit, length, max(cores, text_bytes // TEXT_BYTES_PER_BUCKET)
    )
    buckets = texts.mapInArrow(assign_buckets, SEGMENT_SCHEMA).groupBy("bucket")
    return merge_adjacent(
        buckets.applyInArrow(
            _filter_candidate_segments, "doc_id long, start int, end int"
        )
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, unit: TextUnit, length: int
) -> DataFrame:
    """Extract each candidate ``passage`` with its ``digest``, ``doc_id`` and ``origin`` offset."""

    def split_span(sequence: Column, span: Column) -> Column:
        end = span.start + span.size

        def build_passage(origin: Column) -> Column:
            size = least(end - origin, lit(PASSAGE_WINDOWS)) + length - 1
            return struct(
                origin.alias("origin"),
                unit.cut(sequence, origin, size).alias("passage"),
            )

        return transform(
            F.sequence(span.start, end - 1, lit(PASSAGE_WINDOWS)), build_passage
        )

    passages = let(
        unit.sequence(col("text")),
        lambda units: transform(
            spans(col("bounds")), lambda span: split_span(units, span)
        ),
    )
    return (
        join_lookup(texts, candidates, "doc_id", how="inner")
        .select("doc_id", inline(flatten(passages)))
        .withColumn("digest", unhex(sha2("passage", 256)))
    )


def _assign_block_ids(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group a partition's passages into blocks, with ids starting at its first ``item``."""
    first_item, total_bytes = None, 0
    for batch in batches:
        first_item = batch["item"][0].as_py() if first_item is None else first_item
        sizes = pc.binary_length(batch["passage"]).to_numpy()
        ends = total_bytes + np.cumsum(sizes, dtype=np.int64)
        total_bytes = ends[-1]
        yield batch.append_column(
            "block", pa.array(first_item + (ends - sizes) // block_bytes)
        )


def _passage_minhashes(passages: pa.Array) -> pa.Array:
    """Compute one MinHash per passage. Similar passages are likely to get the same value."""
    minhashes = []
    for rows in text_slices(passages, WINDOW_BATCH_SIZE):
        offsets, data = split_bytes(passages[rows])
        hashes = window_hashes(
            mix64(np.pad(data, (0, MINHASH_SHINGLE_BYTES))), MINHASH_SHINGLE_BYTES
        )
        ends = np.maximum(offsets[1:] - MINHASH_SHINGLE_BYTES + 1, offsets[:-1])
        minhashes.append(
            np.minimum.reduceat(hashes, np.column_stack([offsets[:-1], ends]).ravel())[
                ::2
            ]
        )
    return pa.array(np.concatenate(minhashes).view(np.int64))


def _build_passage_catalog(
    work: Workspace, occurrences: DataFrame, block_bytes: int
) -> DataFrame:
    """Deduplicate passages, count their ``copies`` and co-locate similar ones in a ``block``.

    Co-location means that their shared content is emitted from the block only once.
    """
    counts = occurrences.groupBy("digest", "passage").agg(count("*").alias("copies"))
    passages = work.table(
        counts.withColumn("family", arrow_udf(_passage_minhashes, "long")("passage"))
    )
    items = (
        passages.repartitionByRange("family", "digest")
        .sortWithinPartitions("family", "digest")
        .drop("family")
        .withColumn("item", monotonically_increasing_id())
    )
    schema = "digest binary, passage binary, copies long, item long, block long"
    return work.replace(
        passages, items.mapInArrow(partial(_assign_block_ids, block_bytes), schema)
    )


def find_repeated_spans(
    texts: DataFrame,
    unit: TextUnit,
    length: int,
    block_bytes: int,
    find_repeats: Callable[[Workspace, DataFrame], DataFrame],
) -> DataFrame:
    """Return per-document ``bounds`` covering every repeated window of ``length`` units.

    ``find_repeats`` takes the passage catalog and returns the ``item``, ``start`` and ``end`` of
    each run of positions at which a repeated window starts.
    """
    if length < 1:
        raise ValueError("a window must hold at least one unit")
    limit_text_batches(texts.sparkSession)
    with Workspace(texts.sparkSession, "repeats") as work:
        candidates = work.table(find_candidate_windows(texts, unit, length))
        occurrences = work.table(_extract_passages(texts, candidates, unit, length))
        catalog = _build_passage_catalog(work, occurrences, block_bytes)
        items = occurrences.drop("passage").join(
            catalog.select("digest", "item"), "digest"
        )
        locations = work.replace(occurrences, items.drop("digest"))
        starts = locations.join(find_repeats(work, catalog), "item").select(
            "doc_id",
            (col("origin") + col("start")).alias("start"),
            (col("origin") + col("end")).alias("end"),
        )
        extended_bounds = extend_spans(col("bounds"), length - 1)
        return work.result(merge_adjacent(starts).withColumn("bounds", extended_bounds))
