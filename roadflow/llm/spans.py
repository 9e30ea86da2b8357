"""Sets of document positions, stored as ``bounds``: an array of alternating span starts and ends.

Positions are 0-based and ends are exclusive, so [2, 5, 9, 10] represents 2, 3, 4 and 9.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from roadflow.functions.barrier import let


def merge_adjacent(intervals: DataFrame) -> DataFrame:
    """Merge disjoint (``doc_id``, ``start``, ``end``) intervals into per-document ``bounds``."""
    endpoints = intervals.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    outer_bounds = concat(
        array_except("starts", "ends"), array_except("ends", "starts")
    )
    return endpoints.select("doc_id", sort_array(outer_bounds).alias("bounds"))


def spans(bounds: Column) -> Column:
    """Convert bounds to an array of (``start``, ``size``) structs, empty if bounds is null."""

    def to_structs(endpoints: Column) -> Column:
        starts = F.filter(endpoints, lambda _, index: index % 2 == 0)
        return transform(
            starts,
            lambda start, index: struct(
                start.alias("start"), (endpoints[2 * index + 1] - start).alias("size")
            ),
        )

    return let(coalesce(bounds, array()), to_structs)


def complement_spans(bounds: Column, length: Column) -> Column:
    """Return the gaps before, between and after the spans in a document of ``length``, as spans."""
    return spans(concat(array(lit(0)), coalesce(bounds, array()), array(length)))


def extend_spans(bounds: Column, extra: int) -> Column:
    """Return bounds with each end extended by ``extra``, merging spans that touch or overlap."""

    def merge_overlaps(extended: Column) -> Column:
        def is_outer(bound: Column, index: Column) -> Column:
            is_start = index % 2 == 0
            has_gap = when(is_start, get(extended, index - 1) < bound)
            return coalesce(
                has_gap.otherwise(bound < get(extended, index + 1)), lit(True)
            )

        return F.filter(extended, is_outer)

    return let(
        transform(bounds, lambda bound, index: bound + index % 2 * extra),
        merge_overlaps,
    )
