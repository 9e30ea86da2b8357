"""Tests for line-level deduplication against brute-force and SQL reference implementations."""

import random
import re
from collections import defaultdict

import pytest

from roadflow.llm import queries, queries_sql
from roadflow.llm.lines import drop_common_lines, build_keep_bitmaps
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    make_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import session_settings

# Force lines with the same key to span Arrow batch and partition boundaries.
TINY_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_deduplicate_lines(texts, min_documents, keep_first):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    occurrences_by_line = defaultdict(list)
    for doc_id in sorted(lines):
        for pos, line in enumerate(lines[doc_id]):
            occurrences_by_line[normalize(line)].append((doc_id, pos))
    dropped = {
        occurrence
        for line, occurrences in occurrences_by_line.items()
        if line and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    deduplicated = {
        i: [x for pos, x in enumerate(lines[i]) if (i, pos) not in dropped]
        for i in lines
    }
    return {
        i: (
            "\n".join(deduplicated[i]),
            len(lines[i]),
            len(lines[i]) - len(deduplicated[i]),
        )
        for i in lines
    }


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_reference_across_batches_and_partitions(spark, as_if_huge, keep_first):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 3) for seed in range(90)] + [
        "",
        " ",
        "École",
        "école",
        "x ",
        "x",
    ]
    formatters = (lambda line: line, str.title, " \t{}\r".format)
    texts = {
        doc_id: "\n".join(
            ["Menu", *(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(5))]
        )
        for doc_id in range(-5, 45)
    }
    texts |= {50: None, 51: "", 52: "\n\n", 53: "only here\n" * 5000, 54: "menu"}
    with session_settings(spark, TINY_BATCHES):
        result_df = drop_common_lines(
            make_df(spark, with_edge_case_rows(texts)), 3, keep_first=keep_first
        )
        assert collect_by_id(
            result_df, "text", "n_lines", "n_dropped"
        ) == reference_deduplicate_lines(texts, 3, keep_first)


def test_bitmaps_store_run_bounds_only_for_documents_with_dropped_lines(spark):
    docs_df = make_df(spark, [(1, "a\nx\ny\nx\nb\ny"), (2, "X\nY"), (3, "c")])
    assert collect_by_id(build_keep_bitmaps(docs_df, min_documents=2), "bounds") == {
        1: [1, 4, 5, 6],
        2: [0, 2],
    }


def test_query_matches_reference_sql(spark, supplied_dir):
    assert_matches_sql(
        queries.line_dedup(spark, supplied_dir), supplied_dir, queries_sql.LINE_DEDUP
    )
