"""Tests for the pipeline from raw documents to token shards, and for queries on an empty corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from roadflow.llm import queries
from roadflow.llm.token_store import TokenStore
from tests.llm.support import make_df, generate_text, write_corpus
from tests.support import session_settings


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 120), "abc"[doc_id % 3]) for doc_id in range(150)
    ]
    # "grolk" is a synthetic toxic term.
    toxic = [
        (doc_id, f"{generate_text(doc_id, 50)} grolk {generate_text(-doc_id, 9)}", "a")
        for doc_id in range(200, 250)
    ]
    duplicates = [
        (300, clean[0][1], "b"),
        (301, clean[1][1] + " more", None),
        clean[2],
        (None, "no id"),
    ]
    contaminated = [
        (
            400,
            f"{generate_text(400, 40)} {generate_text('item', 30)}x {generate_text(401, 40)}",
            "c",
        )
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean + toxic,
        labels=[(row[0], int(row in toxic)) for row in clean + toxic],
        benchmark=[(1, generate_text("item", 30))],
    )

    retained = [*clean, (500, None, "a")]
    docs = make_df(spark, retained + toxic + duplicates + contaminated)
    columns, stage_counts = docs.columns, []
    with session_settings(spark, {queries.STORE_SETTING: tmp_path / "store"}):
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == columns
            stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
            docs = spark.read.parquet(str(tmp_path / name))
            stage_counts.append(Counter(row.doc_id for row in docs.collect()))

    for actual, rows in zip(
        stage_counts,
        [retained + duplicates + contaminated, retained + contaminated, retained],
    ):
        expected = Counter(row[0] for row in rows)
        assert (actual - expected, expected - actual) == ({}, {})
    mixed_counts, stored_counts = stage_counts[3:]
    assert mixed_counts == stored_counts and max(mixed_counts.values()) == 2
    assert Counter(doc_id % 3 for doc_id in mixed_counts.elements()) == {
        0: 100,
        1: 83,
        2: 42,
    }
    assert (
        TokenStore.open(spark, str(tmp_path / "store")).get(0, copy=1)[-1]
        == queries.END_ID
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.personal_data_spans,
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.suffix_array_dedup,
        queries.substring_dedup,
        queries.source_mix,
        queries.line_dedup,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
