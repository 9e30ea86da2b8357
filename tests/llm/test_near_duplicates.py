"""Tests for ProbMinHash and near-duplicate clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm.components import connected_components
from roadflow.llm.near_duplicates import NearDuplicates
from roadflow.llm.probminhash import (
    probability_jaccard,
    shingle_profiles,
    compute_signatures,
    similarity_upper_bounds,
)
from roadflow.llm.workspace import Workspace
from tests.llm.support import (
    collect_by_id,
    make_df,
    generate_text,
    find_sort_merge_joins,
    with_edge_case_rows,
)
from tests.support import session_settings

multisets = st.lists(st.integers(0, 8), min_size=1, max_size=30)


def reference_similarity(x, y):
    weight_pairs = Counter((x[j], y[j]) for j in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pairs.items()
        )
        for (x_i, y_i), count_i in weight_pairs.items()
        if x_i and y_i
    )


def reference_duplicate_groups(texts):
    words = {
        doc_id: tuple((text or "").lower().split()) for doc_id, text in texts.items()
    }
    shingles = {
        i: Counter(w[pos : pos + 5] for pos in range(max(len(w) - 4, 1)))
        for i, w in words.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
        if (
            min_id != max_id
            and reference_similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            cluster_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in cluster_ids.items()
            }
    return cluster_ids


def apply_word_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


@given(multisets, multisets)
def test_similarity_matches_reference_and_respects_upper_bound(first, second):
    similarity = probability_jaccard(np.sort(first), np.sort(second))
    assert similarity == pytest.approx(
        reference_similarity(Counter(first), Counter(second))
    )
    offsets = np.cumsum([0, len(first), len(second)])
    shingles = np.array(sorted(first) + sorted(second))
    assert similarity <= similarity_upper_bounds(offsets, shingles)[0, 1] + 1e-12


def test_signature_collision_rate_approximates_probability_jaccard():
    first = np.repeat(np.arange(40), np.arange(40) % 7 + 1)
    second = np.arange(10, 60)
    offsets = np.cumsum([0, len(first), len(second)])
    signatures = compute_signatures(
        offsets, np.concatenate([first, second]).astype(np.uint64), 20_000, seed=1
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        probability_jaccard(first, second), abs=0.012
    )


def test_signature_is_independent_of_other_rows_in_batch():
    texts = pa.array([generate_text(1, 900), "", generate_text(2, 7)])
    batch_signatures = compute_signatures(*shingle_profiles(texts, 5), 192, seed=1)
    assert np.array_equal(
        batch_signatures[2],
        compute_signatures(*shingle_profiles(texts[2:], 5), 192, seed=1)[0],
    )


def test_clusters_match_reference(spark, as_if_huge):
    rng = random.Random(5)
    base_text = generate_text("base", 200)
    texts = {
        0: generate_text(0, 80),
        1: None,
        2: "",
        3: "two words",
        4: "Two\n WORDS",
        5: "two wards",
    }
    # These variants are near the similarity threshold, so some are only connected transitively.
    texts |= {
        100 + i: apply_word_edits(base_text, rng.randint(1, 5), rng) for i in range(80)
    }
    texts |= {200 + i: apply_word_edits(texts[100 + i], 3, rng) for i in range(30)}
    chain_text = generate_text("chain", 150)
    for doc_id in rng.sample(range(300, 325), 25):
        texts[doc_id] = chain_text = apply_word_edits(chain_text, 2, rng)
    texts |= {400 + i: generate_text("copied", 60) for i in range(20)}
    texts |= {
        500 + i: f"{generate_text('footer', 90)} {generate_text(i + 1, 30)}"
        for i in range(20)
    }
    texts |= {
        600: generate_text("edge", 84),
        601: generate_text("edge", 104),
        602: generate_text("long", 20_000),
    }

    expected = reference_duplicate_groups(texts)
    assert expected[601] == 600 and expected[324] == 300 and expected[501] == 501
    clusters_df = NearDuplicates(tile_size=6).classes(
        make_df(spark, with_edge_case_rows(texts))
    )
    assert collect_by_id(clusters_df, "class_id") == expected


def test_deduplicates_large_cluster_in_one_verification_pass(spark, monkeypatch):
    rng = random.Random(2)
    base_text = generate_text("base", 300)
    candidate_counts = []
    original_verified = NearDuplicates._verified

    def spy_verified(self, candidates_df, shingles_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(self, candidates_df, shingles_df)

    monkeypatch.setattr(NearDuplicates, "_verified", spy_verified)
    docs_df = make_df(
        spark,
        [(doc_id, apply_word_edits(base_text, 2, rng)) for doc_id in range(7, 807)],
    )
    deduplicated_df = NearDuplicates(tile_size=20).keep_one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [7]
    assert len(candidate_counts) == 1 and candidate_counts[0] < 12 * 800


def test_joins_on_skew_prone_keys_support_aqe_skew_splitting(spark, monkeypatch):
    original_table, joins = Workspace.table, set()

    def spy_table(self, df):
        joins.update(find_sort_merge_joins(df))
        return original_table(self, df)

    monkeypatch.setattr(Workspace, "table", spy_table)
    docs_df = make_df(spark, [(1, generate_text(1, 99)), (2, generate_text(1, 100))])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_by_id(NearDuplicates().classes(docs_df), "class_id") == {
            1: 1,
            2: 1,
        }
    for join_key in ("digest", "bucket", "centre"):
        assert (join_key, True) in joins and (join_key, False) not in joins


def test_finds_connected_components_of_long_paths(spark, as_if_huge):
    nodes = random.Random(4).sample(range(-20, 100), 120)
    edges = [
        (a, b) for path in (nodes[:70], nodes[70:]) for a, b in zip(path, path[1:])
    ]
    with Workspace(spark, "test") as workspace:
        roots = dict(
            connected_components(
                workspace, spark.createDataFrame([*edges, (5, 5)], "a long, b long")
            ).collect()
        )
    assert roots == {
        n: min(path)
        for path in (nodes[:70], nodes[70:])
        for n in path
        if n != min(path)
    }
