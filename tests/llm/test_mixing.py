"""Tests for source mixing: quota allocation, min-cost flow versus brute force, and sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from roadflow.llm import queries
from roadflow.llm.flow import COST_STEPS_PER_PASS, QuotaFlow, allocate_capped_quotas
from roadflow.llm.mixing import plan_mix
from tests.llm.support import collect_by_id, make_df, generate_text


def cost(sizes, loads):
    return sum(
        -(-word * COST_STEPS_PER_PASS // sizes[p])
        for p in sizes
        for word in range(1, loads[p] + 1)
    )


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = {"a": 5, "b": 2, "c": 1, None: 0}
    caps = {"a": 20, "b": 50, "c": 500, None: 9}
    assert allocate_capped_quotas(Fraction(110), weights, caps) == {
        "a": 20,
        "b": 50,
        "c": 40,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_quota_flow_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(0, 3)
        for pattern in [("a", "b"), ("a",), ("b", "c"), ("c",)]
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    objective_values = []
    for arc_flows in product(*(range(quotas[source] + 1) for _, source in arcs)):
        totals = Counter()
        for (pattern, source), arc_flow in zip(arcs, arc_flows):
            totals.update({pattern: arc_flow, source: arc_flow})
        if all(totals[p] <= 2 * sizes[p] for p in sizes) and all(
            totals[s] <= quotas[s] for s in quotas
        ):
            objective_values.append((-sum(arc_flows), cost(sizes, totals)))

    flow = QuotaFlow(sizes, quotas, passes=2)
    loads = {pattern: flow.load(pattern) for pattern in sizes}
    assert (-sum(loads.values()), cost(sizes, loads)) == min(objective_values)


def test_assigns_multi_source_documents_to_minimize_oversampling(spark):
    memberships = [["news"]] * 10 + [["web", "news", "web"]] * 10 + [None, []]
    rows = [
        (doc_id, generate_text(doc_id, 10), tags)
        for doc_id, tags in enumerate(memberships)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, tags array<string>"
    )
    mix = plan_mix(
        docs_df, {"news": 5, "web": 5, None: 1}, share=1.0, source_column="tags"
    )
    assert set(collect_by_id(mix.documents, "copies").values()) == {1}
    assert mix.quotas.collect() == [
        ("news", 200, 100, 100),
        ("web", 100, 100, 100),
        (None, 20, 20, 20),
    ]


def test_mix_handles_edge_case_rows_and_is_deterministic(spark, as_if_huge):
    sources = ["b", "b", "b", "Z", "é", None]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 40), sources[doc_id % 6])
        for doc_id in range(600)
    ]
    docs_df = make_df(
        spark, [*rows, rows[0], (None, "no id", "b"), (700, None, "b"), (701, "", "é")]
    )
    mix = plan_mix(docs_df)
    copies = collect_by_id(mix.documents, "copies")
    assert (
        len(copies) == 602
        and copies[700] == copies[701] == 0
        and max(copies.values()) == 2
    )

    quotas = mix.quotas.collect()
    assert [quota.source for quota in quotas] == ["Z", "b", "é", None]
    for quota in quotas:
        sampled_words = sum(
            copies[i] * len(text.split())
            for i, text, source in rows
            if source == quota.source
        )
        assert abs(sampled_words - quota.target) <= 2

    rerun_df = plan_mix(docs_df.repartition(5)).apply(docs_df)
    assert rerun_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in rerun_df.collect()) == +Counter(copies)


def test_query_meets_source_targets(spark, supplied_dir):
    result_df = queries.source_mix(spark, supplied_dir)
    aggregations = [F.sum(name).alias(name) for name in ("size", "taken")]
    sources = (
        result_df.groupBy("source", "source_size", "target")
        .agg(*aggregations)
        .collect()
    )
    assert result_df.filter("taken > 2 * size").isEmpty()
    assert sum(s.target for s in sources) == pytest.approx(
        1.5 * sum(s.size for s in sources)
    )
    assert all(
        s.size == s.source_size and s.taken == pytest.approx(s.target, rel=0.03)
        for s in sources
    )
