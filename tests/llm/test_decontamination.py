"""Tests for benchmark leak detection against a reference Levenshtein distance implementation."""

import random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.decontamination import Decontamination, ItemIndex
from roadflow.llm.edit_distance import best_match
from tests.llm.support import make_df, generate_text, read_texts

strings = st.text("abc", max_size=25)


def edit_distance(pattern, text, anywhere=False):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def add_typos(text, num_edits, rng):
    """Apply random character insertions, substitutions and deletions to the text."""
    for _ in range(num_edits):
        pos = rng.choice(
            [i for i in range(1, len(text)) if " " not in text[i - 1 : i + 1]]
        )
        inserted, num_deleted = rng.choice([("q", 0), ("z", 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@given(strings.filter(bool), strings)
def test_best_match_is_the_closest_substring(pattern, text):
    distance, start, end = best_match(pattern, text, len(pattern))
    assert (
        distance
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[start:end])
    )
    assert distance == 0 or best_match(pattern, text, distance - 1) is None


def test_recall_meets_target_at_max_edit_distance():
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.randint(15, 60))) for item_id in range(300)
    ]
    index = ItemIndex(items, max_edit_share=0.1, target_recall=0.95, seed=3)
    leaked_texts = [add_typos(text, len(text) // 10, rng) for _, text in items]
    texts = [
        f"{generate_text(-i - 1000, 6)} {text} {generate_text(-i - 2000, 3)}"
        for i, text in enumerate(leaked_texts)
    ]
    matches = index.matches(texts)
    assert index.recall >= 0.95
    assert sum(map(bool, matches)) >= 0.95 * len(items)
    for (item_id, item), text, doc_matches in list(zip(items, texts, matches))[:40]:
        assert [(m[0], m[3]) for m in doc_matches] in (
            [],
            [(item_id, edit_distance(item, text, anywhere=True))],
        )


def test_finds_leaks_and_offsets_in_edge_case_rows(spark):
    item = generate_text("item", 30)
    cjk_item = "道路交通量の予測は難しい問題であると考えられている"
    reformatted_item = item.upper().replace(" ", ",\n ")
    benchmark = [
        (1, item),
        (1, item),
        (None, item),
        (2, cjk_item),
        (3, None),
        (4, "?!"),
        (5, "k9"),
    ]
    long_text = generate_text("long", 100_000)
    rows = [
        (1, f"🚗 {reformatted_item}!"),
        (1, f"🚗 {reformatted_item}!"),
        (None, f"glued{item}"),
        (2, f"今日{cjk_item}。"),
        (3, f"{long_text} {item}"),
        (4, "unit K9"),
        (5, item[: len(item) // 2]),
        (6, item[len(item) // 2 :]),
        (7, None),
        (8, ""),
    ]
    docs_df = make_df(spark, rows)
    benchmark = make_df(spark, benchmark, "benchmark")
    decontaminator = Decontamination(block_chars=200)
    expected_spans = [(1, 2, 2 + len(reformatted_item))] * 2 + [
        (None, 5, 5 + len(item)),
        (3, len(long_text) + 1, len(rows[4][1])),
    ]
    expected = [
        (doc_id, item_id, *span, 0)
        for doc_id, *span in expected_spans
        for item_id in (1, None)
    ]
    expected += [(2, 2, 2, 2 + len(cjk_item), 0), (4, 5, 5, 7, 0)]
    assert sorted(
        map(tuple, decontaminator.leaks(docs_df, benchmark).collect()), key=str
    ) == sorted(expected, key=str)

    clean_df = decontaminator.keep_clean(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [5, 6, 7, 8]
    assert decontaminator.keep_clean(docs_df, benchmark.limit(0)).count() == len(rows)


def test_broadcasts_one_benchmark_block_at_a_time(spark, as_if_huge, monkeypatch):
    original_shared_index = Decontamination._shared_index
    broadcasts = []

    def spy_shared_index(self, block):
        assert not any(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        broadcasts.append(original_shared_index(self, block))
        return broadcasts[-1]

    monkeypatch.setattr(Decontamination, "_shared_index", spy_shared_index)
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(20)]
    docs_df = make_df(spark, rows)
    benchmark_df = make_df(spark, rows[:12], "benchmark")
    clean_df = Decontamination(block_chars=600).keep_clean(docs_df, benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(12, 20))
    assert len(broadcasts) == 3


def test_query_finds_every_verbatim_item(spark, supplied_dir):
    items = pq.read_table(f"{supplied_dir}/benchmark.parquet").to_pylist()
    texts = read_texts(supplied_dir)
    verbatim_leaks = {
        (i, item["item_id"])
        for i, text in texts.items()
        for item in items
        if item["text"] in text
    }
    detected_leaks = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, supplied_dir).collect()
    }
    assert verbatim_leaks and verbatim_leaks <= detected_leaks
    assert len(detected_leaks) <= 1.2 * len(verbatim_leaks)
