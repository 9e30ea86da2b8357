"""Tests for base PII spans against a regex reference, and for bootstrapped identifier discovery.

All addresses, numbers and handles are synthetic test data.
"""

import hashlib
import random
import re

from roadflow.llm import queries
from roadflow.llm.personal_data import find_personal_data
from roadflow.llm.workspace import Workspace
from tests.llm.support import (
    collect_by_id,
    make_df,
    physical_plan,
    generate_text,
    read_texts,
    with_edge_case_rows,
    write_corpus,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
RESULT_COLUMNS = "n_email", "n_ip", "n_card", "n_phone", "base_sha256"


def reference_pii_summary(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in RULES.items()
    ]
    serialized = ",".join(span for kind_spans in spans for span in kind_spans)
    return *map(len, spans), hashlib.sha256(serialized.encode()).hexdigest()


def test_base_spans_match_regex_reference(spark, supplied_dir, tmp_path):
    rng = random.Random(8)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "0000255",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "🚗",
    ]
    fragments += list("@._-+ \n)é7x")
    texts = {
        -i: "".join(rng.choices(fragments, k=40)) for i in range(1, 400)
    } | read_texts(supplied_dir)
    texts |= {
        -500: None,
        -501: "",
        -502: "1 " * 50_000,
        -503: "a@b" + ".c" * 3000,
        -504: "a@b.c," * 20_000,
    }
    result = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=with_edge_case_rows(texts))
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == {
        doc_id: reference_pii_summary(text) for doc_id, text in texts.items()
    }


def test_bootstrapping_discovers_identifiers_across_rounds(
    spark, as_if_huge, monkeypatch
):
    snippets = [f"reach me: user{n}@example.org" for n in range(12)]
    snippets += [f"reach me: @handle_{n}" for n in range(4)]
    snippets += [f"chat name @handle_{n % 4}" for n in range(24)] + [
        "chat name night-owl-77"
    ]
    snippets += (
        [f"the user{n}@example.org" for n in range(5)]
        + ["the road"] * 50
        + ["the ROUTE-66"]
    )
    snippets += ["signed user1@example.org"] * 20 + ["signed ORDER-1234"]
    texts = [
        f"{generate_text(i, 5)} {snippet} {generate_text(-i - 1, 25)}"
        for i, snippet in enumerate(snippets)
    ]

    plans, write_table = [], Workspace.table
    monkeypatch.setattr(
        Workspace,
        "table",
        lambda *args: plans.append(physical_plan(args[1])) or write_table(*args),
    )
    result = find_personal_data(make_df(spark, enumerate(texts)))
    assert not re.search("Python|Pandas|Arrow", "".join(plans))

    spans = result.spans.collect()
    assert all(
        texts[span.doc_id][span.start : span.end] == span.value for span in spans
    )
    discovered = {
        span.value: span.confidence for span in spans if span.kind == "identifier"
    }
    assert set(discovered) == {*(f"@handle_{n}" for n in range(4)), "night-owl-77"}
    assert 0.4 <= discovered["night-owl-77"] < discovered["@handle_0"] < 1
    assert {"reach me", "chat name"} <= {
        row.phrase for row in result.patterns.collect()
    }


def test_known_values_seed_bootstrapping(spark):
    docs = make_df(
        spark, [(n, f"plate KX-{n}000 {generate_text(n, 9)}") for n in range(5)]
    )
    known_values = spark.createDataFrame(
        [(f"KX-{n}000",) for n in range(4)] + [(None,)], "value string"
    )
    assert (
        len(
            collect_by_id(
                find_personal_data(docs, known_values, rounds=1).spans, "value"
            )
        )
        == 5
    )
