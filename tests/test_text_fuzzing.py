"""Fuzz tests checking that parsers match Python's and that text round-trips through files."""

import csv
import json
import math
import random
import re
from datetime import datetime

import pytest
from roadflow.schemas import TIMESTAMP_NTZ, DOUBLE, INT, STRING, build_schema
from roadflow.sources.results import write_report, write_tsv
from roadflow.sources.storage import create_local_df
from tests.support import assert_same_rows

NUM_CASES = 4000


def mutate_text(text, rng, alphabet):
    """Return the text with up to two characters randomly inserted, replaced or removed."""
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def make_mutated_line(fields, positions, rng):
    """Build a properly quoted CSV line, randomly mutating the values at the given positions."""
    values = [
        mutate_text(value, rng, '0369 +-.,:"eé') if index in positions else value
        for index, value in enumerate(fields)
    ]
    quoted = ['"' + value.replace('"', '""') + '"' for value in values]
    needs_quotes = [
        bool(re.search('[,"]', value)) or rng.random() < 0.1 for value in values
    ]
    csv_fields = [
        q if should_quote else v
        for v, q, should_quote in zip(values, quoted, needs_quotes)
    ]
    return ",".join(rng.choice([csv_fields] * 8 + [csv_fields[:-1], [*csv_fields, ""]]))


def parse_field(text, data_type):
    """Parse a field with Python's built-in parsers, raising ValueError on invalid input."""
    patterns = {
        INT: r"[+-]?\d+",
        DOUBLE: r"[\d.e+-]+",
        TIMESTAMP_NTZ: r"\d{4}-\d+-\d+ \d+:\d+:\d+",
    }
    if data_type not in patterns:
        return text
    if not re.fullmatch(patterns[data_type], text):
        raise ValueError(text)
    if data_type == TIMESTAMP_NTZ:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    value = int(text) if data_type == INT else float(text)
    if not (-(2**31) <= value < 2**31 if data_type == INT else math.isfinite(value)):
        raise ValueError(text)
    return value


def call_or_none(func, *args):
    try:
        return func(*args)
    except (ValueError, TypeError, OverflowError):
        return None


def random_texts(seed, *extra_chars):
    """Generate short random strings of characters that readers and writers treat specially."""
    rng = random.Random(seed)
    alphabet = [*"aN\",'\\# \t\x00\x1f\x85\u2028\ufeff🚗", *extra_chars]
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 5))) for _ in range(NUM_CASES)
    ]


@pytest.mark.parametrize("publish", [write_report, write_tsv])
def test_report_round_trip_preserves_arbitrary_text(spark, tmp_path, publish):
    rows = [(text, index) for index, text in enumerate(["", *random_texts(5)])]
    report_df = create_local_df(spark, rows, build_schema(text=STRING, number=INT))
    assert_same_rows(publish(report_df, str(tmp_path), "report"), rows)
