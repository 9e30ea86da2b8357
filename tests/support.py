"""Helpers for building small input tables and for comparing results."""

import itertools
import json
import math
import tracemalloc
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roadflow.schemas import TABLE_SCHEMAS

MONDAY = datetime(2021, 3, 8)
HOUR = timedelta(hours=1)

LOOKUPS = {
    "weather_conditions": [
        ("blue sky", "Clear", 1.0, 0.0, 0.0, 5),
        ("wet, windy", "Rain", 0.85, 4.0, 0.0, 80),
        ("showers", "Rain", 0.9, 1.0, 0.0, 60),
        ("blizzard", "Snow", 0.57, 0.0, 9.0, 99),
        ("smoke", "Haze", 0.0725, 0.0, 0.0, 30),
    ],
    "holidays": [
        ("02-29", "Leap Day", 0.81),
        ("03-17", "Fair", 0.29),
        ("03-18", "Fair", 0.5),
    ],
    "base_volumes": [(hour, 100 + 271 * hour) for hour in range(24)],
    "weather_factors": [("Clear", 1.0), ("Rain", 0.83), ("Snow", 0.57)],
}


def to_arrow_table(table_name, rows):
    """Build an Arrow table from tuples or dicts, using the named input table's schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def to_dataframe(spark, table_name, rows):
    """Build a DataFrame from tuples or dicts, using the named input table's schema."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet. If omitted, lookups use defaults and others are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, LOOKUPS.get(name, []))
        pq.write_table(
            to_arrow_table(name, rows),
            Path(data_dir) / f"{name}.parquet",
            row_group_size=300,
        )
    return str(data_dir)


def make_reading(reading_id, site="A", time=MONDAY, volume=1000, **overrides):
    """Build a complete reading, received one hour after its event time unless overridden."""
    return {
        "reading_id": reading_id,
        "location_id": site,
        "datetime": time,
        "traffic_volume": volume,
        "avg_speed_kmh": 50.0,
        "weather_desc": "blue sky",
        "temp_celsius": 10.0,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 5,
        "humidity": 50,
        "wind_speed": 3.0,
        "incident_flag": 0,
        "received_at": (time or MONDAY) + HOUR,
        **overrides,
    }


def make_hourly_readings(count):
    """Generate ``count`` consecutive hourly readings for one site, with IDs starting at 0."""
    return [make_reading(n, "A", MONDAY + HOUR * n, n * n % 900) for n in range(count)]


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_tuples(data):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match the expected tuples in any order, within floating-point tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_published_lines(output_dir):
    """Read all lines from the part files of a published text output, in order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [line for path in part_files for line in path.read_text().splitlines()]


def read_json_document(path):
    """Read and parse a published JSON document."""
    return json.loads(Path(path).read_text())


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_peak_bytes(func):
    """Call ``func`` and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records each call's positional arguments."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop_after(monkeypatch, target, name, calls=1):
    """Patch a function to raise ``Stopped`` right after call number ``calls`` completes."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise Stopped
        return result

    monkeypatch.setattr(target, name, wrapper)
