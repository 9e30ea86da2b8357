"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.catalog import discover_entry_points
from tests.support import assert_same_rows, run_sql, collect_tuples


def get_sql_statement(query):
    """Return the constant named after the query in its sibling `_sql` module, or None."""
    module_name = f"{query.__module__}_sql"
    if not find_spec(module_name):
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = [
    pytest.param(q, id=name)
    for name, q in discover_entry_points().items()
    if get_sql_statement(q)
]


def get_column_types(table):
    """Return the schema string, mapping DuckDB's 128-bit integer sums to Spark's 64-bit bigint."""
    schema_string = from_arrow_schema(
        table.schema, prefer_timestamp_ntz=True
    ).simpleString()
    return schema_string.replace("decimal(38,0)", "bigint")


def check(spark, query, data_dir):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_sql_statement(query))
    assert actual.column_names == expected.column_names
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, collect_tuples(expected))
    return actual


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_supplied_tables(spark, query, supplied_dir):
    assert check(spark, query, supplied_dir).num_rows > 0


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_forced_skew_handling(
    spark, query, awkward_dir, as_if_huge
):
    assert check(spark, query, awkward_dir).num_rows > 0


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, query, empty_dir):
    check(spark, query, empty_dir)
