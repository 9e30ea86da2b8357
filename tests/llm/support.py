"""Synthetic documents and helpers for the corpus tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "an ber chi do el fa gu hin ja ko lu me ño or pä qui ra su ti ve wo xa yé zu".split()

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row count size score bounds matches copies kept start node key a.b".split()
)


def generate_text(seed, num_words):
    """Generate text from synthetic words. Texts with different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def arrow_table(rows, table_name="documents"):
    """Build an Arrow table from tuples, filling missing trailing fields with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, table_name="documents"):
    """Build a DataFrame from tuples, adding extra columns to expose name collisions."""
    table = arrow_table(rows, table_name)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    return spark.createDataFrame(table)


def write_corpus(data_dir, **tables):
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def with_edge_case_rows(texts):
    """Convert an ID-to-text mapping to rows, adding three that must not affect the result.

    These are a duplicate of the first row, an empty text with the same ID, and a row with a null ID.
    """
    first_id = next(iter(texts))
    return [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, ""),
        (None, texts[first_id]),
    ]


def read_texts(data_dir):
    """Read the documents in ``data_dir`` into a mapping from ``doc_id`` to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query's result."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(query).to_arrow_table().sort_by("doc_id")
    actual = df.toArrow().sort_by("doc_id")
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.to_pylist() == expected.to_pylist()


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_sort_merge_joins(df):
    """Yield each sort-merge join's first key and whether both sides read directly from a shuffle.

    Adaptive query execution can only split skewed partitions when they do.
    """
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "SortMergeJoin":
            reads_shuffle = [
                c.nodeName() == "Sort" and c.child().nodeName() == "Exchange"
                for c in children
            ]
            yield node.leftKeys().head().name(), all(reads_shuffle)
        nodes += children
