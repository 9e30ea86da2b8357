"""Corpus table loading and preprocessing shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
)

from roadflow.sources.storage import child, estimated_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Tables up to this size often have one row group, which a single task would read.
SMALL_INPUT_BYTES = 32 * 1024**2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing nulls with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words without normalizing them."""
    return regexp_extract_all(text, lit(WORD), 0)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID are dropped because results could not reference them. Among rows sharing an
    ID, the one whose text sorts last is kept, so a document is not reported as its own duplicate.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    rows = valid_docs.select(
        "doc_id", text_or_empty().alias("text"), struct("*").alias("row")
    )
    selected_row = max_by("row", struct("text", to_json("row")))
    return rows.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def spread(docs: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores in a deterministic order; skip large inputs."""
    if estimated_bytes(docs) > SMALL_INPUT_BYTES:
        return docs
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(num_partitions).sortWithinPartitions("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def prepare_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ID and partitioned for CPU-heavy work."""
    return spread(deduplicate_by_id(select_texts(docs)))


def nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a ``row`` struct of all columns, to avoid name collisions in joins.

    Use ``select("row.*")`` to restore the original columns after the join.
    """
    return docs.select("doc_id", struct("*").alias("row"))
