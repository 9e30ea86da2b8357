"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import TABLE_SCHEMAS
from roadflow.sources.storage import child

# Streams discover inbox files recursively and process any backlog in size-limited micro-batches.
INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxBytesPerTrigger": str(64 * 1024**3)}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, infer: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer one from the files if ``infer`` is set."""
    reader = spark.read if infer else spark.read.schema(TABLE_SCHEMAS[table_name])
    return reader.parquet(child(data_dir, f"{table_name}.parquet"))


def stream_table(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Return a streaming DataFrame of a table's Parquet files as they arrive in ``inbox``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**INBOX_OPTIONS)
        .parquet(inbox)
    )
