"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from roadflow.sources.storage import child, delete_owned_path, create_work_folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024**2

# By default, Parquet first checks the page size after 100 rows, however large they are. Executors
# retain off-heap buffers sized for the largest page they have compressed or decompressed.
SMALL_PAGE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Executors hold several off-heap copies of each batch. The setting is not restored, because
    Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


class Workspace:
    """Context manager for an operator's tables. Deletes all but the result tables on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet, truncating its lineage and providing size statistics."""
        folder = create_work_folder(self.spark, self.purpose)
        with freeing_shuffles(self.spark):
            df.write.options(**SMALL_PAGE_OPTIONS).parquet(child(folder, "rows"))
        table = self.spark.read.schema(df.schema).parquet(child(folder, "rows"))
        self._folders[table] = folder
        return table

    def replace(self, old_table: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize a new version of a table and release the previous one."""
        table = self.table(df)
        self.release(old_table)
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a result table that is retained until the application ends."""
        table = self.table(df)
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this workspace does not own."""
        for table in tables:
            if table in self._folders:
                delete_owned_path(self.spark, self._folders.pop(table))
