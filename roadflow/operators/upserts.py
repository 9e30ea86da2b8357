"""Idempotent appends and upserts for stored tables.

Reapplying the same rows writes nothing, so a job that fails partway through can replay its batch.
Each operation returns the batch's scope so that downstream tables can be refreshed incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.operators.series import latest_versions
from roadflow.schemas import READING_ID, SITE, TIME
from roadflow.sources.stored_table import Scope, StoredTable


def split_by_key_presence(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into those with both a site and a timestamp and those missing either."""
    has_key = col(SITE).isNotNull() & col(TIME).isNotNull()
    return readings.filter(has_key), readings.filter(~has_key)


def append_new(table: StoredTable, df: DataFrame, key: str) -> Scope:
    """Deduplicate the batch and append rows whose ``key`` is not already in the table.

    Rows with the same ``key`` must be exact duplicates. They therefore share a date, so only the
    batch's dates and key range are scanned, no matter how late a duplicate arrives.
    """
    scope = Scope.of(df, table.time_column, key)
    if scope:
        deduplicated = df.select(*table.schema.names).distinct()
        table.append(
            deduplicated.join(table.history(scope).select(key), key, "left_anti")
        )
    return scope


def upsert_latest(table: StoredTable, readings: DataFrame) -> Scope:
    """Upsert readings into a table that keeps the highest reading ID per site and timestamp."""
    scope = Scope.of(readings, TIME, SITE)
    if scope:
        existing = (
            table.history(scope)
            .select(SITE, TIME, READING_ID)
            .toDF("_site", "_time", "_id")
        )
        is_stale = [
            col(SITE) == col("_site"),
            col(TIME) == col("_time"),
            col(READING_ID) <= col("_id"),
        ]
        table.append(
            latest_versions(readings.select(*table.schema.names)).join(
                existing, is_stale, "anti"
            )
        )
    return scope
