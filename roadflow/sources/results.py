"""Job outputs: Parquet tables, JSON reports, TSV files and row counts.

Each result is written under its own name in the caller's folder. A write overwrites the previous
result with that name and leaves the rest of the folder unchanged.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count_if, inline
from pyspark.sql.types import StructType

from roadflow.functions.csv_text import STANDARD_QUOTING
from roadflow.functions.json_text import parse_records
from roadflow.sources.storage import (
    child,
    exists,
    is_write_complete,
    create_empty_df,
    create_work_folder,
    write_document,
)

logger = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new work folder."""
    return output_dir or create_work_folder(spark, "output")


def result_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites existing output and adds ``_SUCCESS`` on completion."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as Parquet and return the stored table.

    With ``partition_by``, one pass writes a separately readable ``<column>=<value>`` partition for
    each value.
    """
    result_writer(rows).partitionBy(*partition_by).parquet(child(folder, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(child(folder, name))


def write_report(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rows as JSON Lines, preserving their order, and return the stored report."""
    result_writer(rows).json(child(folder, name), ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(child(folder, name))


def read_report(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    default: DataFrame | None = None,
) -> DataFrame:
    """Read a report from ``write_report`` output or a JSON array or object in ``<name>.json``.

    If the report is missing, partially written, malformed or empty, return ``default`` when given,
    otherwise an empty DataFrame.
    """
    records = create_empty_df(spark, schema)
    parsed = inline(parse_records(col("value"), f"struct<{records.schema.toDDL()}>"))
    if is_write_complete(spark, child(folder, name)):
        records = spark.read.text(child(folder, name)).select(parsed)
    elif exists(spark, child(folder, f"{name}.json")):
        records = spark.read.text(child(folder, f"{name}.json"), wholetext=True).select(
            parsed
        )
    return default if default is not None and records.isEmpty() else records


def write_tsv(
    rows: DataFrame, folder: str, name: str, header: Sequence[str] = ()
) -> DataFrame:
    """Write a small, aggregated report as a single TSV file and return the stored report.

    The format cannot represent null strings: empty string fields are read back as ``""``.
    """
    csv_options = {"sep": "\t", "header": bool(header), **STANDARD_QUOTING}
    output_df = rows.toDF(*header) if header else rows
    result_writer(output_df.coalesce(1)).csv(child(folder, name), **csv_options)
    return rows.sparkSession.read.csv(
        child(folder, name), rows.schema, **csv_options
    ).fillna("")


def report_metrics(
    spark: SparkSession, folder: str, name: str, metrics: Mapping[str, Any]
) -> None:
    """Log job metrics and write them to ``<name>.json``."""
    logger.info("%s: %s", name, metrics)
    write_document(spark, folder, f"{name}.json", dict(metrics))


def count_values(rows: DataFrame, column: str, values: Sequence[str]) -> dict[str, int]:
    """Count the occurrences of each given value in a column."""
    return (
        rows.agg(*[count_if(col(column) == v).alias(v) for v in values])
        .first()
        .asDict()
    )


def report_counts(
    rows: DataFrame, column: str, values: Sequence[str], folder: str, name: str
) -> None:
    """Report the row count for each given value in a column as job metrics."""
    report_metrics(rows.sparkSession, folder, name, count_values(rows, column, values))
