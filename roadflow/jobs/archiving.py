"""Consolidate the live feed, CSV exports and legacy counter files into one volume history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, month, struct, year

from roadflow.operators.reports import union_reports
from roadflow.operators.series import drop_incomplete
from roadflow.schemas import READING_ID, SITE, TIME, VOLUME
from roadflow.sources.export import loaded_rows, parse_export
from roadflow.sources.legacy import drop_malformed, parse_legacy
from roadflow.sources.lines import (
    LINE_ORDER,
    count_blank_lines,
    input_files,
    read_lines,
)
from roadflow.sources.results import resolve_output_folder, report_metrics, write_table
from roadflow.sources.tables import read_table

FEED, EXPORT, LEGACY = "feed", "export", "legacy"
LAYOUT = ("year", "month")

# Deduplication keeps the row with the highest precedence per source, site and timestamp.
PRECEDENCE = "_precedence"


def _deduplicate_source_rows(source: str, df: DataFrame) -> DataFrame:
    return (
        drop_incomplete(df, [SITE, TIME, VOLUME])
        .groupBy(SITE, TIME)
        .agg(max_by(VOLUME, PRECEDENCE).alias(VOLUME), count("*").alias("input_rows"))
        .withColumns({"source": lit(source), "year": year(TIME), "month": month(TIME)})
    )


def archive_sources_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive volumes from all three sources in one table partitioned by year and month.

    Each source is deduplicated by site and timestamp, keeping the highest reading id for the feed
    and the last row by file name and line order for files. Legacy files use the file name as the
    site id. The reported stored, superseded, rejected and blank counts sum to each source's total.
    """
    folder = resolve_output_folder(spark, output_dir)
    csv_dirs = {
        name: input_files(spark, data_dir, name, ordered=True)
        for name in (EXPORT, LEGACY)
    }
    inputs = {FEED: read_table(spark, data_dir, "readings")}
    inputs |= {
        name: read_lines(spark, csv_dir, ordered=True)
        for name, csv_dir in csv_dirs.items()
    }

    precedence = struct("file_name", LINE_ORDER).alias(PRECEDENCE)
    legacy_df = drop_malformed(parse_legacy(inputs[LEGACY]))
    parsed = {
        FEED: inputs[FEED].withColumn(PRECEDENCE, col(READING_ID)),
        EXPORT: loaded_rows(parse_export(inputs[EXPORT]), precedence),
        LEGACY: legacy_df.select(
            col("file_name").alias(SITE), TIME, VOLUME, precedence
        ),
    }
    deduped_df = union_reports(
        [_deduplicate_source_rows(source, df) for source, df in parsed.items()]
    )
    history_df = write_table(
        deduped_df.hint("rebalance", *LAYOUT), folder, "volume_history", LAYOUT
    )

    totals = history_df.groupBy("source").agg(struct(count("*"), F.sum("input_rows")))
    totals, row_counts = dict(totals.collect()), {}
    for source, df in inputs.items():
        stored_count, valid_count = totals.get(source, (0, 0))
        row_counts[source] = {
            "stored": stored_count,
            "superseded": valid_count - stored_count,
            "rejected": df.count() - valid_count,
            "blank": (
                count_blank_lines(spark, csv_dirs[source]) if source in csv_dirs else 0
            ),
        }
    report_metrics(spark, folder, "volume_history_rows", row_counts)
    return history_df.select("source", SITE, TIME, VOLUME, *LAYOUT, "input_rows")
