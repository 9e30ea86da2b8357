"""Queries on archived text: CSV exports, legacy counter files and JSON results from past runs."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import legacy_reports, stored_runs
from roadflow.operators.quality import audit_derived_fields
from roadflow.sources.documents import read_run_documents
from roadflow.sources.export import infer_column_types, loaded_rows, parse_export
from roadflow.sources.legacy import parse_legacy
from roadflow.sources.lines import input_lines
from roadflow.sources.tables import read_table


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column types from its values to help detect schema drift.

    The inferred type is the first of int, bigint, double, timestamp and string that fits all values.
    Lines without exactly 37 fields are ignored.
    """
    return infer_column_types(read_table(spark, data_dir, "export_lines"))


def audit_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the export's derived fields and their source fields, per site."""
    lines = input_lines(spark, data_dir, "export")
    return audit_derived_fields(loaded_rows(parse_export(lines)))


def legacy_weekday_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume by weekday and hour from the legacy counter files."""
    lines = input_lines(spark, data_dir, "legacy")
    return legacy_reports.weekday_hour_means(parse_legacy(lines))


def dashboard_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for every past run, including runs with missing files.

    Only the latest version of each file is used. Unreadable values are null, never defaulted.
    """
    return stored_runs.extract_run_kpis(read_run_documents(spark, data_dir))


def stored_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's hourly, peak, weather and heatmap records, or flagged placeholders."""
    return stored_runs.extract_report_rows(read_run_documents(spark, data_dir)).drop(
        "day_of_week"
    )


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the model scores from past runs' metrics files into one table."""
    return stored_runs.extract_model_scores(read_run_documents(spark, data_dir))


def stored_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume random forest's feature importances across all past runs."""
    return stored_runs.summarize_feature_importances(
        read_run_documents(spark, data_dir)
    )


def stored_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each past run's result files as ready, empty, broken or missing."""
    return stored_runs.file_status(read_run_documents(spark, data_dir))
