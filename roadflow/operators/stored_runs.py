"""Build tables from past runs' JSON files. Each operator takes the document archive as input."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from roadflow.functions.clock import HOURS_PER_DAY
from roadflow.functions.exact import rounded_ratio
from roadflow.functions.json_text import is_complete
from roadflow.operators.metrics import METRIC_NAMES
from roadflow.schemas import DOUBLE, INT, STRING, build_schema
from roadflow.sources.documents import (
    DASHBOARD_REPORTS,
    LIST_FILES,
    OBJECT_FILES,
    current_files,
    is_file,
    latest_version,
    parse_file,
)

# Model comparison keys: random forest on lag features, dense network and recurrent network.
FOREST, DENSE, RECURRENT = COMPARED_MODELS = ("rf", "dnn", "lstm")

# Common output schema for the records of all four reports.
REPORT_RECORD_SCHEMA = build_schema(
    day_of_week=INT,
    hour=INT,
    day_name=STRING,
    weather_main=STRING,
    avg_traffic=DOUBLE,
    congestion=STRING,
)

# Default records served to the dashboard when a report is missing.
PLACEHOLDERS = {
    "hourly_traffic": [
        {"hour": hour, "avg_traffic": 1000} for hour in range(HOURS_PER_DAY)
    ],
    "peak_hours": [{"day_name": "Monday", "hour": 8, "avg_traffic": 5000}],
    "weather_impact": [{"weather_main": "Clear", "avg_traffic": 3000}],
    "heatmap": [],
}

# Stored means have arbitrary scale; summing them as decimals avoids floating-point rounding error.
EXACT_DECIMAL_TYPE = "decimal(34,18)"


def _argmax(records: Column, field: str) -> Column:
    """Return the 0-based index of the first record with the highest non-null ``field`` value."""
    values = records.getField(field)
    return (array_position(values, array_max(values)) - 1).cast("int")


def extract_run_kpis(documents: DataFrame) -> DataFrame:
    """Extract the dashboard KPIs for each run. Values missing from its files are null."""
    files = current_files(
        documents, "dataset_summary", "hourly_traffic", "peak_hours", "model_comparison"
    )
    means = array_compact("hourly_traffic.avg_traffic")
    zero = lit(0).cast(EXACT_DECIMAL_TYPE)
    total = aggregate(
        means,
        zero,
        lambda acc, x: (acc + x.try_cast(EXACT_DECIMAL_TYPE)).try_cast(
            EXACT_DECIMAL_TYPE
        ),
    )
    peak = get("peak_hours", _argmax(col("peak_hours"), "avg_traffic"))
    forest_scores = _get_comparison_scores(FOREST)
    return files.select(
        "run_id",
        "dataset_summary.total_records",
        "dataset_summary.locations",
        rounded_ratio(total, array_size(means), 0).alias("overall_avg"),
        peak["hour"].alias("peak_hour"),
        peak["day_name"].alias("peak_day"),
        peak["avg_traffic"].alias("peak_volume"),
        *dashboard_scores(forest_scores["r2"], forest_scores["rmse"]),
    )


def dashboard_scores(r2: Column, rmse: Column) -> list[Column]:
    """Round a model's R2 and RMSE for display on the dashboard."""
    return [
        F.round(r2.cast("double"), 4).alias("model_r2"),
        F.round(rmse.cast("double"), 2).alias("model_rmse"),
    ]


def _comparison_entries() -> Column:
    """Return the model comparison's (key, value) entries, keeping the last of any duplicate key."""
    entries = reverse(map_entries("model_comparison"))
    keys = entries.getField("key")
    return F.filter(
        entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )


def _get_comparison_scores(model: str) -> Column:
    return get(F.filter(_comparison_entries(), lambda entry: entry["key"] == model), 0)[
        "value"
    ]


def extract_report_rows(documents: DataFrame) -> DataFrame:
    """Flatten each run's four stored reports, using flagged placeholders for missing reports."""
    files = current_files(documents, *DASHBOARD_REPORTS)

    def build_report_struct(name: str) -> Column:
        fields = files.schema[name].dataType.elementType.names

        def conform_to_schema(record: Column) -> Column:
            values = (
                record[n] if n in fields else lit(None)
                for n in REPORT_RECORD_SCHEMA.names
            )
            return struct(*values).cast(REPORT_RECORD_SCHEMA)

        stored = transform(name, conform_to_schema)
        defaults = from_json(
            lit(json.dumps(PLACEHOLDERS[name])), ArrayType(REPORT_RECORD_SCHEMA)
        )
        return struct(
            lit(name).alias("report"),
            coalesce(stored, defaults).alias("records"),
            col(name).isNull().alias("is_default"),
        )

    return (
        files.select(
            "run_id", inline(array(*map(build_report_struct, DASHBOARD_REPORTS)))
        )
        .select("*", posexplode("records").alias("position", "record"))
        .select("run_id", "report", "position", "record.*", "is_default")
    )


def _score_row(file: str, model: Column, scores: Column) -> Column:
    metric_cols = [scores[name].alias(name) for name in METRIC_NAMES]
    return struct(
        lit(f"{file}.json").alias("file_name"), model.alias("model"), *metric_cols
    )


def extract_model_scores(documents: DataFrame) -> DataFrame:
    """Flatten scores to one row per run, metrics file and model, regardless of their nesting."""

    def build_score_array(file: str, model: str, scores_path: str) -> Column:
        row = _score_row(file, lit(model), col(scores_path))
        return when(col(file).isNotNull(), array(row))

    scores_by_file = array(
        transform(
            _comparison_entries(),
            lambda e: _score_row("model_comparison", e.key, e.value),
        ),
        build_score_array("lstm_results", RECURRENT, "lstm_results.metrics"),
        build_score_array("model_metrics", "volume_forest", "model_metrics"),
    )
    files = current_files(
        documents, "model_comparison", "lstm_results", "model_metrics"
    )
    return files.select("run_id", inline(flatten(array_compact(scores_by_file))))


def summarize_feature_importances(documents: DataFrame) -> DataFrame:
    """Aggregate each feature's importance across runs and count the runs where it ranked first."""
    entries = F.filter(
        "model_metrics.feature_importances",
        lambda entry: entry["feature"].isNotNull() & entry["importance"].isNotNull(),
    )
    return (
        current_files(documents, "model_metrics")
        .select(entries.alias("entries"))
        .withColumn("winner", _argmax(col("entries"), "importance"))
        .select("winner", posexplode("entries").alias("position", "entry"))
        .groupBy("entry.feature")
        .agg(
            count("*").alias("entries"),
            avg("entry.importance").alias("avg_importance"),
            F.max("entry.importance").alias("max_importance"),
            count_if(col("position") == col("winner")).alias("times_first"),
        )
    )


def refresh_model_comparisons(documents: DataFrame) -> DataFrame:
    """Return each run's comparison, one column per model, using the latest ``lstm_results``."""
    files = current_files(documents, "model_comparison", "lstm_results")
    return files.filter(col("model_comparison").isNotNull()).select(
        "run_id",
        _get_comparison_scores(FOREST).alias(FOREST),
        _get_comparison_scores(DENSE).alias(DENSE),
        col("lstm_results.metrics").alias(RECURRENT),
    )


def file_status(documents: DataFrame) -> DataFrame:
    """Return the latest version's ``status`` and the version count per run and expected file.

    A file is 'ready' if it contains a non-empty array or object, whichever is expected for its
    name. Any other complete JSON is 'empty', and malformed or truncated JSON is 'broken'.
    """

    def build_status_struct(name: str) -> Column:
        version_count = count_if(is_file(name))
        payload = latest_version(name, "payload")
        status = (
            when(version_count == 0, "missing")
            .when(parse_file(name, payload).isNotNull(), "ready")
            .when(is_complete(payload), "empty")
            .otherwise("broken")
        )
        return struct(
            lit(f"{name}.json").alias("file_name"),
            status.alias("status"),
            version_count.alias("versions"),
            latest_version(name, "written_at").alias("written_at"),
        )

    statuses = array(*map(build_status_struct, LIST_FILES | OBJECT_FILES)).alias(
        "states"
    )
    return documents.groupBy("run_id").agg(statuses).select("run_id", inline("states"))
