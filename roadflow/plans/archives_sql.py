"""DuckDB reference SQL for the archive queries."""

from roadflow.plans.inputs_sql import (
    CURRENT_DOCUMENTS,
    EXPORT_ROWS,
    FIELDS,
    LEGACY_ROWS,
    matches_type_sql,
    congestion_level_sql,
    rounded_mean_sql,
    rounded_ratio_sql,
)


def stored_file_sql(name: str) -> str:
    """Build a ``(run_id, body)`` subquery of each run's latest ``name`` file, if complete JSON."""
    return f"""(SELECT run_id, body FROM {CURRENT_DOCUMENTS}
        WHERE file_name = '{name}.json' AND body IS NOT NULL)"""


def stored_records_sql(name: str, path: str = "$") -> str:
    """Build a subquery unnesting a stored JSON array into ``run_id``, ``position`` and ``item``."""
    return f"""(SELECT run_id, unnest(items) AS item, unnest(range(len(items))) AS position
        FROM (SELECT run_id, json_extract(body, '{path}[*]') AS items FROM {stored_file_sql(name)}))"""


def json_scores_sql(json_expr: str) -> str:
    """Build a select list that extracts RMSE, MAE and R2 from a JSON object."""
    metric_names = ("rmse", "mae", "r2")
    return ", ".join(
        f"(({json_expr}) ->> '{name}')::DOUBLE AS {name}" for name in metric_names
    )


_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({matches_type_sql('content', sql_type)}) THEN '{sql_type.lower()}'"
    for sql_type in ("INT", "BIGINT", "DOUBLE", "TIMESTAMP")
)

INFER_EXPORT_SCHEMA = f"""
WITH parsed AS (SELECT file_name, line_no, {FIELDS} AS fields FROM export_lines),
evidence AS (
    SELECT file_name, position, count(*) AS found, CASE {_TYPE_INFERENCE_CASES} END AS kind
    FROM (SELECT file_name, unnest(fields) AS content, unnest(range(37)) AS position
        FROM parsed WHERE line_no <> 1 AND len(fields) = 37)
    WHERE content <> '' GROUP BY file_name, position),
places AS (
    SELECT file_name, min(fields) FILTER (line_no = 1) AS titles, unnest(range(37)) AS position
    FROM parsed GROUP BY file_name)
SELECT file_name, position::INT AS position, nullif(titles[position + 1], '') AS column_name,
    coalesce(found, 0) AS filled, coalesce(kind, 'string') AS inferred_type
FROM places LEFT JOIN evidence USING (file_name, position)"""

AUDIT_EXPORT_FIELDS = f"""
SELECT location_id, field, count(differs) AS checked, count(*) FILTER (differs) AS mismatches
FROM (SELECT location_id,
        unnest(['hour', 'day_of_week', 'month', 'year', 'week_of_year', 'capacity',
            'congestion_level']) AS field,
        unnest(["hour" <> hour(datetime), day_of_week <> isodow(datetime) - 1,
            "month" <> month(datetime), "year" <> year(datetime),
            week_of_year <> weekofyear(datetime), capacity <> 1800::BIGINT * lanes,
            congestion_level <> {congestion_level_sql("traffic_volume", "capacity::BIGINT")}]) AS differs
    FROM {EXPORT_ROWS})
GROUP BY location_id, field"""

LEGACY_WEEKDAY_HOUR_MEANS = f"""
SELECT dayname(datetime) AS weekday, strftime(datetime, '%H') AS "hour",
    {rounded_mean_sql("traffic_volume", 2)} AS avg_traffic, count(*) AS records
FROM {LEGACY_ROWS} WHERE datetime IS NOT NULL AND traffic_volume IS NOT NULL GROUP BY 1, 2"""

DASHBOARD_SUMMARY_JOB = f"""
WITH averages AS (
    SELECT run_id, {rounded_ratio_sql("sum(mean) * 1000000000", "count(mean) * 1000000000", 0)} AS mean
    FROM (SELECT run_id, (item ->> 'avg_traffic')::DECIMAL(24, 9) AS mean
        FROM {stored_records_sql("hourly_traffic")})
    GROUP BY run_id),
peaks AS (
    SELECT run_id, item, (item ->> 'avg_traffic')::DOUBLE AS volume
    FROM {stored_records_sql("peak_hours")} WHERE volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY volume DESC, position) = 1)
SELECT run_id, (summary.body ->> 'total_records')::BIGINT AS total_records,
    (summary.body ->> 'locations')::BIGINT AS locations, mean AS overall_avg,
    (item ->> 'hour')::INT AS peak_hour, item ->> 'day_name' AS peak_day, volume AS peak_volume,
    round((compared.body ->> '$.rf.r2')::DECIMAL(38, 24), 4)::DOUBLE AS model_r2,
    round((compared.body ->> '$.rf.rmse')::DECIMAL(38, 24), 2)::DOUBLE AS model_rmse
FROM (SELECT DISTINCT run_id FROM run_documents)
LEFT JOIN {stored_file_sql("dataset_summary")} summary USING (run_id)
LEFT JOIN {stored_file_sql("model_comparison")} compared USING (run_id)
LEFT JOIN averages USING (run_id) LEFT JOIN peaks USING (run_id)"""

_REPORT_RECORDS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, * FROM {stored_records_sql(name)}"
    for name in ("hourly_traffic", "peak_hours", "weather_impact", "heatmap")
)

STORED_REPORT_ROWS = f"""
WITH found AS ({_REPORT_RECORDS}),
placeholders (report, position, "hour", day_name, weather_main, avg_traffic) AS (
    SELECT 'hourly_traffic', h::INT, h::INT, NULL, NULL, 1000 FROM range(24) AS hours (h)
    UNION ALL VALUES
        ('peak_hours', 0, 8, 'Monday', NULL, 5000),
        ('weather_impact', 0, NULL, NULL, 'Clear', 3000)),
expected AS (
    SELECT DISTINCT run_id, unnest(['hourly_traffic', 'peak_hours', 'weather_impact']) AS report
    FROM run_documents)
SELECT run_id, report, position::INT AS position, (item ->> 'hour')::INT AS "hour",
    item ->> 'day_name' AS day_name, item ->> 'weather_main' AS weather_main,
    (item ->> 'avg_traffic')::DOUBLE AS avg_traffic, item ->> 'congestion' AS congestion,
    false AS is_default
FROM found
UNION ALL
SELECT run_id, report, position, "hour", day_name, weather_main, avg_traffic, NULL, true
FROM expected ANTI JOIN found USING (run_id, report) JOIN placeholders USING (report)"""

STORED_MODEL_SCORES = f"""
SELECT run_id, 'model_comparison.json' AS file_name, model, {json_scores_sql("member")}
FROM (SELECT run_id, unnest(json_keys(body)) AS model, unnest(json_extract(body, '$.*')) AS member
    FROM {stored_file_sql("model_comparison")})
UNION ALL
SELECT run_id, 'lstm_results.json', 'lstm', {json_scores_sql("body -> 'metrics'")}
FROM {stored_file_sql("lstm_results")} WHERE len(json_keys(body)) > 0
UNION ALL
SELECT run_id, 'model_metrics.json', 'volume_forest', {json_scores_sql("body")}
FROM {stored_file_sql("model_metrics")} WHERE len(json_keys(body)) > 0"""

STORED_FEATURE_IMPORTANCES = f"""
WITH listed AS (
    SELECT run_id, position, item ->> 'feature' AS feature,
        (item ->> 'importance')::DOUBLE AS importance
    FROM {stored_records_sql("model_metrics", "$.feature_importances")}),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, position) AS place
    FROM listed WHERE feature IS NOT NULL AND importance IS NOT NULL)
SELECT feature, count(*) AS entries, avg(importance) AS avg_importance,
    max(importance) AS max_importance, count(*) FILTER (place = 1) AS times_first
FROM placed GROUP BY feature"""

STORED_RUN_STATUS = f"""
WITH expected AS (
    SELECT DISTINCT run_id,
        unnest(['hourly_traffic', 'peak_hours', 'weather_impact', 'heatmap', 'location_stats',
            'dataset_summary', 'model_metrics', 'lstm_results', 'model_comparison',
            'autoencoder_results']) || '.json' AS file_name,
        unnest(range(10)) < 5 AS is_list
    FROM run_documents),
written AS (
    SELECT run_id, file_name, count(*) AS found, arg_max(written_at, document_id) AS written_at
    FROM run_documents GROUP BY run_id, file_name)
SELECT run_id, file_name,
    CASE WHEN found IS NULL THEN 'missing' WHEN body IS NULL THEN 'broken'
        WHEN if(is_list, json_array_length(body), len(json_keys(body))) > 0 THEN 'ready'
        ELSE 'empty' END AS status,
    coalesce(found, 0) AS versions, written_at
FROM expected LEFT JOIN written USING (run_id, file_name)
LEFT JOIN {CURRENT_DOCUMENTS} USING (run_id, file_name)"""
