"""DuckDB reference SQL for the reporting jobs."""

from roadflow.plans import reports_sql
from roadflow.plans.archives_sql import (
    LEGACY_WEEKDAY_HOUR_MEANS,
    json_scores_sql,
    stored_file_sql,
)
from roadflow.plans.inputs_sql import EXPORT_ROWS, LEGACY_ROWS, rounded_mean_sql

BATCH_REPORTS_JOB = f"""
WITH loaded AS MATERIALIZED {EXPORT_ROWS},
listing AS (
    SELECT 'hourly_traffic' AS report, * FROM ({reports_sql.hourly_report_sql("loaded")})
    UNION ALL BY NAME
    SELECT 'peak_hours' AS report, * FROM ({reports_sql.peak_report_sql("loaded")})
    UNION ALL BY NAME
    SELECT 'location_stats' AS report, * RENAME (avg_occupancy AS avg_occ)
    FROM ({reports_sql.site_report_sql("loaded")})
    UNION ALL BY NAME
    SELECT 'weather_impact' AS report, * RENAME (occurrences AS records)
    FROM ({reports_sql.weather_report_sql("loaded")})
    UNION ALL BY NAME
    SELECT 'heatmap' AS report, * EXCLUDE (records) FROM ({reports_sql.heatmap_cells_sql("loaded")})
    UNION ALL BY NAME
    SELECT 'dataset_summary' AS report, count(*) AS records,
        count(DISTINCT location_id) AS locations, count(DISTINCT "year") AS "years", 37 AS features
    FROM loaded)
SELECT report, location_id, location_name, weather_main, day_of_week, "hour", day_name, avg_traffic,
    avg_speed, avg_occ, max_traffic, total_incidents, records, congestion, locations, "years",
    features
FROM listing"""

SERVE_PUBLISHED_REPORTS_JOB = f"""
WITH published AS MATERIALIZED (
    SELECT *, CAST(row_number() OVER (PARTITION BY report ORDER BY day_of_week NULLS FIRST,
        "hour" NULLS FIRST, avg_traffic DESC, weather_main) - 1 AS INT) AS position
    FROM ({BATCH_REPORTS_JOB})),
placeholders AS (
    SELECT 'hourly_traffic' AS report, CAST(range AS INT) AS position, position AS "hour",
        1000 AS avg_traffic FROM range(24)
    UNION ALL BY NAME
    SELECT 'peak_hours' AS report, 0 AS position, 8 AS "hour", 'Monday' AS day_name,
        5000 AS avg_traffic
    UNION ALL BY NAME
    SELECT 'weather_impact' AS report, 0 AS position, 'Clear' AS weather_main, 3000 AS avg_traffic),
peak AS (
    SELECT * FROM published WHERE report = 'peak_hours' ORDER BY avg_traffic DESC, position LIMIT 1)
SELECT report, position, day_of_week, "hour", day_name, weather_main, avg_traffic, congestion,
    false AS is_default
FROM published WHERE report NOT IN ('location_stats', 'dataset_summary')
UNION ALL BY NAME
SELECT *, true AS is_default FROM placeholders ANTI JOIN published USING (report)
UNION ALL BY NAME
SELECT 'summary' AS report, 0 AS position, false AS is_default, records AS total_records, locations,
    (SELECT {rounded_mean_sql("avg_traffic", 0)} FROM published WHERE report = 'hourly_traffic')
        AS overall_avg,
    (SELECT "hour" FROM peak) AS peak_hour, (SELECT day_name FROM peak) AS peak_day,
    (SELECT avg_traffic FROM peak) AS peak_volume
FROM published WHERE published.report = 'dataset_summary'"""

LEGACY_HOURLY_JOB = f"""
SELECT regexp_extract(time_text, ' ([^ :]*)', 1) AS "hour",
    {rounded_mean_sql("traffic_volume", 2)} AS avg_traffic, count(*) AS records
FROM {LEGACY_ROWS} WHERE traffic_volume IS NOT NULL AND contains(time_text, ' ')
GROUP BY 1 ORDER BY 1"""

LEGACY_PEAK_JOB = f"""
SELECT weekday, "hour" || ':00' AS peak_hour, avg_traffic FROM ({LEGACY_WEEKDAY_HOUR_MEANS})
QUALIFY row_number() OVER (PARTITION BY weekday ORDER BY avg_traffic DESC, "hour") = 1"""

MERGE_LSTM_SCORES = f"""
SELECT run_id, model,
    {json_scores_sql("CASE model WHEN 'lstm' THEN own.body -> 'metrics' ELSE compared.body -> model END")}
FROM (SELECT *, unnest(['rf', 'dnn', 'lstm']) AS model
    FROM {stored_file_sql("model_comparison")} WHERE len(json_keys(body)) > 0) compared
LEFT JOIN {stored_file_sql("lstm_results")} own USING (run_id)"""
