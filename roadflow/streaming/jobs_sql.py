"""DuckDB batch queries that compute each streaming job's expected result from its full input."""

from roadflow.jobs.requests_sql import ANSWERED_REQUESTS
from roadflow.plans.anomalies_sql import FLAGGED_SERIES
from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    EXPORT_ROWS,
    SERIES_WINDOW,
    SERIES,
    latest_readings_sql,
)
from roadflow.plans.reports_sql import heatmap_cells_sql

STREAM_INGEST_READINGS = """
SELECT DISTINCT * FROM readings WHERE location_id IS NOT NULL AND datetime IS NOT NULL"""

STREAM_SITE_HOURS = f"""
SELECT location_id, date_trunc('hour', datetime) AS hour_start, count(*) AS records,
    avg(traffic_volume) AS avg_traffic, max(traffic_volume) AS max_traffic,
    count(*) FILTER (incident_flag = 1) AS incidents
FROM {latest_readings_sql("readings", "received_at <= datetime + INTERVAL 24 HOURS")} GROUP BY 1, 2"""

_NEXT_LAGS = ", ".join(f"volumes[{k}] AS lag_{k}" for k in (1, 2, 3, 6, 12, 24))
_NEXT_MEANS = ", ".join(
    f"CASE WHEN len(volumes) >= {n} THEN list_avg(volumes[:{n}]) END AS rolling_mean_{n}"
    for n in (3, 6, 12)
)

STREAM_FORECAST_INPUTS = f"""
SELECT location_id, last_datetime, {_NEXT_LAGS}, {_NEXT_MEANS}
FROM (SELECT location_id, max(datetime) AS last_datetime,
        list(traffic_volume ORDER BY datetime DESC) AS volumes
    FROM {SERIES} GROUP BY location_id)"""

STREAM_CONGESTION_ALERTS = f"""
WITH moments AS (
    SELECT location_id, datetime, count(DISTINCT reading_id) AS found, max(traffic_volume) AS peak,
        datetime > lag(datetime) OVER ({SERIES_WINDOW}) + INTERVAL 1 HOUR AS after_break
    FROM {ENRICHED_READINGS} WHERE congestion_level = 'Severe' AND datetime IS NOT NULL
    GROUP BY location_id, datetime)
SELECT location_id, min(datetime) AS start_time, max(datetime) AS end_time,
    CAST(sum(found) AS BIGINT) AS records, max(peak) AS peak_volume
FROM (SELECT *, count(*) FILTER (after_break) OVER ({SERIES_WINDOW}) AS alert FROM moments)
GROUP BY location_id, alert"""

STREAM_ANOMALY_ALERTS = f"""
SELECT DISTINCT r.reading_id, location_id, datetime, abs(r.traffic_volume - usual) AS score,
    threshold
FROM readings r JOIN {FLAGGED_SERIES} fitted USING (location_id, datetime)
WHERE abs(r.traffic_volume - usual) > threshold"""

STREAM_REQUEST_SCORING = f"""
SELECT CAST(requested_at AS DATE) AS request_date, coalesce(congestion, 'Invalid') AS outcome,
    count(*) AS requests, avg(prediction) AS avg_prediction
FROM {ANSWERED_REQUESTS} GROUP BY 1, 2"""

STREAM_EXPORT_HEATMAP = heatmap_cells_sql(EXPORT_ROWS)
