"""DuckDB reference SQL for the exact anomaly queries."""

from roadflow.plans.inputs_sql import SERIES_WINDOW, MEASURED_SERIES, SERIES

FLAGGED_SERIES = f"""(
    WITH scored AS (
        SELECT *, median(CAST(traffic_volume AS DOUBLE))
                OVER (PARTITION BY location_id, hour(datetime), isodow(datetime) >= 6) AS usual,
            abs(traffic_volume - usual) AS score
        FROM {SERIES}),
    ranked AS (
        SELECT location_id, list(score ORDER BY score) AS scores, 19 * (count(*) - 1) AS twentieths,
            scores[twentieths // 20 + 1] AS low, scores[(twentieths + 19) // 20 + 1] AS high
        FROM scored GROUP BY location_id)
    SELECT scored.*, low + (twentieths % 20) / 20 * (high - low) AS threshold,
        score > threshold AS is_anomaly
    FROM scored JOIN ranked USING (location_id))"""

FLAG_ANOMALIES = (
    f"SELECT location_id, datetime, score, threshold, is_anomaly FROM {FLAGGED_SERIES}"
)

ANOMALY_INCIDENT_COUNTS = f"""
SELECT location_id, count(*) AS records, count(*) FILTER (is_anomaly) AS anomalies,
    count(*) FILTER (incident_flag = 1) AS incidents,
    count(*) FILTER (is_anomaly AND incident_flag = 1) AS anomalies_with_incident
FROM {FLAGGED_SERIES} GROUP BY location_id"""

TOP_ANOMALIES = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, location_id, datetime) AS INT) AS position,
    location_id, datetime, traffic_volume, score, threshold
FROM {FLAGGED_SERIES} WHERE is_anomaly ORDER BY position LIMIT 100"""

ANOMALY_EVENTS = f"""
WITH linked AS (
    SELECT *, coalesce(lag(is_anomaly) OVER ({SERIES_WINDOW})
        AND datetime <= lag(datetime) OVER ({SERIES_WINDOW}) + INTERVAL 1 HOUR, false) AS goes_on
    FROM {FLAGGED_SERIES})
SELECT location_id, min(datetime) AS start_time, max(datetime) AS end_time,
    max(traffic_volume) AS peak_volume, count(*) AS records,
    count(*) FILTER (incident_flag = 1) AS incidents, avg(score) AS avg_score
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER ({SERIES_WINDOW}) AS run
    FROM linked WHERE is_anomaly)
GROUP BY location_id, run"""

_MEASUREMENTS = ("traffic_volume", "temp_celsius", "rain_1h")
_SCALED = ", ".join(
    f"""coalesce(({name}::DOUBLE - min({name}) OVER site)
        / nullif(max({name}::DOUBLE) OVER site - min({name}) OVER site, 0), 0) AS {name}"""
    for name in _MEASUREMENTS
)
_SQUARED_ERRORS = " + ".join(
    f"({name} - avg({name}) OVER slot) ** 2" for name in _MEASUREMENTS
)

RECONSTRUCTION_ERROR = f"""
WITH scaled AS (
    SELECT location_id, datetime, {_SCALED}
    FROM {MEASURED_SERIES} WINDOW site AS (PARTITION BY location_id)),
compared AS (
    SELECT location_id, datetime, ({_SQUARED_ERRORS}) / 3 AS gap
    FROM scaled WINDOW slot AS (PARTITION BY location_id, hour(datetime)))
SELECT location_id, datetime, CASE WHEN gap < 1e-12 THEN 0 ELSE gap END AS "error" FROM compared"""
