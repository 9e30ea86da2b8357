"""DuckDB reference SQL for the timeline queries."""

from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    SERIES_WINDOW,
    SERIES,
    latest_readings_sql,
)

ALL_HOURS = """(
    SELECT location_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM known GROUP BY location_id)"""

FIRST_SITE_SERIES = f"""
WITH series AS {SERIES}
SELECT row_number() OVER (ORDER BY datetime) AS position, location_id, datetime, traffic_volume,
    temp_celsius, rain_1h
FROM series
WHERE location_id = (SELECT location_id FROM series ORDER BY datetime, location_id LIMIT 1)"""

HOURLY_GRID = f"""
WITH known AS (
    SELECT location_id, date_trunc('hour', datetime) AS hour_start,
        count(DISTINCT reading_id) AS found,
        first(reading_id ORDER BY datetime, reading_id DESC) AS first_id,
        first(traffic_volume ORDER BY datetime, reading_id DESC) AS first_volume
    FROM readings WHERE location_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT location_id, hour_start, coalesce(found, 0) AS reading_count, first_id AS reading_id,
    first_volume AS traffic_volume, found IS NULL AS is_gap
FROM {ALL_HOURS} LEFT JOIN known USING (location_id, hour_start)"""

_CLOCK_LAGS = ", ".join(
    f"lag(volume, {k}) OVER hours AS lag_{k}" for k in (1, 2, 3, 6, 12, 24)
)
_CLOCK_MEANS = ", ".join(
    f"""CASE WHEN count(volume) OVER (hours ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n}
        THEN avg(volume) OVER (hours ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)
        END AS rolling_mean_{n}"""
    for n in (3, 6, 12)
)

CLOCK_LAG_FEATURES = f"""
WITH known AS (
    SELECT location_id, date_trunc('hour', datetime) AS hour_start, avg(traffic_volume) AS volume
    FROM {SERIES} GROUP BY 1, 2)
SELECT location_id, hour_start, volume, {_CLOCK_LAGS}, {_CLOCK_MEANS}
FROM {ALL_HOURS} LEFT JOIN known USING (location_id, hour_start)
WINDOW hours AS (PARTITION BY location_id ORDER BY hour_start)"""

SENSOR_OUTAGES = f"""
WITH known AS (
    SELECT DISTINCT location_id, date_trunc('hour', datetime) AS hour_start FROM {SERIES}),
missing AS (
    SELECT *,
        hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start))
        AS stretch
    FROM {ALL_HOURS} ANTI JOIN known USING (location_id, hour_start))
SELECT location_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(*) AS missing_hours
FROM missing GROUP BY location_id, stretch"""

CONGESTION_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(congestion_level IN ('High', 'Severe'), false) AS jammed
    FROM {latest_readings_sql(ENRICHED_READINGS, "traffic_volume IS NOT NULL")}),
linked AS (
    SELECT *, coalesce(lag(jammed) OVER ({SERIES_WINDOW})
        AND datetime <= lag(datetime) OVER ({SERIES_WINDOW}) + INTERVAL 1 HOUR, false) AS goes_on
    FROM marked),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER ({SERIES_WINDOW}) AS episode FROM linked WHERE jammed)
SELECT location_id, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS records,
    max(traffic_volume) AS peak_volume,
    count(*) FILTER (congestion_level = 'Severe') AS severe_records,
    count(*) FILTER (incident_flag = 1) AS incidents
FROM numbered GROUP BY location_id, episode"""
