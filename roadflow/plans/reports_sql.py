"""DuckDB reference SQL for the exact (non-approximate) report queries."""

from roadflow.plans.enrichment_sql import READINGS_WITH_DEMAND_BAND, READINGS_WITH_RISK
from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    DAY_NAME_EXPR,
    volume_band_sql,
    latest_readings_sql,
    rounded_mean_sql,
)

MEAN_TRAFFIC = f"{rounded_mean_sql('traffic_volume', 1)} AS avg_traffic"
MEAN_SPEED = f"{rounded_mean_sql('avg_speed_kmh', 1)} AS avg_speed"
MEAN_OCCUPANCY = rounded_mean_sql("occupancy_pct", 1)


def hourly_report_sql(relation: str) -> str:
    """Build the hourly report query over a table or subquery."""
    return f"""
    SELECT "hour", {MEAN_TRAFFIC}, {MEAN_SPEED}, {MEAN_OCCUPANCY} AS avg_occ,
        max(traffic_volume) AS max_traffic, count(*) AS records
    FROM {relation} GROUP BY "hour" """


def peak_report_sql(relation: str) -> str:
    """Build the peak-hour report query over a table or subquery."""
    return f"""
    SELECT day_of_week, "hour", {MEAN_TRAFFIC}, {DAY_NAME_EXPR} AS day_name
    FROM {relation} WHERE "hour" IS NOT NULL AND traffic_volume IS NOT NULL
    GROUP BY day_of_week, "hour"
    QUALIFY row_number() OVER (PARTITION BY day_of_week ORDER BY avg_traffic DESC, "hour") = 1"""


def site_report_sql(relation: str) -> str:
    """Build the site report query over a table or subquery."""
    return f"""
    SELECT location_id, location_name, {MEAN_TRAFFIC}, max(traffic_volume) AS max_traffic,
        {MEAN_SPEED}, {MEAN_OCCUPANCY} AS avg_occupancy,
        CAST(sum(incident_flag) AS BIGINT) AS total_incidents, count(*) AS records
    FROM {relation} GROUP BY location_id, location_name"""


def weather_report_sql(relation: str) -> str:
    """Build the weather report query over a table or subquery."""
    return f"""
    SELECT weather_main, {MEAN_TRAFFIC}, {MEAN_SPEED}, count(*) AS occurrences
    FROM {relation} GROUP BY weather_main"""


def heatmap_cells_sql(relation: str) -> str:
    """Build the query for heatmap cells and their row counts over a table or subquery."""
    return f"""
    SELECT *, {DAY_NAME_EXPR} AS day_name, {volume_band_sql("avg_traffic")} AS congestion
    FROM (SELECT day_of_week, "hour", {rounded_mean_sql("traffic_volume", 0)} AS avg_traffic,
            {MEAN_OCCUPANCY} AS avg_occ, count(*) AS records
        FROM {relation} GROUP BY day_of_week, "hour")"""


DATASET_PROFILE = """
SELECT count(*) AS total_records, count(DISTINCT location_id) AS locations,
    count(DISTINCT year(datetime)) AS "years",
    (SELECT CAST(count(*) AS INT) FROM (DESCRIBE readings)) AS features
FROM readings"""

HOURLY_PROFILE = f'{hourly_report_sql(ENRICHED_READINGS)} ORDER BY "hour"'

WEEKDAY_PEAK_HOURS = f"{peak_report_sql(ENRICHED_READINGS)} ORDER BY day_of_week"

LOCATION_STATS = (
    f"{site_report_sql(ENRICHED_READINGS)} ORDER BY avg_traffic DESC, location_id"
)

WEATHER_IMPACT = (
    f"{weather_report_sql(ENRICHED_READINGS)} ORDER BY avg_traffic DESC, weather_main"
)

CONGESTION_HEATMAP = f"""
SELECT * EXCLUDE (records) FROM ({heatmap_cells_sql(ENRICHED_READINGS)})
WHERE "hour" IS NOT NULL ORDER BY day_of_week, "hour" """

KPI_SUMMARY = f"""
WITH peak AS (
    SELECT * FROM ({peak_report_sql(ENRICHED_READINGS)}) ORDER BY avg_traffic DESC, day_of_week LIMIT 1)
SELECT count(*) AS total_records, count(DISTINCT location_id) AS locations,
    (SELECT {rounded_mean_sql("avg_traffic", 0)} FROM ({HOURLY_PROFILE}) WHERE "hour" IS NOT NULL)
        AS overall_avg,
    (SELECT "hour" FROM peak) AS peak_hour, (SELECT day_name FROM peak) AS peak_day,
    (SELECT avg_traffic FROM peak) AS peak_volume
FROM readings"""

SITE_WEEKDAY_HOUR_PROFILE = f"""
SELECT * EXCLUDE (records), {volume_band_sql("avg_traffic")} AS congestion, records
FROM (SELECT location_id, day_of_week, "hour", {MEAN_TRAFFIC}, count(*) AS records
    FROM {ENRICHED_READINGS}
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL AND traffic_volume IS NOT NULL
    GROUP BY location_id, day_of_week, "hour")"""

SITE_BUSIEST_SLOT = f"""
SELECT location_id, {DAY_NAME_EXPR} AS peak_day, "hour" AS peak_hour, avg_traffic AS peak_volume,
    records
FROM ({SITE_WEEKDAY_HOUR_PROFILE})
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY avg_traffic DESC, day_of_week, "hour") = 1"""

SEASONAL_CONGESTION_MIX = f"""
SELECT "year", season, congestion_level, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY "year", season) AS share
FROM {ENRICHED_READINGS} WHERE datetime IS NOT NULL AND carried IS NOT NULL
GROUP BY "year", season, congestion_level"""

HOLIDAY_IMPACT = f"""
WITH compared AS (
    SELECT month_day, traffic_volume,
        avg(CASE WHEN holiday = 0 THEN traffic_volume END)
            OVER (PARTITION BY location_id, day_of_week, "hour") AS baseline
    FROM {latest_readings_sql(ENRICHED_READINGS, "traffic_volume IS NOT NULL")})
SELECT h.month_day, holiday_name, holiday_factor, count(baseline) AS records,
    avg(traffic_volume) AS avg_traffic, avg(baseline) AS avg_baseline,
    avg(traffic_volume) / nullif(avg(baseline), 0) AS observed_factor
FROM holidays h LEFT JOIN compared c ON c.month_day = h.month_day AND baseline IS NOT NULL
GROUP BY h.month_day, holiday_name, holiday_factor"""

INCIDENT_RISK_CALIBRATION = f"""
SELECT is_rush, is_bad_weather, is_heavy, incident_risk, count(*) AS records,
    count(*) * incident_risk AS expected_incidents,
    count(*) FILTER (incident_flag = 1) AS incidents, incidents / records AS observed_rate
FROM {READINGS_WITH_RISK} WHERE incident_risk IS NOT NULL AND incident_flag IS NOT NULL
GROUP BY is_rush, is_bad_weather, is_heavy, incident_risk"""

SPEED_ESTIMATE_ERROR = f"""
WITH speeds AS (
    SELECT *, speed_limit * (1 - 0.8 * (carried / capacity) ** 2) * weather_factor AS speed,
        greatest(speed, 5) - avg_speed_kmh AS miss
    FROM {ENRICHED_READINGS})
SELECT weather_main, congestion_level, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM speeds WHERE speed IS NOT NULL AND miss IS NOT NULL GROUP BY weather_main, congestion_level"""

DEMAND_BAND_BREACHES = f"""
WITH placed AS (
    SELECT location_id, day_type, CAST(weather_factor AS DECIMAL(20, 4)) AS factor,
        traffic_volume < expected_low * factor AS below,
        traffic_volume > expected_high * factor AS above
    FROM {READINGS_WITH_DEMAND_BAND})
SELECT location_id, day_type, count(*) AS records, count(*) FILTER (below) AS below_band,
    count(*) FILTER (NOT below AND NOT above) AS within_band, count(*) FILTER (above) AS above_band
FROM placed WHERE below IS NOT NULL GROUP BY location_id, day_type"""
