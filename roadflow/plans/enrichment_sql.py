"""DuckDB reference SQL for the enrichment queries."""

from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    volume_band_sql,
    rounded_ratio_sql,
)

CALENDAR_PARTS = f"""
SELECT reading_id, datetime, "hour", day_of_week, day_name, "month", month_name, "year",
    week_of_year
FROM {ENRICHED_READINGS}"""

TIME_FLAGS_AND_SEASON = f"""
SELECT reading_id, is_weekend, is_peak_hour, is_night, season FROM {ENRICHED_READINGS}"""

ATTACH_SITES = f"""
SELECT reading_id, location_id, location_name, latitude, longitude, lanes, speed_limit, is_listed
FROM {ENRICHED_READINGS}"""

ATTACH_HOLIDAYS = (
    f"SELECT reading_id, holiday, holiday_name, holiday_factor FROM {ENRICHED_READINGS}"
)

ATTACH_WEATHER = f"""
SELECT reading_id, weather_desc, weather_main, weather_factor, nominal_rain, nominal_snow,
    nominal_clouds, temp_kelvin
FROM {ENRICHED_READINGS}"""

ROAD_UTILISATION = f"""
SELECT reading_id, capacity, held AS traffic_volume, occupancy_pct, congestion_index,
    congestion_level, {volume_band_sql("held")} AS congestion
FROM (SELECT *, coalesce(carried, traffic_volume) AS held FROM {ENRICHED_READINGS})"""

SPEED_ESTIMATE = f"""
WITH fractions AS (
    SELECT *, 5 * CAST(capacity AS HUGEINT) * capacity AS whole,
        whole - 4 * CAST(carried AS HUGEINT) * carried AS share,
        CAST(weather_factor * 10000 AS BIGINT) AS factor
    FROM {ENRICHED_READINGS}),
speeds AS (
    SELECT *, {rounded_ratio_sql("share * speed_limit * factor", "whole * 10000", 1)} AS speed
    FROM fractions)
SELECT reading_id, avg_speed_kmh, CASE WHEN speed < 5 THEN 5 ELSE speed END AS speed_estimate
FROM speeds"""

READINGS_WITH_RISK = f"""(
    SELECT *, "hour" IN (7, 8, 9, 16, 17, 18) AS is_rush,
        weather_main IN ('Snow', 'Fog', 'Thunderstorm') AS is_bad_weather,
        carried * 100 > capacity * 85 AS is_heavy,
        CAST(0.008 * (1 + is_rush::INT) * (1 + 2 * is_bad_weather::INT) * (1 + is_heavy::INT)
            AS DOUBLE) AS incident_risk
    FROM {ENRICHED_READINGS})"""

INCIDENT_RISK = f"SELECT reading_id, incident_risk FROM {READINGS_WITH_RISK}"

READINGS_WITH_DEMAND_BAND = f"""(
    WITH typed AS (
        SELECT *, CASE WHEN holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend'
            WHEN is_weekend = 0 THEN 'weekday' END AS day_type,
            CASE WHEN lanes > 0 THEN capacity * CAST(holiday_factor AS DECIMAL(20, 4)) END AS room
        FROM {ENRICHED_READINGS}),
    shared AS (
        SELECT *, CASE day_type
            WHEN 'holiday' THEN [0.60, 0.90]
            WHEN 'weekend' THEN CASE
                WHEN "hour" BETWEEN 10 AND 18 THEN [0.35, 0.55]
                WHEN "hour" IN (8, 9, 19, 20, 21) THEN [0.20, 0.40] ELSE [0.04, 0.10] END
            WHEN 'weekday' THEN CASE
                WHEN "hour" = 5 THEN [0.15, 0.30]
                WHEN "hour" BETWEEN 6 AND 9 THEN [0.70, 0.95]
                WHEN "hour" BETWEEN 10 AND 14 THEN [0.45, 0.65]
                WHEN "hour" BETWEEN 15 AND 18 THEN [0.75, 1.00]
                WHEN "hour" BETWEEN 19 AND 22 THEN [0.25, 0.45] ELSE [0.03, 0.10] END
            END AS shares
        FROM typed)
    SELECT *, CAST(floor(room * shares[1]) AS INT) AS expected_low,
        CAST(floor(room * shares[2]) AS INT) AS expected_high
    FROM shared)"""

DEMAND_BAND = f"SELECT reading_id, day_type, expected_low, expected_high FROM {READINGS_WITH_DEMAND_BAND}"
