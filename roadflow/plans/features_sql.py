"""DuckDB reference SQL for the feature queries."""

from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    SERIES_WINDOW,
    MEASURED_SERIES,
    SERIES,
    SPLIT_SERIES,
    cyclical_hour_sql,
)


def _rolling_means_sql(prefix: str, offset: int) -> str:
    def mean_sql(window_size: int) -> str:
        frame = f"({SERIES_WINDOW} ROWS BETWEEN {window_size + offset - 1} PRECEDING AND {offset} PRECEDING)"
        return f"""CASE WHEN count(*) OVER {frame} = {window_size}
            THEN avg(traffic_volume) OVER {frame} END AS {prefix}_{window_size}"""

    return ", ".join(map(mean_sql, (3, 6, 12)))


_LAGS = ", ".join(
    f"lag(traffic_volume, {k}) OVER ({SERIES_WINDOW}) AS lag_{k}"
    for k in (1, 2, 3, 6, 12, 24)
)

COMPLETE_FEATURE_ROWS = """
SELECT reading_id, CAST(traffic_volume AS DOUBLE) AS traffic_volume, temp_celsius, rain_1h,
    CAST(0 AS DOUBLE) AS visibility_km
FROM readings WHERE traffic_volume + temp_celsius + rain_1h IS NOT NULL"""

LAG_FEATURES = f"SELECT location_id, datetime, traffic_volume, {_LAGS} FROM {SERIES}"

ROLLING_MEANS = f"""
SELECT location_id, datetime, traffic_volume, {_rolling_means_sql("rolling_mean", 0)}, {_rolling_means_sql("prior_mean", 1)}
FROM {SERIES}"""

SEQUENCE_WINDOWS = f"""
SELECT location_id, datetime,
    list([traffic_volume, {cyclical_hour_sql("sin")}, {cyclical_hour_sql("cos")}, temp_celsius, rain_1h])
        OVER ({SERIES_WINDOW} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS history,
    traffic_volume AS target
FROM {MEASURED_SERIES} QUALIFY row_number() OVER ({SERIES_WINDOW}) > 24"""

TIME_SPLIT = f"""
SELECT *, CASE WHEN 5 * position <= 4 * max(position) OVER (PARTITION BY location_id)
    THEN 'train' ELSE 'test' END AS split
FROM (SELECT location_id, datetime, row_number() OVER ({SERIES_WINDOW}) - 24 AS position FROM {SERIES})
WHERE position > 0"""

FORECAST_FEATURE_TABLE = f"""
SELECT *, CASE WHEN 5 * row_number() OVER ({SERIES_WINDOW})
    <= 4 * count(*) OVER (PARTITION BY location_id) THEN 'train' ELSE 'test' END AS split
FROM (SELECT location_id, datetime, {_LAGS}, {_rolling_means_sql("rolling_mean", 1)},
        {cyclical_hour_sql("sin")} AS hour_sin, {cyclical_hour_sql("cos")} AS hour_cos,
        CAST(isodow(datetime) - 1 AS INT) AS day_of_week,
        temp_celsius, rain_1h, clouds_all, traffic_volume
    FROM {SERIES})
WHERE lag_24 + temp_celsius + rain_1h + clouds_all IS NOT NULL"""

CATEGORY_INDEXES = f"""
WITH pairs AS (
    SELECT unnest(['location_id', 'weather_main', 'season']) AS feature,
        unnest([location_id, weather_main, season]) AS category, 1 AS seen
    FROM {ENRICHED_READINGS}
    UNION ALL SELECT unnest(['location_id', 'weather_main', 'season']), NULL, NULL)
SELECT feature, category,
    row_number() OVER (PARTITION BY feature ORDER BY category IS NULL, count(seen) DESC, category)
        - 1 AS category_index,
    count(seen) AS records
FROM pairs GROUP BY feature, category"""

_INDEX_JOINS = " ".join(
    f"""JOIN numbered {alias} ON {alias}.feature = '{feature}'
        AND {alias}.category IS NOT DISTINCT FROM r.{feature}"""
    for alias, feature in (("w", "weather_main"), ("l", "location_id"), ("s", "season"))
)

FOREST_FEATURE_VECTORS = f"""
WITH numbered AS ({CATEGORY_INDEXES})
SELECT reading_id,
    [coalesce(feature_value, CAST('NaN' AS DOUBLE)) FOR feature_value IN [
        "hour", day_of_week, "month", is_weekend, is_peak_hour, is_night, temp_celsius, rain_1h,
        snow_1h, clouds_all, humidity, wind_speed, lanes,
        w.category_index, l.category_index, s.category_index]] AS features,
    traffic_volume AS label
FROM {ENRICHED_READINGS} r {_INDEX_JOINS}"""

MINMAX_UNSCALE = f"""
WITH series AS {SPLIT_SERIES},
ranges AS (
    SELECT location_id, min(traffic_volume)::BIGINT AS low, max(traffic_volume) AS high
    FROM series WHERE split = 'train' GROUP BY location_id)
SELECT location_id, datetime,
    base_volume / (SELECT max(base_volume) FROM base_volumes) AS scaled_prediction,
    base_volume / (SELECT max(base_volume) FROM base_volumes) * greatest(high - low, 1) + low
        AS prediction
FROM series JOIN ranges USING (location_id) JOIN base_volumes ON hour_of_day = hour(datetime)
WHERE split = 'test'"""
