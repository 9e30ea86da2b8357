"""DuckDB reference SQL for the baseline queries."""

from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    SERIES_WINDOW,
    SERIES,
    volume_band_sql,
    regression_metrics_sql,
)


def profile_prediction_sql(is_weekend: str) -> str:
    """Build SQL for the rule-based prediction from a row's base volume and weather factor."""
    volume = f"CASE WHEN {is_weekend} THEN base_volume // 2 ELSE base_volume END"
    return f"greatest(50, floor({volume} * CAST(coalesce(factor, 1) AS DECIMAL(20, 4)))::INT)"


SITE_FORECAST_METRICS = f"""
SELECT location_id, {regression_metrics_sql("previous")}
FROM (SELECT *, lag(traffic_volume) OVER ({SERIES_WINDOW}) AS previous FROM {SERIES})
WHERE previous IS NOT NULL GROUP BY location_id"""

_BASELINE_SCORES = " UNION ALL ".join(
    f"SELECT '{model}' AS model, {regression_metrics_sql(model)} FROM shared"
    for model in ("previous_row", "mean_of_3", "same_time_yesterday")
)

COMPARE_BASELINE_FORECASTS = f"""
WITH shared AS (
    SELECT traffic_volume, lag(traffic_volume) OVER ({SERIES_WINDOW}) AS previous_row,
        avg(traffic_volume) OVER ({SERIES_WINDOW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            AS mean_of_3,
        max(traffic_volume) OVER ({SERIES_WINDOW} RANGE BETWEEN INTERVAL 24 HOURS PRECEDING
            AND INTERVAL 24 HOURS PRECEDING) AS same_time_yesterday
    FROM {SERIES}
    QUALIFY row_number() OVER ({SERIES_WINDOW}) > 3 AND same_time_yesterday IS NOT NULL)
{_BASELINE_SCORES}"""

PROFILE_PREDICTOR_BACKTEST = f"""
WITH predicted AS (
    SELECT weather_main, traffic_volume, {profile_prediction_sql("is_weekend = 1")} AS prediction
    FROM {ENRICHED_READINGS} JOIN base_volumes ON hour_of_day = "hour"
    LEFT JOIN weather_factors USING (weather_main)
    WHERE traffic_volume IS NOT NULL)
SELECT weather_main, {regression_metrics_sql("prediction")},
    count(*) FILTER ({volume_band_sql("prediction")} = {volume_band_sql("traffic_volume")}) AS band_hits
FROM predicted GROUP BY weather_main"""
