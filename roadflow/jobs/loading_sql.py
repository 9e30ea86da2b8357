"""DuckDB reference SQL for the loading jobs."""

from roadflow.plans.inputs_sql import (
    ENRICHED_READINGS,
    EXPORT_ROWS,
    LEGACY_ROWS,
    latest_readings_sql,
)
from roadflow.schemas import DATASET_SCHEMA, STRING

_ROUND_TRIP_COLUMNS = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType == STRING
        else f'"{field.name}"'
    )
    for field in DATASET_SCHEMA
)

BUILD_DATASET_JOB = f"""
SELECT {_ROUND_TRIP_COLUMNS}
FROM (SELECT * REPLACE (coalesce(carried, traffic_volume) AS traffic_volume)
    FROM {latest_readings_sql(ENRICHED_READINGS)})"""

VALIDATE_READINGS = f"""
SELECT reading_id, count(*) AS copies, problems, problems = '' AS is_valid
FROM (SELECT reading_id, concat_ws(',',
        CASE WHEN location_id IS NULL OR datetime IS NULL THEN 'missing_key' END,
        CASE WHEN location_id IS NOT NULL AND NOT is_listed THEN 'unknown_site' END,
        CASE WHEN traffic_volume IS NULL THEN 'missing_volume' END,
        CASE WHEN traffic_volume < 0 OR traffic_volume > carried THEN 'volume_range' END,
        CASE WHEN weather_desc IS NOT NULL AND weather_main IS NULL THEN 'unknown_weather' END,
        CASE WHEN least(clouds_all, humidity) < 0 OR greatest(clouds_all, humidity) > 100
            THEN 'percent_range' END) AS problems
    FROM {ENRICHED_READINGS})
GROUP BY reading_id, problems"""

READ_EXPORT_CSV = f"SELECT * FROM {EXPORT_ROWS}"

READ_LEGACY_CSV = f"""
SELECT line_id, file_name, status, CASE WHEN status = 'ok' THEN datetime END AS datetime,
    CASE WHEN status = 'ok' THEN traffic_volume END AS traffic_volume
FROM (SELECT *, CASE WHEN width < 9 THEN 'short' WHEN datetime IS NULL THEN 'bad_time'
        WHEN traffic_volume IS NULL THEN 'bad_volume' ELSE 'ok' END AS status
    FROM {LEGACY_ROWS})"""
