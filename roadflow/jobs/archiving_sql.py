"""DuckDB reference SQL for the archiving job."""

from roadflow.plans.inputs_sql import LEGACY_ROWS, export_rows_sql

ARCHIVE_SOURCES_JOB = f"""
WITH offered AS (
    SELECT 'feed' AS source, location_id, datetime, traffic_volume, '' AS file_name,
        reading_id AS place
    FROM readings
    UNION ALL
    SELECT 'export', location_id, datetime, traffic_volume, file_name, line_no
    FROM {export_rows_sql("file_name", "line_no")}
    UNION ALL
    SELECT 'legacy', file_name, datetime, traffic_volume, file_name, line_no
    FROM {LEGACY_ROWS} JOIN legacy_lines USING (line_id, file_name))
SELECT source, location_id, datetime,
    last(traffic_volume ORDER BY file_name, place) AS traffic_volume,
    CAST(year(datetime) AS INT) AS "year", CAST(month(datetime) AS INT) AS "month",
    count(*) AS input_rows
FROM offered WHERE location_id IS NOT NULL AND datetime IS NOT NULL AND traffic_volume IS NOT NULL
GROUP BY source, location_id, datetime"""
