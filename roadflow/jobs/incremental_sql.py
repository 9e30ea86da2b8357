"""DuckDB reference SQL for the incremental jobs' final state, as one pass over all readings."""

from roadflow.plans.inputs_sql import latest_readings_sql
from roadflow.plans.reports_sql import MEAN_SPEED, MEAN_TRAFFIC

UPSERT_READINGS = f"SELECT * FROM {latest_readings_sql('readings')}"

INCREMENTAL_LOCATION_STATS = f"""
SELECT location_id, {MEAN_TRAFFIC}, max(traffic_volume) AS max_traffic, {MEAN_SPEED},
    CAST(sum(incident_flag) AS BIGINT) AS total_incidents, count(*) AS records
FROM {latest_readings_sql("readings")} GROUP BY location_id"""
