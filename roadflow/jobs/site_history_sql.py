"""DuckDB SQL equivalent of the site history job."""

from roadflow.plans.anomalies_sql import FLAGGED_SERIES
from roadflow.plans.inputs_sql import ENRICHED_READINGS
from roadflow.plans.reports_sql import MEAN_OCCUPANCY, MEAN_SPEED, MEAN_TRAFFIC

STORED_SITE_HISTORY = f"""
WITH monthly AS (
    SELECT 100 * year(datetime) + month(datetime) AS run_id, location_id, location_name,
        {MEAN_TRAFFIC}, max(traffic_volume) AS max_traffic, {MEAN_SPEED},
        {MEAN_OCCUPANCY} AS avg_occupancy, CAST(sum(incident_flag) AS BIGINT) AS total_incidents,
        count(*) AS records, count(*) FILTER (is_anomaly) AS anomalies
    FROM {FLAGGED_SERIES}
    JOIN (SELECT DISTINCT reading_id, location_name, occupancy_pct FROM {ENRICHED_READINGS})
        USING (reading_id)
    GROUP BY 1, 2, 3)
SELECT run_id, location_id, location_name,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY avg_traffic DESC, location_id) - 1 AS INT)
        AS position,
    avg_traffic, max_traffic, avg_speed, avg_occupancy, total_incidents, records,
    lag(avg_traffic) OVER (PARTITION BY location_id ORDER BY run_id) AS previous_avg_traffic,
    CAST(sum(anomalies) OVER (PARTITION BY run_id) AS BIGINT) AS run_anomalies
FROM monthly"""
