"""DuckDB reference SQL for the rule-based request scoring job."""

from roadflow.plans.baselines_sql import profile_prediction_sql
from roadflow.plans.inputs_sql import volume_band_sql


def _last_json_member_sql(key: str) -> str:
    return f"list_reverse(members)[list_position(list_reverse(titles), '{key}')]"


def _parse_integer_sql(member: str, default: int) -> str:
    return f"""CASE WHEN {member} IS NULL THEN {default}
        WHEN json_type({member}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match({member}, '"[+-]?[0-9]+"')
        THEN TRY_CAST(trunc(TRY_CAST({member} ->> '$' AS DOUBLE)) AS INT) END"""


ANSWERED_REQUESTS = f"""(
    WITH bodies AS (
        SELECT DISTINCT request_id, requested_at,
            CASE WHEN json_valid(payload) THEN payload END AS body
        FROM prediction_requests),
    picked AS (
        SELECT *, {_last_json_member_sql("hour")} AS h, {_last_json_member_sql("day")} AS d,
            {_last_json_member_sql("weather")} AS w
        FROM (SELECT *, json_keys(body) AS titles, json_extract(body, '$.*') AS members
            FROM bodies)),
    asked AS (
        SELECT request_id, (({_parse_integer_sql("h", 8)}) % 24 + 24) % 24 AS "hour",
            {_parse_integer_sql("d", 2)} AS "day",
            CASE WHEN w IS NULL THEN 'Clear' WHEN json_type(w) = 'VARCHAR' THEN w ->> '$' END
                AS weather
        FROM picked WHERE json_type(body) = 'OBJECT'),
    answers AS (
        SELECT asked.*, {profile_prediction_sql('"day" IN (6, 7)')} AS prediction
        FROM asked JOIN base_volumes ON hour_of_day = "hour"
        LEFT JOIN weather_factors ON weather_main = weather WHERE "day" IS NOT NULL)
    SELECT request_id, requested_at, prediction IS NOT NULL AS is_valid, "hour", "day", weather,
        prediction, {volume_band_sql("prediction")} AS congestion
    FROM bodies LEFT JOIN answers USING (request_id))"""

PREDICT_REQUESTS_JOB = f"SELECT * EXCLUDE (requested_at) FROM {ANSWERED_REQUESTS}"
