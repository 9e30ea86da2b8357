"""DuckDB SQL fragments shared by the reference queries."""

from roadflow.schemas import DATASET_SCHEMA


def rounded_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for the ratio of two integers, rounded half away from zero."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"CAST({denominator} AS HUGEINT)"
    scaled_ratio = f"sign({dividend}) * ((abs({dividend}) * {2 * 10**places} + {divisor}) // (2 * {divisor}))"
    return f"(CAST({scaled_ratio} AS DOUBLE) / {10**places})"


def rounded_mean_sql(column: str, places: int) -> str:
    """Build SQL for the rounded mean of a column, using exact decimal arithmetic."""
    scaled_sum = f"sum(CAST({column} AS DECIMAL(18, 4))) * 10000"
    return rounded_ratio_sql(scaled_sum, f"count({column}) * 10000", places)


def volume_band_sql(volume: str) -> str:
    """Build SQL that classifies a volume as Low, Medium or High."""
    return f"""CASE WHEN {volume} > 4500 THEN 'High' WHEN {volume} > 2000 THEN 'Medium'
        WHEN {volume} <= 2000 THEN 'Low' END"""


def congestion_level_sql(volume: str, capacity: str) -> str:
    """Build SQL for a volume's congestion level, which is null unless capacity is positive."""
    scaled_volume = f"CAST({volume} AS BIGINT) * 100"
    return f"""CASE WHEN {capacity} > 0 AND {volume} IS NOT NULL THEN CASE
        WHEN {scaled_volume} > 90 * {capacity} THEN 'Severe' WHEN {scaled_volume} > 75 * {capacity} THEN 'High'
        WHEN {scaled_volume} > 50 * {capacity} THEN 'Medium' WHEN {scaled_volume} > 25 * {capacity} THEN 'Low'
        ELSE 'Free Flow' END END"""


def regression_metrics_sql(prediction: str) -> str:
    """Build SQL for the row count, RMSE, MAE and R-squared of a volume prediction."""
    error = f"(CAST({prediction} AS DOUBLE) - traffic_volume)"
    return f"""count(*) AS n, sqrt(avg({error} ** 2)) AS rmse, avg(abs({error})) AS mae,
        CASE WHEN min(traffic_volume) < max(traffic_volume)
            THEN 1 - avg({error} ** 2) / var_pop(traffic_volume) END AS r2"""


def latest_readings_sql(relation: str, condition: str = "true") -> str:
    """Build a subquery that deduplicates by site and timestamp, keeping the highest reading ID.

    Rows that have a null key or fail ``condition`` are filtered out first.
    """
    return f"""(SELECT * FROM {relation}
        WHERE location_id IS NOT NULL AND datetime IS NOT NULL AND {condition}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY location_id, datetime ORDER BY reading_id DESC))"""


def cyclical_hour_sql(trig_function: str) -> str:
    """Build SQL for the sine or cosine encoding of the hour of day."""
    return f"(round({trig_function}(2 * pi() * hour(datetime) / 24), 6) + 0.0)"


DAY_NAME_EXPR = """CASE WHEN day_of_week BETWEEN 0 AND 6
    THEN dayname(DATE '2024-01-01' + day_of_week) ELSE '?' END"""

SERIES_WINDOW = "PARTITION BY location_id ORDER BY datetime"

# All readings, enriched with the site, weather and holiday lookups and calendar columns.
ENRICHED_READINGS = f"""(
    WITH joined AS (
        SELECT r.*, s.* EXCLUDE (location_id), s.location_id IS NOT NULL AS is_listed,
            w.* EXCLUDE (weather_desc), h.month_day,
            CASE WHEN datetime IS NOT NULL THEN CAST(h.month_day IS NOT NULL AS INT) END AS holiday,
            CASE WHEN datetime IS NOT NULL THEN coalesce(h.holiday_name, 'None') END
                AS holiday_name,
            CASE WHEN datetime IS NOT NULL THEN coalesce(h.holiday_factor, 1) END AS holiday_factor,
            lanes * 1800 AS capacity,
            CASE WHEN lanes > 0 AND traffic_volume IS NOT NULL
                THEN least(greatest(traffic_volume, 0), lanes * 1800) END AS carried
        FROM readings r
        LEFT JOIN sites s ON s.location_id = r.location_id
        LEFT JOIN weather_conditions w ON w.weather_desc = r.weather_desc
        LEFT JOIN holidays h ON h.month_day = strftime(r.datetime, '%m-%d'))
    SELECT *,
        CAST(hour(datetime) AS INT) AS "hour",
        CAST(isodow(datetime) - 1 AS INT) AS day_of_week, dayname(datetime) AS day_name,
        CAST(month(datetime) AS INT) AS "month", monthname(datetime) AS month_name,
        CAST(year(datetime) AS INT) AS "year", CAST(weekofyear(datetime) AS INT) AS week_of_year,
        CAST(isodow(datetime) >= 6 AS INT) AS is_weekend,
        CAST(hour(datetime) IN (6, 7, 8, 9, 15, 16, 17, 18) AS INT) AS is_peak_hour,
        CAST(hour(datetime) NOT BETWEEN 6 AND 21 AS INT) AS is_night,
        CASE WHEN month(datetime) IN (12, 1, 2) THEN 'Winter' WHEN month(datetime) < 6 THEN 'Spring'
            WHEN month(datetime) < 9 THEN 'Summer' WHEN month(datetime) < 12 THEN 'Fall'
            END AS season,
        CAST(round(CAST(temp_celsius AS DECIMAL(18, 4)) + 273.15, 2) AS DOUBLE) AS temp_kelvin,
        {rounded_ratio_sql("carried * 100", "capacity", 1)} AS occupancy_pct,
        {rounded_ratio_sql("carried", "capacity", 4)} AS congestion_index,
        {congestion_level_sql("carried", "capacity")} AS congestion_level
    FROM joined)"""

SERIES = latest_readings_sql("readings", "traffic_volume IS NOT NULL")
MEASURED_SERIES = latest_readings_sql(
    "readings", "traffic_volume + temp_celsius + rain_1h IS NOT NULL"
)

# The series with a train/test split column. The earliest 80% of each site's rows are for training.
SPLIT_SERIES = f"""(
    SELECT *, CASE WHEN 5 * row_number() OVER ({SERIES_WINDOW})
        <= 4 * count(*) OVER (PARTITION BY location_id) THEN 'train' ELSE 'test' END AS split
    FROM {SERIES})"""

# Parses a CSV line into a list of unquoted field values.
FIELDS = """[
    CASE WHEN field LIKE ',"%"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
    FOR field IN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"?)?[^,]*')]"""

TYPE_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "BIGINT": "[+-]?[0-9]+",
    "DOUBLE": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
SQL_TYPES = {
    "int": "INT",
    "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP",
    "string": "VARCHAR",
}


def matches_type_sql(raw_value: str, sql_type: str) -> str:
    """Build a predicate that checks whether a raw string is a valid value of a SQL type."""
    cast_value = f"TRY_CAST({raw_value} AS {sql_type})"
    is_valid = (
        f"coalesce(isfinite({cast_value}), false)"
        if sql_type == "DOUBLE"
        else f"{cast_value} IS NOT NULL"
    )
    return (
        f"(regexp_full_match({raw_value}, '{TYPE_PATTERNS[sql_type]}') AND {is_valid})"
    )


def export_rows_sql(*extra_columns: str) -> str:
    """Build a subquery that parses valid export lines into typed columns.

    Any ``extra_columns`` from ``export_lines`` are selected first.
    """
    columns, checks = list(extra_columns), []
    for index, field in enumerate(DATASET_SCHEMA, start=1):
        raw_value = f"fields[{index}]"
        sql_type = SQL_TYPES[field.dataType.simpleString()]
        columns.append(
            f"""TRY_CAST(nullif({raw_value}, '') AS {sql_type}) AS "{field.name}" """
        )
        if sql_type != "VARCHAR":
            checks.append(
                f"({raw_value} = '' OR {matches_type_sql(raw_value, sql_type)})"
            )
    return f"""(SELECT {", ".join(columns)}
        FROM (SELECT *, {FIELDS} AS fields FROM export_lines WHERE line_no <> 1)
        WHERE len(fields) = {len(DATASET_SCHEMA)} AND {" AND ".join(checks)})"""


EXPORT_ROWS = export_rows_sql()

# Data lines from the legacy counters. The timestamp and volume are each null if parsing fails.
LEGACY_ROWS = f"""(
    SELECT line_id, file_name, len(fields) AS width, fields[1] AS time_text,
        CASE WHEN regexp_full_match(fields[1],
            '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]? ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
            THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS datetime,
        CASE WHEN regexp_full_match(fields[9], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(fields[9] AS INT) END AS traffic_volume
    FROM (SELECT *, {FIELDS} AS fields FROM legacy_lines WHERE line_no <> 1))"""

# The latest version of each file from each past run. The body is null if it is not valid JSON.
CURRENT_DOCUMENTS = """(
    SELECT run_id, file_name, CASE WHEN json_valid(payload) THEN json(payload) END AS body
    FROM run_documents
    QUALIFY document_id = max(document_id) OVER (PARTITION BY run_id, file_name))"""
