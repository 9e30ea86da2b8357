"""Schema definitions for the input tables and the published dataset."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names shared by most operators.
SITE = "location_id"
TIME = "datetime"
VOLUME = "traffic_volume"
READING_ID = "reading_id"

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in argument order."""
    return StructType([schema[name] for name in names])


READINGS_SCHEMA = build_schema(
    reading_id=LONG,
    location_id=STRING,
    datetime=TIMESTAMP_NTZ,
    traffic_volume=INT,
    avg_speed_kmh=DOUBLE,
    weather_desc=STRING,
    temp_celsius=DOUBLE,
    rain_1h=DOUBLE,
    snow_1h=DOUBLE,
    clouds_all=INT,
    humidity=INT,
    wind_speed=DOUBLE,
    incident_flag=INT,
    received_at=TIMESTAMP_NTZ,
)

PREDICTION_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, requested_at=TIMESTAMP_NTZ, payload=STRING
)

ARCHIVED_LINES_SCHEMA = build_schema(
    line_id=LONG, file_name=STRING, line_no=LONG, raw_line=STRING
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sites": build_schema(
        location_id=STRING,
        location_name=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        lanes=INT,
        speed_limit=INT,
    ),
    "export_lines": ARCHIVED_LINES_SCHEMA,
    "legacy_lines": ARCHIVED_LINES_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
    "run_documents": build_schema(
        document_id=LONG,
        run_id=LONG,
        file_name=STRING,
        written_at=TIMESTAMP_NTZ,
        payload=STRING,
    ),
    "weather_conditions": build_schema(
        weather_desc=STRING,
        weather_main=STRING,
        weather_factor=DOUBLE,
        nominal_rain=DOUBLE,
        nominal_snow=DOUBLE,
        nominal_clouds=INT,
    ),
    "holidays": build_schema(
        month_day=STRING, holiday_name=STRING, holiday_factor=DOUBLE
    ),
    "base_volumes": build_schema(hour_of_day=LONG, base_volume=INT),
    "weather_factors": build_schema(weather_main=STRING, factor=DOUBLE),
}

# The 37 CSV dataset fields, in file order. Exports from other road networks share this schema.
DATASET_SCHEMA = build_schema(
    datetime=TIMESTAMP_NTZ,
    location_id=STRING,
    location_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    traffic_volume=INT,
    capacity=INT,
    occupancy_pct=DOUBLE,
    avg_speed_kmh=DOUBLE,
    congestion_level=STRING,
    congestion_index=DOUBLE,
    holiday=INT,
    holiday_name=STRING,
    hour=INT,
    day_of_week=INT,
    day_name=STRING,
    month=INT,
    month_name=STRING,
    year=INT,
    week_of_year=INT,
    is_weekend=INT,
    is_peak_hour=INT,
    is_night=INT,
    season=STRING,
    weather_main=STRING,
    weather_desc=STRING,
    temp_kelvin=DOUBLE,
    temp_celsius=DOUBLE,
    rain_1h=DOUBLE,
    snow_1h=DOUBLE,
    clouds_all=INT,
    humidity=INT,
    wind_speed=DOUBLE,
    weather_factor=DOUBLE,
    incident_flag=INT,
    lanes=INT,
    speed_limit=INT,
)
