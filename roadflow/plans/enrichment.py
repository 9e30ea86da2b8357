"""Enrichment queries on raw readings. Each returns one row per input row, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import enrich
from roadflow.plans.inputs import (
    load_readings_with_weather,
    load_readings_with_roads,
    load_readings_with_roads_and_weather,
)
from roadflow.schemas import READING_ID, TABLE_SCHEMAS, TIME, VOLUME
from roadflow.sources.tables import read_table


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each reading's hour, weekday, month, year, ISO week and English day/month names."""
    readings = read_table(spark, data_dir, "readings")
    return enrich.with_calendar(readings.select(READING_ID, TIME))


def time_flags_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekend, peak-hour and night flags and the season for each reading."""
    timestamps = read_table(spark, data_dir, "readings").select(READING_ID, TIME)
    return (
        timestamps.transform(enrich.with_time_flags)
        .transform(enrich.with_season)
        .drop(TIME)
    )


def attach_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to its site's name, coordinates, lane count and speed limit."""
    readings = read_table(spark, data_dir, "readings")
    enriched = enrich.with_sites(readings, read_table(spark, data_dir, "sites"))
    return enriched.select(READING_ID, *TABLE_SCHEMAS["sites"].names, "is_listed")


def attach_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday flag, name and demand factor for each reading.

    Holidays are joined on month and day, regardless of year. Non-holidays get the name 'None' and
    a factor of 1. Readings with a null timestamp get nulls.
    """
    readings = read_table(spark, data_dir, "readings")
    enriched = enrich.with_holidays(readings, read_table(spark, data_dir, "holidays"))
    return enriched.select(READING_ID, "holiday", "holiday_name", "holiday_factor")


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's weather class, demand factor, nominal values and temperature in kelvin.

    The join requires an exact description match. Unmatched readings get null lookup columns.
    """
    enriched = enrich.with_kelvin(load_readings_with_weather(spark, data_dir))
    return enriched.select(
        READING_ID, *TABLE_SCHEMAS["weather_conditions"].names, "temp_kelvin"
    )


def road_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road utilisation for each reading, with volume clamped to the road's capacity.

    Capacity is 1,800 vehicles per lane per hour. If the lane count is null or not positive, the
    volume is left unchanged and only its band is derived.
    """
    metric_columns = ("occupancy_pct", "congestion_index", "congestion_level")
    clamped = enrich.hold_within_capacity(load_readings_with_roads(spark, data_dir))
    return enrich.with_volume_band(
        clamped.select(READING_ID, "capacity", VOLUME, *metric_columns)
    )


def speed_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's measured speed and the speed estimated from its load and weather.

    The estimate is based on the speed limit. It is null if the load, speed limit or weather is
    unknown.
    """
    estimates = enrich.with_speed_estimate(
        load_readings_with_roads_and_weather(spark, data_dir)
    )
    return estimates.select(READING_ID, "avg_speed_kmh", "speed_estimate")


def incident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reading's incident probability from rush hour, bad weather and heavy load."""
    scored = enrich.with_incident_risk(
        load_readings_with_roads_and_weather(spark, data_dir)
    )
    return scored.select(READING_ID, "incident_risk")


def demand_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's expected volume range from its road capacity, day type and hour.

    Holidays take precedence over weekends. The band represents normal demand for the road, so it
    does not depend on the measured volume or the weather.
    """
    return (
        load_readings_with_roads(spark, data_dir)
        .transform(enrich.with_holidays, read_table(spark, data_dir, "holidays"))
        .transform(enrich.with_demand_band)
        .select(READING_ID, "day_type", "expected_low", "expected_high")
    )
