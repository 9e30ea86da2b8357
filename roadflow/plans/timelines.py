"""Per-site time series queries: ordered series, hourly grids, outages and congestion episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from roadflow.functions.traffic import HIGH_LOAD, SEVERE_LOAD
from roadflow.operators import hours
from roadflow.operators.ranking import POSITION
from roadflow.operators.series import (
    drop_incomplete,
    select_site,
    to_blocked_series,
    to_series,
    with_positions,
)
from roadflow.operators.spells import find_episodes
from roadflow.plans.inputs import load_readings_with_roads
from roadflow.schemas import SITE, TIME, VOLUME
from roadflow.sources.tables import read_table


def _load_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(
        read_table(spark, data_dir, "readings"), [SITE, TIME, VOLUME]
    )


def first_site_series(
    spark: SparkSession, data_dir: str, site: str | None = None
) -> DataFrame:
    """Return one site's deduplicated series with chronological row numbers.

    Defaults to the first site to report.
    """
    weather_columns = ("temp_celsius", "rain_1h")
    site_readings = select_site(_load_complete_readings(spark, data_dir), site)
    series = with_positions(to_blocked_series(site_readings, optional=weather_columns))
    return series.select(POSITION, SITE, TIME, VOLUME, *weather_columns)


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly grid from each site's first reading to its last, including missing hours.

    Each hour uses its earliest reading after deduplication. Missing values are not imputed.
    """
    observed_hours = hours.first_reading_per_hour(
        read_table(spark, data_dir, "readings")
    )
    return hours.fill_missing_hours(observed_hours).fillna({"reading_count": 0})


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means by clock hour so gaps and sampling rates don't skew them."""
    series = hours.with_hour_number(to_series(read_table(spark, data_dir, "readings")))
    hourly = series.groupBy(SITE, hours.HOUR).agg(avg(VOLUME).alias("volume"))
    return hours.with_hourly_lags(hourly, "volume").drop("is_gap")


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive clock hours in which a site reported no volume.

    Only gaps between two hours with volume data are reported. A late-arriving reading fills its gap.
    """
    return hours.find_gaps(
        hours.with_hour_number(_load_complete_readings(spark, data_dir))
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of high or severe congestion, with their length, peak and incident count.

    An episode is a run of consecutive deduplicated readings above 75% of capacity, at most one hour
    apart. Any reading at or below that threshold ends the episode.
    """
    series = to_blocked_series(
        load_readings_with_roads(spark, data_dir), optional=["load", "incident_flag"]
    )
    load = col("load")
    aggregations = {
        "records": count("*"),
        "severe_records": count_if(load > SEVERE_LOAD),
        "incidents": count_if(col("incident_flag") == 1),
    }
    return find_episodes(series, load > HIGH_LOAD, aggregations).select(
        SITE,
        "start_time",
        "end_time",
        "records",
        "peak_volume",
        "severe_records",
        "incidents",
    )
