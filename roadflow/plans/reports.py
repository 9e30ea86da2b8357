"""Traffic reports computed directly from the raw readings.

Unless noted otherwise, queries include all rows, even duplicates, corrections and outliers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.functions.clock import day_name
from roadflow.operators import enrich, impacts, reports, sketches
from roadflow.operators.series import drop_incomplete, to_series
from roadflow.plans.inputs import (
    load_readings_with_weather,
    load_readings_with_roads,
    load_readings_with_roads_and_weather,
)
from roadflow.schemas import SITE
from roadflow.sources.tables import read_table


def _load_readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_calendar(read_table(spark, data_dir, "readings"))


def _compute_site_slot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = drop_incomplete(_load_readings_with_calendar(spark, data_dir), [SITE])
    return reports.mean_volumes(readings, [SITE, *reports.SLOT])


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct sites, distinct years and columns in the readings table."""
    readings = read_table(spark, data_dir, "readings", infer=True)
    return reports.dataset_summary(
        enrich.with_calendar(readings), len(readings.columns)
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume, speed and occupancy by hour of day. The null hour sorts last."""
    return reports.hourly_report(
        enrich.with_calendar(load_readings_with_roads(spark, data_dir))
    )


def weekday_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour of each weekday across all sites, starting with Monday.

    Hours are ranked by rounded mean volume, with ties broken by the earliest hour.
    """
    return reports.peak_report(_load_readings_with_calendar(spark, data_dir))


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, speed, occupancy and incidents by site, highest mean volume first."""
    sites = read_table(spark, data_dir, "sites").select(SITE, "location_name", "lanes")
    enriched = enrich.with_sites(read_table(spark, data_dir, "readings"), sites)
    return reports.site_report(enrich.with_utilisation(enriched))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume and speed by weather class, highest mean volume first."""
    return reports.weather_report(load_readings_with_weather(spark, data_dir))


def congestion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume, occupancy and congestion band by weekday and hour."""
    readings = enrich.with_calendar(load_readings_with_roads(spark, data_dir))
    return reports.heatmap_report(drop_incomplete(readings, ["hour"]))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: dataset size, average volume and the week's peak hour.

    The average weights each hour of the day equally, so hours with more readings don't dominate it.
    """
    readings = _load_readings_with_calendar(spark, data_dir)
    # Derive the hourly means from the same totals as the peaks so Spark aggregates only once.
    return reports.kpi_report(
        reports.dataset_summary(readings, len(readings.columns)),
        reports.means_from_totals(
            reports.volume_totals(readings, reports.SLOT), ["hour"]
        ),
        reports.peak_report(readings),
    )


def site_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean volume and its band by site, weekday and hour."""
    profile = enrich.with_volume_band(
        _compute_site_slot_means(spark, data_dir), "avg_traffic"
    )
    return profile.select(SITE, *reports.SLOT, "avg_traffic", "congestion", "records")


def site_busiest_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and hour with the highest mean volume, one row per site."""
    return reports.busiest_slots(
        _compute_site_slot_means(spark, data_dir), per=SITE
    ).select(
        SITE,
        day_name(col("day_of_week")).alias("peak_day"),
        col("hour").alias("peak_hour"),
        col("avg_traffic").alias("peak_volume"),
        "records",
    )


def seasonal_congestion_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings at each congestion level by year and season."""
    readings = enrich.with_calendar(load_readings_with_roads(spark, data_dir))
    return impacts.compute_congestion_distribution(enrich.with_season(readings))


def holiday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's observed and configured demand factors, using deduplicated readings.

    The baseline for each holiday reading is the non-holiday mean for the same site, weekday and
    hour, which controls for day-of-week effects.
    """
    holidays = read_table(spark, data_dir, "holidays")
    series = enrich.with_calendar(to_series(read_table(spark, data_dir, "readings")))
    return impacts.compute_holiday_effects(
        enrich.with_holidays(series, holidays), holidays
    )


def incident_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incident counts predicted by the risk rule with the observed counts."""
    scored = enrich.with_incident_risk(
        load_readings_with_roads_and_weather(spark, data_dir)
    )
    return impacts.compare_risk_to_incidents(scored)


def speed_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the speed estimate by weather class and congestion level."""
    readings = load_readings_with_roads_and_weather(spark, data_dir)
    return impacts.compute_speed_errors(
        enrich.with_speed_estimate(readings, places=None)
    )


def demand_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings outside the weather-adjusted demand band by site and day type."""
    return (
        load_readings_with_roads_and_weather(spark, data_dir)
        .transform(enrich.with_holidays, read_table(spark, data_dir, "holidays"))
        .transform(enrich.with_demand_band)
        .transform(impacts.band_breaches)
    )


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site and site-hour counts by month, by year and overall."""
    return sketches.coverage_by_period(read_table(spark, data_dir, "readings"))


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 85th and 95th volume percentiles by weekday and hour."""
    return sketches.estimate_volume_percentiles(
        _load_readings_with_calendar(spark, data_dir), reports.SLOT
    )
