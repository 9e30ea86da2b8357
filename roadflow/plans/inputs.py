"""Loaders for the views of the readings that queries share. Unused columns are pruned on read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, weekday

from roadflow.operators import anomalies, enrich
from roadflow.operators.series import to_blocked_series, to_series
from roadflow.schemas import SITE, TIME, VOLUME
from roadflow.sources.storage import materialize
from roadflow.sources.tables import read_table


def load_readings_with_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings with their road's lane count, speed limit and utilisation."""
    roads = read_table(spark, data_dir, "sites").select(SITE, "lanes", "speed_limit")
    enriched = enrich.with_sites(read_table(spark, data_dir, "readings"), roads)
    return enrich.with_utilisation(enriched)


def load_readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, left joined to the weather conditions lookup."""
    conditions = read_table(spark, data_dir, "weather_conditions")
    return enrich.with_weather(read_table(spark, data_dir, "readings"), conditions)


def load_readings_with_roads_and_weather(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load all readings with road and weather columns."""
    conditions = read_table(spark, data_dir, "weather_conditions")
    return enrich.with_weather(load_readings_with_roads(spark, data_dir), conditions)


def load_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings with road, weather and calendar columns."""
    return (
        load_readings_with_roads_and_weather(spark, data_dir)
        .transform(enrich.with_calendar)
        .transform(enrich.with_time_flags)
        .transform(enrich.with_season)
    )


def load_readings_as_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings with the prediction request columns ``hour``, ``day`` and ``weather``."""
    request_columns = {
        "hour": hour(TIME),
        "day": weekday(TIME) + 1,
        "weather": col("weather_main"),
    }
    return load_readings_with_weather(spark, data_dir).withColumns(request_columns)


def load_blocked_series(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = (VOLUME,),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Load each site's deduplicated series, split into blocks for order-dependent operators."""
    return to_blocked_series(
        read_table(spark, data_dir, "readings"), required, optional
    )


def load_materialized_series(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = (VOLUME,),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Load each site's deduplicated series, materialized to avoid recomputing it on each read."""
    series = to_series(read_table(spark, data_dir, "readings"), required, optional)
    return materialize(series, "series")


def load_flagged_series(
    spark: SparkSession, data_dir: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Load each site's series with each row's deviation from normal volume and its anomaly flag."""
    series = load_materialized_series(spark, data_dir, optional=optional)
    norms = materialize(anomalies.fit_volume_norms(series), "norms")
    scored = anomalies.with_norm_scores(series, norms)
    thresholds = materialize(
        anomalies.fit_thresholds(scored, discrete=True), "thresholds"
    )
    return anomalies.with_flags(scored, thresholds)
