"""Anomaly detection queries based on per-site statistics, with no model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, hour, when

from roadflow.operators import anomalies
from roadflow.operators.features import (
    MEASUREMENTS,
    SCALED_MEASUREMENTS,
    with_scaled_measurements,
)
from roadflow.operators.joins import join_lookup
from roadflow.operators.ranking import POSITION
from roadflow.operators.scaling import fit_ranges
from roadflow.operators.series import lag_rows, with_lag_columns
from roadflow.operators.spells import find_episodes
from roadflow.plans.inputs import (
    load_flagged_series,
    load_blocked_series,
    load_materialized_series,
)
from roadflow.schemas import SITE, TIME, VOLUME
from roadflow.sources.storage import materialize

# A reconstruction error below this is floating-point noise.
NEGLIGIBLE_ERROR = 1e-12


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose absolute deviation from baseline volume exceeds the site's 95th percentile.

    The baseline is the site's median for that hour, computed separately for weekdays and weekends.
    """
    return load_flagged_series(spark, data_dir).select(
        SITE, TIME, "score", "threshold", "is_anomaly"
    )


def anomaly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies, logged incidents and their overlap for each site."""
    is_incident = col("incident_flag") == 1
    return anomalies.count_anomalies(
        load_flagged_series(spark, data_dir, optional=["incident_flag"]),
        count_if(is_incident).alias("incidents"),
        count_if(is_incident & col("is_anomaly")).alias("anomalies_with_incident"),
    )


def top_anomalies(
    spark: SparkSession, data_dir: str, count: int = anomalies.TOP_COUNT
) -> DataFrame:
    """Return the top ``count`` anomalies across all sites by deviation from baseline volume."""
    ranked = anomalies.worst_anomalies(
        load_flagged_series(spark, data_dir), count=count
    )
    return ranked.select(POSITION, SITE, TIME, VOLUME, "score", "threshold")


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's consecutive anomalies into events, allowing gaps of up to one hour.

    Each event includes its reading count, mean score and count of readings with a logged incident.
    """
    flagged = materialize(
        load_flagged_series(spark, data_dir, optional=["incident_flag"]), "flags"
    )
    aggregates = {
        "records": F.count("*"),
        "incidents": count_if(col("incident_flag") == 1),
        "total_score": F.sum("score"),
    }
    events = find_episodes(flagged, col("is_anomaly"), aggregates)
    mean_score = col("total_score") / col("records")
    return events.withColumn("avg_score", mean_score).drop("total_score")


def approx_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's 95th percentile of absolute volume changes and count those above it."""
    abs_diff = F.abs(col(VOLUME).cast("long") - lag_rows(VOLUME, 1))
    diffs = with_lag_columns(
        load_blocked_series(spark, data_dir), 1, {"score": abs_diff}
    )
    scored = materialize(diffs.select(SITE, "score").dropna(), "scores")
    thresholds = materialize(anomalies.estimate_thresholds(scored), "thresholds")
    flagged = anomalies.with_flags(scored, thresholds)
    counts = anomalies.count_anomalies(flagged, F.max("threshold").alias("threshold"))
    return counts.select(SITE, col("records").alias("n"), "threshold", "anomalies")


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-row MSE of scaled volume, temperature and rain against hourly site means."""
    series = load_materialized_series(spark, data_dir, required=MEASUREMENTS)
    ranges = materialize(fit_ranges(series, MEASUREMENTS), "ranges")
    scaled = with_scaled_measurements(series, ranges).withColumn("hour", hour(TIME))
    mean_cols = {name: f"typical_{name}" for name in SCALED_MEASUREMENTS}
    means = scaled.groupBy(SITE, "hour").agg(
        *[avg(c).alias(alias) for c, alias in mean_cols.items()]
    )
    error = anomalies.mean_squared_difference(list(mean_cols), list(mean_cols.values()))
    return join_lookup(scaled, materialize(means, "means"), SITE, "hour").select(
        SITE, TIME, when(error < NEGLIGIBLE_ERROR, 0.0).otherwise(error).alias("error")
    )
