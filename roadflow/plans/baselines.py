"""Evaluation metrics for the baseline forecasts that a trained model must outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from roadflow.functions.traffic import volume_band
from roadflow.models.profile import predict_from_profile
from roadflow.operators.features import rolling_mean
from roadflow.operators.metrics import PREDICTION, compare_models, regression_metrics
from roadflow.operators.series import (
    lag_24_hours,
    drop_incomplete,
    lag_rows,
    with_lag_columns,
)
from roadflow.plans.inputs import load_blocked_series, load_readings_as_requests
from roadflow.schemas import SITE, TIME, VOLUME
from roadflow.sources.tables import read_table


def site_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, MAE and R-squared of a persistence (lag-1) forecast for each site."""
    predictions = with_lag_columns(
        load_blocked_series(spark, data_dir), 1, {PREDICTION: lag_rows(VOLUME, 1)}
    )
    return regression_metrics(predictions, by=[SITE])


def compare_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lag-1, 3-row rolling mean and 24-hour lag baselines on the same rows."""
    row_baselines = {
        "previous_row": lag_rows(VOLUME, 1),
        "mean_of_3": rolling_mean(VOLUME, 3, include_current=False),
    }
    daily_baselines = {"same_time_yesterday": lag_24_hours(VOLUME)}
    predictions = with_lag_columns(
        load_blocked_series(spark, data_dir), 3, row_baselines
    ).withColumns(daily_baselines)
    return compare_models(predictions, [*row_baselines, *daily_baselines]).drop(
        "label_std"
    )


def profile_predictor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule-based predictor against the readings, grouped by weather class."""
    predictions = predict_from_profile(
        drop_incomplete(load_readings_as_requests(spark, data_dir), [TIME, VOLUME]),
        read_table(spark, data_dir, "base_volumes"),
        read_table(spark, data_dir, "weather_factors"),
    )
    band_hits = count_if(col("congestion") == volume_band(col(VOLUME))).alias(
        "band_hits"
    )
    return regression_metrics(predictions, by=["weather_main"], extra=[band_hits])
