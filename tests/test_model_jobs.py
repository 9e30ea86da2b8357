"""Test trained models on held-out rows from time series with a learnable pattern."""

import json
import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when
from roadflow.jobs.requests_sql import PREDICT_REQUESTS_JOB
from roadflow.operators.features import MEASUREMENTS, build_forecast_features
from roadflow.plans.features_sql import FORECAST_FEATURE_TABLE
from roadflow.plans.inputs_sql import MEASURED_SERIES
from roadflow.sources.storage import materialize
from roadflow.sources.tables import read_table
from tests.support import (
    HOUR,
    assert_same_rows,
    run_sql,
    collect_tuples,
)

KEY_COLUMNS = ["location_id", "datetime"]


def sort_by_key(pdf):
    return pdf.sort_values(KEY_COLUMNS, ignore_index=True)


def compute_regression_metrics(pdf):
    errors = pdf.prediction - pdf.traffic_volume
    mse = (errors**2).mean()
    r2 = 1 - mse / pdf.traffic_volume.var(ddof=0)
    return {"rmse": mse**0.5, "mae": errors.abs().mean(), "r2": r2}


def assert_forecast_covers_test_set_and_beats_baseline(forecast_pdf, split_pdf):
    """Assert exact test set coverage and an RMSE below half that of per-site training means."""
    train_volumes_by_site = (
        split_pdf[split_pdf.split == "train"].groupby("location_id").traffic_volume
    )
    train_stats_pdf = train_volumes_by_site.agg(["size", "mean"])
    test_pdf = sort_by_key(
        split_pdf[split_pdf.split == "test"].join(
            train_stats_pdf, "location_id", "inner"
        )
    )
    forecast_pdf = sort_by_key(forecast_pdf)
    columns = [*KEY_COLUMNS, "traffic_volume"]
    assert forecast_pdf[columns].values.tolist() == test_pdf[columns].values.tolist()
    assert list(forecast_pdf.n_train) == list(test_pdf["size"])
    assert np.isfinite(forecast_pdf.prediction).all()
    baseline_pdf = test_pdf.assign(prediction=test_pdf["mean"])
    assert (
        compute_regression_metrics(forecast_pdf)["rmse"]
        < 0.5 * compute_regression_metrics(baseline_pdf)["rmse"]
    )


@pytest.fixture(scope="module")
def measured(learnable_dir):
    return sort_by_key(
        run_sql(learnable_dir, f"SELECT * FROM {MEASURED_SERIES}").to_pandas()
    )


@pytest.fixture(scope="module")
def features(spark, learnable_dir):
    return materialize(
        build_forecast_features(read_table(spark, learnable_dir, "readings")),
        "features",
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_label_does_not_leak_into_features(spark, learnable_dir, features):
    is_target_time = expr("datetime = TIMESTAMP_NTZ '2021-03-20 12:00:00'")
    perturbed_volume = when(is_target_time, 77_777).otherwise(col("traffic_volume"))
    perturbed_df = read_table(spark, learnable_dir, "readings").withColumn(
        "traffic_volume", perturbed_volume
    )
    expected = collect_tuples(features.filter(is_target_time).drop("traffic_volume"))
    assert len(expected) == 3
    assert_same_rows(
        build_forecast_features(perturbed_df)
        .filter(is_target_time)
        .drop("traffic_volume"),
        expected,
    )
