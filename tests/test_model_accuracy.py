"""Test minimum model accuracy on the sample tables, including their dirty records."""

import numpy as np
import pytest

from roadflow.jobs import requests
from roadflow.plans.features_sql import FORECAST_FEATURE_TABLE


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_rush_hour_predictions_are_at_least_twice_night_predictions(
    spark, supplied_dir
):
    predictions_df = requests.forest_request_scoring(spark, supplied_dir)
    weekday_pdf = predictions_df.filter("day BETWEEN 1 AND 5").toPandas()
    rush_hour_mean, night_mean = (
        weekday_pdf[weekday_pdf.hour.isin(hours)].prediction.mean()
        for hours in ([7, 8, 16, 17], range(4))
    )
    assert rush_hour_mean >= 2 * night_mean
