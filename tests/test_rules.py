"""Test boundary cases of the calendar, traffic and reporting rules against known results."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col

from roadflow.functions import clock
from roadflow.functions.exact import rounded_mean
from roadflow.models.profile import predict_from_profile
from roadflow.operators import enrich, reports
from roadflow.operators.metrics import compare_models, regression_metrics
from tests.support import HOUR, MONDAY, to_dataframe, assert_same_rows, collect_tuples


@pytest.fixture
def frame(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema).coalesce(1)


def collect_column(df, column_name):
    return [value for (value,) in collect_tuples(df.select(column_name))]


def test_iso_week_can_belong_to_previous_year(frame):
    calendar_df = enrich.with_calendar(
        frame("datetime timestamp_ntz", [datetime(2021, 1, 3, 5)])
    )
    assert collect_tuples(calendar_df.drop("datetime")) == [
        (5, 6, "Sunday", 1, "January", 2021, 53)
    ]


def test_hour_truncation_handles_dst_gap_and_pre_epoch_timestamps(frame):
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59)
    timestamps_df = frame("t timestamp_ntz", [dst_gap_time], [pre_epoch_time])
    hour_starts_df = timestamps_df.select(clock.hour_start(clock.hour_number(col("t"))))
    assert collect_tuples(hour_starts_df) == [
        (datetime(2021, 3, 14, 2),),
        (datetime(1969, 12, 31, 23),),
    ]


def test_peak_and_night_hour_ranges_are_inclusive(frame):
    rows = [[MONDAY + HOUR * (hour + 0.9)] for hour in (5, 6, 9, 10, 15, 18, 19, 22)]
    flagged_df = enrich.with_time_flags(frame("datetime timestamp_ntz", *rows))
    assert collect_column(flagged_df, "is_peak_hour") == [0, 1, 1, 0, 1, 1, 0, 0]
    assert collect_column(flagged_df, "is_night") == [1, 0, 0, 0, 0, 0, 0, 1]


def test_congestion_level_upper_bounds_are_inclusive(frame):
    rows = [(volume, 2) for volume in (900, 901, 1800, 2700, 3240, 3241, None)] + [
        (900, 0)
    ]
    utilisation_df = enrich.with_utilisation(
        frame("traffic_volume int, lanes int", *rows)
    )
    expected = ["Free Flow", "Low", "Low", "Medium", "High", "Severe", None, None]
    assert collect_column(utilisation_df, "congestion_level") == expected


def test_volume_band_upper_bounds_are_inclusive(frame):
    volumes_df = frame("traffic_volume int", [2000], [2001], [4500], [4501], [None])
    bands = collect_column(enrich.with_volume_band(volumes_df), "congestion")
    assert bands == ["Low", "Medium", "Medium", "High", None]


def test_speed_estimate_decreases_with_load_and_rounds_half_up(frame):
    roads_df = frame(
        "traffic_volume int, capacity int, speed_limit int, weather_factor double",
        *[(volume, 3600, 65, 1.0) for volume in (0, 1800, 3600, 9999, None)],
        (0, 3600, 55, 0.69),
        (3600, 3600, 45, 0.35),
    )
    speeds = collect_column(enrich.with_speed_estimate(roads_df), "speed_estimate")
    assert speeds == [65.0, 52.0, 13.0, 13.0, None, 38.0, 5.0]


def test_incident_risk_factors_are_multiplicative(frame):
    input_df = frame(
        "datetime timestamp_ntz, weather_main string, load double",
        (MONDAY + 8 * HOUR, "Snow", 0.9),
        (MONDAY + 6 * HOUR, "Clear", 0.85),
        (MONDAY + 8 * HOUR, None, 0.9),
    )
    assert collect_column(enrich.with_incident_risk(input_df), "incident_risk") == [
        0.096,
        0.008,
        None,
    ]


def test_rule_based_predictor_rounds_down_at_each_step(spark, frame):
    base_volumes_df = to_dataframe(
        spark, "base_volumes", [(3, 122), (8, 100), (17, 6401)]
    )
    weather_factors_df = to_dataframe(
        spark, "weather_factors", [("Snow", 0.72), ("Fog", 0.57)]
    )
    request_rows = [
        (17, 2, "Haze"),
        (17, 6, "Snow"),
        (3, 7, "Fog"),
        (8, 1, "Fog"),
        (None, None, None),
    ]
    requests_df = frame("hour int, day int, weather string", *request_rows)
    predictions_df = predict_from_profile(
        requests_df, base_volumes_df, weather_factors_df
    )
    assert collect_column(predictions_df, "prediction") == [6401, 2304, 50, 57, None]
    assert collect_column(predictions_df, "congestion") == [
        "High",
        "Medium",
        "Low",
        "Low",
        None,
    ]


def test_rounded_mean_matches_decimal_rounding(frame):
    rng = random.Random(3)
    groups = {
        k: [Decimal(rng.randrange(-999, 999)) / 200 for _ in range(2)]
        for k in range(300)
    }
    input_df = frame(
        "key int, value double", *[(k, float(v)) for k in groups for v in groups[k]]
    )
    expected = {
        k: (sum(v) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for k, v in groups.items()
    }
    actual = dict(collect_tuples(input_df.groupBy("key").agg(rounded_mean("value", 2))))
    assert actual == {key: float(mean) for key, mean in expected.items()}


def test_heatmap_congestion_band_uses_rounded_mean(frame):
    volumes = {1: [4500, 4500, 4500, 4501, 4501], 2: [4500, 4501]}
    rows = [(0, hour, volume, 1.0) for hour in volumes for volume in volumes[hour]]
    schema = "day_of_week int, hour int, traffic_volume int, occupancy_pct double"
    assert collect_column(
        reports.heatmap_report(frame(schema, *rows)), "congestion"
    ) == ["Medium", "High"]


def test_peak_report_breaks_rounded_mean_ties_by_earliest_hour(frame):
    rows = [(0, 8, 100)] + [(0, 17, 100)] * 30 + [(0, 17, 101)]
    peaks_df = reports.peak_report(
        frame("day_of_week int, hour int, traffic_volume int", *rows)
    )
    assert collect_tuples(peaks_df) == [(0, 8, 100.0, "Monday")]


def test_regression_metrics_match_mllib(frame):
    predictions_df = frame(
        "traffic_volume int, prediction double", (1, 1.0), (2, 2.0), (3, 5.0)
    )
    metrics = regression_metrics(predictions_df).first()
    assert tuple(metrics) == pytest.approx((3, 1.1547, 0.6667, -1), abs=1e-4)
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="traffic_volume", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions_df))


def test_model_comparison_uses_only_rows_scored_by_all_models(frame):
    predictions_df = frame(
        "traffic_volume int, a double, b double", (5, 6.0, 3.0), (9, 100.0, None)
    )
    expected = [("a", 1, 0.0, 1.0, 1.0, None), ("b", 1, 0.0, 2.0, 2.0, None)]
    assert_same_rows(compare_models(predictions_df, ["a", "b"]), expected)
