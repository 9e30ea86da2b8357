"""Test that approximations, random splits and fitted values stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from roadflow.jobs.preparation import random_split
from roadflow.jobs.requests import calibrate_predictor
from roadflow.plans.anomalies import approx_anomaly_thresholds
from roadflow.plans.inputs_sql import ENRICHED_READINGS, SERIES
from roadflow.plans.reports import approx_monthly_profile, approx_volume_percentiles
from tests.support import (
    HOUR,
    MONDAY,
    assert_same_rows,
    read_json_document,
    make_reading,
    run_sql,
    session_settings,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "supplied_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_readings(data_dir, *required_columns):
    return pd.read_parquet(f"{data_dir}/readings.parquet").dropna(
        subset=list(required_columns)
    )


def assert_near_percentile(estimate, values, percentile):
    assert (values == estimate).any()
    assert (values <= estimate).mean() * 100 >= percentile - 1
    assert (values < estimate).mean() * 100 <= percentile + 1


def test_monthly_coverage_is_within_five_percent(spark, data_dir):
    readings_pdf = load_readings(data_dir, "location_id", "datetime")
    readings_pdf["hour"] = readings_pdf.datetime.dt.floor("h")
    readings_by_period = {"all": readings_pdf}
    for date_format in ("%Y", "%Y-%m"):
        readings_by_period |= dict(
            list(readings_pdf.groupby(readings_pdf.datetime.dt.strftime(date_format)))
        )
    actual = approx_monthly_profile(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(readings_by_period)
    for row in actual:
        period_pdf = readings_by_period[row.period]
        site_hours = len(period_pdf.drop_duplicates(["location_id", "hour"]))
        assert row.records == len(period_pdf)
        assert row.locations == pytest.approx(
            period_pdf.location_id.nunique(), rel=0.05, abs=2
        )
        assert row.site_hours == pytest.approx(site_hours, rel=0.05, abs=2)


def test_volume_percentile_rank_error_is_within_one_percent(spark, data_dir):
    readings_pdf = load_readings(data_dir, "datetime", "traffic_volume")
    weekday_hour_groups = readings_pdf.groupby(
        [readings_pdf.datetime.dt.weekday, readings_pdf.datetime.dt.hour]
    )
    actual = approx_volume_percentiles(spark, data_dir).collect()
    assert len(actual) == weekday_hour_groups.ngroups
    for row in actual:
        volumes = weekday_hour_groups.get_group(
            (row.day_of_week, row.hour)
        ).traffic_volume
        assert row.records == len(volumes)
        for percentile in (50, 85, 95):
            assert_near_percentile(row[f"p{percentile}"], volumes, percentile)


def test_approx_anomaly_thresholds_report_exact_counts(spark, data_dir):
    series_pdf = run_sql(
        data_dir, f"SELECT * FROM {SERIES} ORDER BY datetime"
    ).to_pandas()
    abs_diffs = (
        series_pdf.traffic_volume.astype(float)
        .groupby(series_pdf.location_id)
        .diff()
        .abs()
        .dropna()
    )
    diffs_by_site = abs_diffs.groupby(series_pdf.location_id)
    actual = approx_anomaly_thresholds(spark, data_dir).collect()
    assert len(actual) == diffs_by_site.ngroups
    for row in actual:
        scores = diffs_by_site.get_group(row.location_id)
        assert (row.n, row.anomalies) == (len(scores), (scores > row.threshold).sum())
        assert_near_percentile(row.threshold, scores, 95)


def test_random_split_is_proportional_and_independent_of_partitioning(
    spark, data_dir, tmp_path
):
    split_df = random_split(spark, data_dir, str(tmp_path))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(random_split(spark, data_dir), collect_tuples(split_df))

    readings_pdf = (
        load_readings(data_dir).drop_duplicates("reading_id").set_index("reading_id")
    )
    is_train = split_df.toPandas().set_index("reading_id").split == "train"
    assert sorted(is_train.index) == sorted(readings_pdf.index)
    assert read_json_document(tmp_path / "split_sizes.json") == {
        "train": sum(is_train),
        "test": sum(~is_train),
    }
    months = readings_pdf.datetime.dt.strftime("%Y-%m")
    groups = [
        ("all", is_train),
        *is_train.groupby(readings_pdf.location_id),
        *is_train.groupby(months),
    ]
    for _, group in groups:
        assert abs(group.sum() - 0.8 * len(group)) <= 2.5 * math.sqrt(len(group)) + 3


def test_calibration_matches_all_marginal_totals(spark, data_dir, tmp_path):
    coefficients = calibrate_predictor(spark, data_dir, str(tmp_path)).collect()
    fit_by_term = {(row.kind, row.level): row for row in coefficients}
    assert read_json_document(tmp_path / "calibration_fit.json")["converged"]
    valid_predicate = (
        "traffic_volume > 0 AND weather_main IS NOT NULL AND datetime IS NOT NULL"
    )
    valid_pdf = run_sql(
        data_dir, f"SELECT * FROM {ENRICHED_READINGS} WHERE {valid_predicate}"
    ).to_pandas()
    term_masks = {
        ("hour", f"{hour:02d}"): valid_pdf.hour == hour for hour in set(valid_pdf.hour)
    }
    term_masks |= {
        ("weather", name): valid_pdf.weather_main == name
        for name in set(valid_pdf.weather_main)
    }
    term_masks |= (
        {("weekend", "weekend"): valid_pdf.is_weekend == 1}
        if valid_pdf.is_weekend.any()
        else {}
    )
    assert set(fit_by_term) == set(term_masks)
    fitted_volumes = np.prod(
        [
            np.where(term_masks[term], fit_by_term[term].estimate, 1)
            for term in fit_by_term
        ],
        axis=0,
    )
    for term, mask in term_masks.items():
        assert fit_by_term[term].records == mask.sum()
        assert fitted_volumes[mask].sum() == pytest.approx(
            valid_pdf.traffic_volume[mask].sum(), rel=1e-9
        )


def test_calibration_recovers_known_coefficients_without_clear_weather(spark, tmp_path):
    cases = [
        (0, "smoke", 1000),
        (0, "showers", 800),
        (1, "showers", 400),
        (120, "smoke", 250),
    ]
    readings = [
        make_reading(i, time=MONDAY + HOUR * hours, volume=volume, weather_desc=weather)
        for i, (hours, weather, volume) in enumerate(cases)
    ]
    coefficients_df = calibrate_predictor(
        spark, write_tables(tmp_path, readings=readings)
    )
    expected = {"00": 1000, "01": 500, "Haze": 1, "Rain": 0.8, "weekend": 0.25}
    assert dict(
        collect_tuples(coefficients_df.select("level", "estimate"))
    ) == pytest.approx(expected)
