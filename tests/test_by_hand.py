"""Test queries on small inputs against hand-computed results, independently of the SQL."""

import json
from datetime import datetime, timedelta
from math import nan

import pytest

from roadflow.plans import anomalies, archives, enrichment, features, reports, timelines
from tests.sample_tables import (
    EXPORT_HEADER,
    make_archive_rows,
    export_line,
    run_documents,
)
from tests.support import (
    HOUR,
    MONDAY,
    assert_same_rows,
    make_reading,
    collect_tuples,
    write_tables,
)

DAY, WEEK = timedelta(days=1), timedelta(days=7)

# A Wednesday holiday with a holiday factor of 0.29.
FAIR_DATE = datetime(2021, 3, 17)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given readings. Site A has two lanes, so its capacity is 3,600."""

    def run_query(query, readings=(), **tables):
        sites = [("A", "Road A", 0.0, 0.0, 2, 60)]
        return query(
            spark, write_tables(tmp_path, readings=readings, sites=sites, **tables)
        )

    return run_query


def make_readings_at_times(*timestamps):
    return [make_reading(i, time=timestamp) for i, timestamp in enumerate(timestamps)]


def series(volumes_by_time):
    return [
        make_reading(i, "A", timestamp, volume)
        for i, (timestamp, volume) in enumerate(volumes_by_time.items())
    ]


def test_time_flags_and_season_at_month_boundaries(run):
    timestamps = [
        datetime(2020, 2, 29, 23, 59),
        datetime(2021, 3, 1, 9, 55),
        datetime(2021, 8, 31, 19),
    ]
    result_df = run(
        enrichment.time_flags_and_season,
        make_readings_at_times(*timestamps, datetime(2021, 11, 30, 5), None),
    )
    assert collect_tuples(result_df.orderBy("reading_id").drop("reading_id")) == [
        (1, 0, 1, "Winter"),
        (0, 1, 0, "Spring"),
        (0, 0, 0, "Summer"),
        (0, 0, 1, "Fall"),
        (None, None, None, None),
    ]


def test_holidays_match_in_any_year(run):
    result_df = run(
        enrichment.attach_holidays,
        make_readings_at_times(datetime(1999, 3, 17, 23), MONDAY, None),
    )
    assert_same_rows(
        result_df, [(0, 1, "Fair", 0.29), (1, 0, "None", 1.0), (2, None, None, None)]
    )


def test_weather_join_requires_exact_description_match(run):
    readings = [
        make_reading(0, weather_desc="showers", temp_celsius=0.005),
        make_reading(1, weather_desc="Showers", temp_celsius=-99.9),
    ]
    expected = [
        (0, "showers", "Rain", 0.9, 1.0, 0.0, 60, 273.16),
        (1, "Showers", *[None] * 5, 173.25),
    ]
    assert_same_rows(run(enrichment.attach_weather, readings), expected)


def test_demand_bands_by_day_type(run):
    readings = make_readings_at_times(
        MONDAY + 5 * HOUR, MONDAY + 18 * HOUR, MONDAY - 3 * HOUR, FAIR_DATE
    )
    assert_same_rows(
        run(enrichment.demand_band, [*readings, make_reading(4, "unlisted")]),
        [
            (0, "weekday", 540, 1080),
            (1, "weekday", 2700, 3600),
            (2, "weekend", 720, 1440),
            (3, "holiday", 626, 939),
            (4, "weekday", None, None),
        ],
    )


def test_breaches_are_strictly_outside_weather_adjusted_band(run):
    # The weekday midnight band is 108 to 360, or 97.2 to 324 when adjusted for showers.
    readings = [
        make_reading(v, volume=v, weather_desc="showers")
        for v in (97, 98, 324, 325, 360)
    ]
    assert collect_tuples(run(reports.demand_band_breaches, readings)) == [
        ("A", "weekday", 5, 1, 2, 2)
    ]


def test_holiday_baseline_uses_same_weekday_and_hour(run):
    volumes = {
        FAIR_DATE - WEEK: 100,
        FAIR_DATE + WEEK: 300,
        FAIR_DATE - DAY: 9000,
        FAIR_DATE: 50,
        FAIR_DATE + HOUR: 7,
    }
    result_df = run(reports.holiday_impact, series(volumes)).drop(
        "holiday_name", "holiday_factor"
    )
    holidays_without_readings = [
        (day, 0, None, None, None) for day in ("02-29", "03-18")
    ]
    assert_same_rows(
        result_df, [("03-17", 1, 50.0, 200.0, 0.25), *holidays_without_readings]
    )


CATEGORISED_READINGS = [
    make_reading(0, "b", MONDAY + 7 * HOUR),
    make_reading(1, "b", weather_desc="showers"),
    make_reading(2, "a", None, weather_desc="wet, windy"),
    make_reading(
        3, "A", datetime(2021, 1, 2, 23), weather_desc="unlisted", humidity=None
    ),
]


def test_categories_are_indexed_by_frequency_then_code_point(run):
    indexes_by_feature = {
        "location_id": [("b", 0, 2), ("A", 1, 1), ("a", 2, 1), (None, 3, 0)],
        "weather_main": [("Rain", 0, 2), ("Clear", 1, 1), (None, 2, 1)],
        "season": [("Spring", 0, 2), ("Winter", 1, 1), (None, 2, 1)],
    }
    expected = [
        (feature, *row)
        for feature in indexes_by_feature
        for row in indexes_by_feature[feature]
    ]
    assert_same_rows(run(features.category_indexes, CATEGORISED_READINGS), expected)


def test_feature_vectors_preserve_order_and_use_nan_for_missing_values(run):
    vectors = {
        row.reading_id: row.features
        for row in run(features.forest_feature_vectors, CATEGORISED_READINGS).collect()
    }
    assert vectors[2] == pytest.approx(
        [*[nan] * 6, 10, 0, 0, 5, 50, 3, nan, 0, 2, 2], nan_ok=True
    )
    assert vectors[3] == pytest.approx(
        [23, 5, 1, 1, 0, 1, 10, 0, 0, 5, nan, 3, 2, 2, 1, 1], nan_ok=True
    )


def test_rows_are_dropped_only_for_nulls_in_requested_features(run):
    readings = [
        make_reading(0, None, None, weather_desc="None"),
        make_reading(1, rain_1h=None),
    ]
    assert collect_tuples(run(features.complete_feature_rows, readings)) == [
        (0, 1000.0, 10.0, 0.0, 0.0)
    ]


def test_sequence_window_contains_24_rows_before_target(run):
    readings = series({MONDAY + 2 * HOUR * step: step for step in range(25)})
    ((_, timestamp, history, target),) = collect_tuples(
        run(features.sequence_windows, readings)
    )
    assert (timestamp, target, len(history)) == (MONDAY + 2 * DAY, 24, 24)
    assert history[:2] == [[0, 0, 1, 10, 0], [1, 0.5, 0.866025, 10, 0]]
    assert history[-1] == [23, -0.5, 0.866025, 10, 0]


def test_outage_spans_consecutive_hours_with_missing_volume(run):
    volumes = {
        MONDAY + 0.9 * HOUR: 1,
        MONDAY + 2 * HOUR: None,
        MONDAY + 4 * HOUR: 0,
        MONDAY + 5 * HOUR: 1,
    }
    assert collect_tuples(run(timelines.sensor_outages, series(volumes))) == [
        ("A", MONDAY + HOUR, MONDAY + 3 * HOUR, 3)
    ]


def test_clock_lags_are_offset_by_hours(run):
    volumes = {
        MONDAY + HOUR * hours: v
        for hours, v in {0: 10, 0.5: 20, 1: 30, 2: 45, 4: 1}.items()
    }
    result_df = run(timelines.clock_lag_features, series(volumes)).orderBy("hour_start")
    assert collect_tuples(
        result_df.select("volume", "lag_1", "lag_3", "rolling_mean_3")
    ) == [
        (15, None, None, None),
        (30, 15, None, None),
        (45, 30, None, None),
        (None, 45, 15, 30),
        (1, None, 30, None),
    ]


def test_single_incompatible_value_widens_inferred_type(run):
    mismatched_line = export_line(
        lanes="3.0", capacity="2147483648", hour=" 2", year="", datetime=""
    )
    lines = make_archive_rows(
        {"a.csv": [EXPORT_HEADER, export_line(), mismatched_line, "short,line"]}
    )
    rows = run(archives.infer_export_schema, export_lines=lines).collect()
    actual = {row.column_name: (row.filled, row.inferred_type) for row in rows}
    assert [
        actual[name] for name in ("lanes", "capacity", "hour", "year", "datetime")
    ] == [
        (2, "double"),
        (2, "bigint"),
        (2, "string"),
        (1, "int"),
        (1, "timestamp"),
    ]


def test_export_audit_counts_derived_field_mismatches(run):
    edited_line = export_line(hour="3", lanes="", traffic_volume="1351")
    lines = make_archive_rows(
        {"a.csv": [EXPORT_HEADER, export_line(traffic_volume="1350"), edited_line]}
    )
    result_df = run(archives.audit_export_fields, export_lines=lines).drop(
        "location_id"
    )
    matching_fields = [
        (field, 2, 0) for field in ("day_of_week", "month", "year", "week_of_year")
    ]
    assert_same_rows(
        result_df,
        [
            ("hour", 2, 1),
            ("capacity", 1, 0),
            ("congestion_level", 2, 1),
            *matching_fields,
        ],
    )


def test_feature_importances_aggregate_latest_file_versions(run):
    def make_metrics_file(**importances):
        entries = [
            {"feature": name, "importance": importance}
            for name, importance in importances.items()
        ]
        return "model_metrics", json.dumps({"feature_importances": entries})

    files = [
        (1, *make_metrics_file(old=1)),
        (1, *make_metrics_file(rain=0.5, hour=0.5)),
        (2, *make_metrics_file(hour=0.75, rain=None)),
    ]
    result_df = run(
        archives.stored_feature_importances, run_documents=run_documents(*files)
    )
    assert_same_rows(result_df, [("rain", 1, 0.5, 0.5, 1), ("hour", 2, 0.625, 0.75, 1)])


def test_file_status_uses_latest_version(run):
    files = [
        ("heatmap", "[{}]"),
        ("heatmap", "[{"),
        ("peak_hours", "[]"),
        ("lstm_results", '{"a": 1}'),
    ]
    result_df = run(
        archives.stored_run_status,
        run_documents=run_documents(*[(1, *file) for file in files]),
    )
    assert_same_rows(
        result_df.filter("status <> 'missing'").select(
            "file_name", "status", "versions"
        ),
        [
            ("heatmap.json", "broken", 2),
            ("peak_hours.json", "empty", 1),
            ("lstm_results.json", "ready", 1),
        ],
    )


def test_reconstruction_error_is_distance_from_hourly_mean(run):
    result_df = run(
        anomalies.reconstruction_error,
        series({MONDAY: 0, MONDAY + DAY: 60, MONDAY + HOUR: 100}),
    )
    expected = [(MONDAY, 0.03), (MONDAY + DAY, 0.03), (MONDAY + HOUR, 0.0)]
    assert_same_rows(result_df.drop("location_id"), expected)


def test_consecutive_anomalies_merge_into_one_event(run):
    anomalous_volumes = {30: 1500, 31: 300, 70: 2000}
    volumes = {
        MONDAY + HOUR * hours: anomalous_volumes.get(hours, 1000)
        for hours in range(120)
    }
    assert_same_rows(
        run(anomalies.anomaly_events, series(volumes)),
        [
            ("A", MONDAY + 30 * HOUR, MONDAY + 31 * HOUR, 1500, 2, 0, 600.0),
            ("A", MONDAY + 70 * HOUR, MONDAY + 70 * HOUR, 2000, 1, 0, 1000.0),
        ],
    )
