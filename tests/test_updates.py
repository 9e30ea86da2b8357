"""Incremental and streaming jobs end with the same tables however they are fed or interrupted."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadflow.jobs import incremental_sql
from roadflow.jobs.incremental import CurrentReadings, SiteReport
from roadflow.plans.inputs import load_materialized_series
from roadflow.schemas import READINGS_SCHEMA
from roadflow.settings import PERIOD_DAYS
from roadflow.sources import storage, stored_table
from roadflow.sources.stored_table import Scope, StoredTable
from roadflow.sources.tables import read_table
from roadflow.streaming import feed as feeds
from roadflow.streaming import jobs, jobs_sql
from roadflow.streaming.alerts import CongestionAlerts, fit_anomaly_model
from roadflow.streaming.readings import ForecastInputs, ReadingIngest, SiteHours
from roadflow.streaming.requests import RequestScoring
from tests.sample_tables import edge_case_tables
from tests.support import (
    HOUR,
    MONDAY,
    Stopped,
    to_dataframe,
    to_arrow_table,
    assert_same_rows,
    make_reading,
    run_sql,
    session_settings,
    stop_after,
    collect_tuples,
    write_tables,
)

YEAR = timedelta(days=365)


@pytest.fixture
def deliver(spark):
    return lambda *rows: to_dataframe(spark, "readings", rows)


def ids(table, key="reading_id"):
    return sorted(value for (value,) in collect_tuples(table.read().select(key)))


def split_into_shuffled_batches(table):
    """A table's rows in two deliveries that ignore time, with copies of one row in both."""
    rows = edge_case_tables()[table]
    random.Random(2).shuffle(rows)
    return rows[::2], rows[1::2]


def test_deliveries_may_come_in_any_order_and_twice(
    spark, awkward_dir, tmp_path, deliver
):
    first, second = split_into_shuffled_batches("readings")
    for rows in (second, first, second):
        current = CurrentReadings(spark, str(tmp_path))
        sites = SiteReport(spark, str(tmp_path))
        current.apply(deliver(*rows))
        sites.apply(deliver(*rows))
    for table, statement in (
        (current.table, incremental_sql.UPSERT_READINGS),
        (sites.report, incremental_sql.INCREMENTAL_LOCATION_STATS),
    ):
        assert_same_rows(table.read(), collect_tuples(run_sql(awkward_dir, statement)))
    keyless = [
        row for row in first + second if None in (row["location_id"], row["datetime"])
    ]
    assert ids(current.quarantine) == sorted({row["reading_id"] for row in keyless})


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(part).num_rows for part in folder.rglob("part-*.parquet")
    )


def with_one_lane(spark, folder):
    sites = spark.range(1000).selectExpr(
        "CAST(id AS string) AS location_id", "1 AS lanes"
    )
    return CongestionAlerts(spark, folder, sites)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (CurrentReadings, 1),
        (SiteReport, 3),
        (ReadingIngest, 1),
        (SiteHours, 2),
        (ForecastInputs, 1),
        (with_one_lane, 2),
    ],
)
def test_a_one_row_delivery_writes_a_row_per_table_and_its_repeat_none(
    spark, tmp_path, deliver, job, tables
):
    target = job(spark, str(tmp_path))
    network = [
        make_reading(n, str(n // 3), MONDAY + HOUR * (n % 3), 1700) for n in range(3000)
    ]
    target.apply(deliver(*network))
    before = count_stored_rows(tmp_path)
    for _ in range(2):
        target.apply(deliver(make_reading(3000, "7", volume=1750)))
        assert count_stored_rows(tmp_path) == before + tables


def test_a_scope_reaches_the_scan(spark, tmp_path, deliver):
    current = CurrentReadings(spark, str(tmp_path))
    current.apply(
        deliver(
            make_reading(1), make_reading(2, time=MONDAY + YEAR), make_reading(3, "B")
        )
    )
    rows = current.table.read(
        Scope.of(deliver(make_reading(4)), "datetime", "location_id")
    )
    assert len(current.table.paths()) == 2 and len(rows.inputFiles()) == 1
    assert collect_tuples(rows.select("reading_id")) == [(1,)]


def test_small_updates_are_merged_and_only_own_folders_go(
    spark, tmp_path, deliver, monkeypatch
):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), READINGS_SCHEMA, "datetime", keys=["location_id"]
        )

    monkeypatch.setattr(stored_table, "GRACE_UPDATES", 1)
    open_table().append(deliver(*[make_reading(n, str(n)) for n in range(100, 20_000)]))
    open_table().append(
        deliver(make_reading(0)), withdrawn=deliver(make_reading(100, "100"))
    )
    table = open_table()
    table.append(deliver(make_reading(1)))
    large, of_earlier_run, own = map(Path, table.paths())
    for correction in range(2, stored_table.FOLDERS_PER_MERGE):
        table.append(deliver(make_reading(correction)))
    assert len(table.paths()) == 2 and Path(table.paths()[0]) == large and own.exists()
    table.append(deliver(make_reading(99, "B")))
    assert of_earlier_run.exists() and not own.exists()
    assert ids(table) == [correction, 99, *range(101, 20_000)]


def test_a_stop_during_a_delivery_leaves_the_last_table(
    spark, tmp_path, deliver, monkeypatch
):
    current = CurrentReadings(spark, str(tmp_path))
    current.apply(deliver(make_reading(1)))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after(patch, storage, "list_names")
        current.apply(deliver(make_reading(2), make_reading(3, "B")))
    assert ids(current.table) == [1]
    current.apply(deliver(make_reading(2), make_reading(3, "B")))
    assert ids(current.table) == [2, 3]


@pytest.mark.parametrize("tables_written", [1, 2, 3])
def test_a_correction_takes_back_a_maximum_despite_a_stop(
    spark, tmp_path, deliver, monkeypatch, tables_written
):
    sites = SiteReport(spark, str(tmp_path))
    sites.apply(
        deliver(
            make_reading(1, volume=9000),
            make_reading(2, time=MONDAY + YEAR),
            make_reading(3, "B"),
        )
    )
    correction = deliver(make_reading(4, volume=None))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after(patch, StoredTable, "_commit", tables_written)
        sites.apply(correction)
    sites.apply(correction)
    report = sites.report.read().select(
        "location_id", "avg_traffic", "max_traffic", "records"
    )
    assert_same_rows(report, [("A", 1000.0, 1000, 2), ("B", 1000.0, 1000, 1)])


def write_inbox_file(inbox, name, table, rows):
    inbox.mkdir(exist_ok=True)
    if table == "export_lines":
        lines = [line for _, _, line_no, line in rows if line_no > 1]
        (inbox / f"{name}.csv").write_text(
            "\n".join(["header", *lines]), encoding="utf-8"
        )
    else:
        pq.write_table(to_arrow_table(table, rows), inbox / f"{name}.parquet")


@pytest.mark.parametrize(
    ("job", "table", "tables_written"),
    [
        (jobs.stream_ingest_readings, "readings", 2),
        (jobs.stream_site_hours, "readings", 2),
        (jobs.stream_forecast_inputs, "readings", 1),
        (jobs.stream_congestion_alerts, "readings", 1),
        (jobs.stream_anomaly_alerts, "readings", 1),
        (jobs.stream_request_scoring, "prediction_requests", 2),
        (jobs.stream_export_heatmap, "export_lines", 1),
    ],
)
def test_a_stream_that_stops_inside_a_batch_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, tables_written
):
    def run():
        return job(
            spark, awkward_dir, str(tmp_path / "out"), inbox=str(tmp_path / "inbox")
        )

    first, second = split_into_shuffled_batches(table)
    write_inbox_file(tmp_path / "inbox", "first", table, first)
    run()
    write_inbox_file(tmp_path / "inbox", "second", table, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stop_after(patch, StoredTable, "_commit", tables_written)
        run()
    expected = run_sql(awkward_dir, getattr(jobs_sql, job.__name__.upper()))
    assert_same_rows(run(), collect_tuples(expected))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_ingest_readings, "readings"),
        (jobs.stream_site_hours, "readings"),
        (jobs.stream_forecast_inputs, "readings"),
        (jobs.stream_congestion_alerts, "readings"),
        (jobs.stream_anomaly_alerts, "readings"),
        (jobs.stream_request_scoring, "prediction_requests"),
        (jobs.stream_export_heatmap, "export_lines"),
    ],
)
def test_a_replay_that_stops_and_resumes_on_a_grown_table_ends_like_a_fresh_one(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    out = str(tmp_path / "out")
    if job is jobs.stream_anomaly_alerts:
        fit_anomaly_model(load_materialized_series(spark, awkward_dir), out)
    half = write_tables(
        tmp_path / "half",
        **edge_case_tables() | {table: split_into_shuffled_batches(table)[0]},
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_after(patch, feeds, "write_table", calls=2)
        job(spark, half, out)
    expected = run_sql(awkward_dir, getattr(jobs_sql, job.__name__.upper()))
    assert_same_rows(job(spark, awkward_dir, out), collect_tuples(expected))


def test_a_running_stream_picks_up_new_files(spark, tmp_path):
    feed = ReadingIngest(spark, str(tmp_path / "out"))
    inbox = tmp_path / "inbox"
    write_inbox_file(
        inbox, "first", "readings", [make_reading(1), make_reading(2, site=None)]
    )
    stream = feed.start(str(inbox), every="100 milliseconds")
    try:
        stream.processAllAvailable()
        write_inbox_file(
            inbox,
            "second",
            "readings",
            [make_reading(1), make_reading(2, site=None), make_reading(3)],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert (ids(feed.table), ids(feed.quarantine)) == ([1, 3], [2])


def test_a_late_reading_unites_alerts_across_periods(
    spark, awkward_dir, tmp_path, deliver
):
    start = datetime(2021, 3, 1)
    severe = [
        make_reading(hour, time=start + HOUR * hour, volume=3300 + hour)
        for hour in range(120)
    ]
    with session_settings(spark, {PERIOD_DAYS.key: 1}):
        feed = CongestionAlerts(
            spark, str(tmp_path), read_table(spark, awkward_dir, "sites")
        )
    feed.apply(
        deliver(*severe[:96], *severe[97:], make_reading(500, "hub", start, 3500))
    )
    assert feed.result().count() == 3
    feed.apply(deliver(severe[96], make_reading(501, time=start + HOUR, volume=0)))
    united = ("A", start, start + 119 * HOUR, 120, 3419)
    assert_same_rows(feed.result(), [united, ("hub", start, start, 1, 3500)])


def test_a_correction_that_is_too_late_goes_to_the_side_output(
    spark, tmp_path, deliver
):
    feed = SiteHours(spark, str(tmp_path))
    deadline = MONDAY + 24 * HOUR
    too_late = make_reading(
        2, volume=7, received_at=deadline + timedelta(microseconds=1)
    )
    feed.apply(deliver(make_reading(1, received_at=deadline), too_late))
    assert collect_tuples(feed.result()) == [("A", MONDAY, 1, 1000.0, 1000, 0)]
    assert ids(feed.too_late) == [2]


def test_invalid_requests_are_quarantined_with_their_payload(
    spark, awkward_dir, tmp_path
):
    rule = [
        read_table(spark, awkward_dir, name)
        for name in ("base_volumes", "weather_factors")
    ]
    feed = RequestScoring(spark, str(tmp_path), *rule)
    feed.apply(
        to_dataframe(
            spark, "prediction_requests", [(1, MONDAY, "{}"), (2, MONDAY, "[]")] * 2
        )
    )
    assert ids(feed.answers, "request_id") == [1, 2]
    assert collect_tuples(feed.invalid.read()) == [(2, MONDAY, "[]")]
