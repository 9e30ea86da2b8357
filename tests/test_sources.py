"""Test text readers and writers. The malformed lines and payloads are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from roadflow.operators import stored_runs
from roadflow.plans.archives import dashboard_summary_job
from roadflow.sources import storage
from roadflow.sources.deliveries import load_table_deliveries
from roadflow.sources.requests import parse_requests
from roadflow.sources.results import read_report, write_report
from roadflow.sources.tables import read_table
from tests.sample_tables import make_archive_rows, run_documents
from tests.support import MONDAY, to_dataframe, assert_same_rows, collect_tuples


def make_export_lines_df(spark, lines):
    return to_dataframe(
        spark, "export_lines", make_archive_rows({"lines.csv": lines})
    ).coalesce(1)


def test_request_must_be_single_valid_json_object(spark):
    invalid = (False, None, None, None)
    cases = {
        " {} ": (True, 8, 2, "Clear"),
        '{"hour": -1, "day": "7", "weather": null}': (True, 23, 7, None),
        '{"hour": null, "hour": 2.5e1, "weather": "Fog", "weather": 1}': (
            True,
            1,
            2,
            None,
        ),
        '{"weather": {"a": 1, "a": 2}, "day": -6.9}': (True, 8, -6, None),
        '{"hour": {"a": 1, "a": 2}}': invalid,
        '{"hour": 1, "hour": null}': invalid,
        '{"day": 2147483648}': invalid,
        '{"hour": 1}{"hour": 2}': invalid,
        '{"hour": 1}]': invalid,
        '{"hour": 1,}': invalid,
        '{"other": NaN}': invalid,
        "{'hour': 1}": invalid,
        '"{}"': invalid,
    }
    requests_df = to_dataframe(
        spark, "prediction_requests", [(1, MONDAY, payload) for payload in cases]
    )
    parsed_df = parse_requests(requests_df).drop("request_id", "requested_at")
    assert {
        payload: tuple(fields) for payload, *fields in collect_tuples(parsed_df)
    } == cases


def test_duplicate_model_names_keep_last_entry(spark):
    payload = '{"rf": {"rmse": 1}, "dnn": {"rmse": "n/a", "mae": 4}, "rf": {"rmse": 2}}'
    documents_df = to_dataframe(
        spark, "run_documents", run_documents((1, "model_comparison", payload))
    )
    scores_df = stored_runs.extract_model_scores(documents_df).select(
        "model", "rmse", "mae"
    )
    assert_same_rows(scores_df, [("rf", 2.0, None), ("dnn", None, 4.0)])


def test_stored_runs_are_read_from_run_folders(spark, tmp_path):
    files = {
        "7/reports/dataset_summary.json": '{\n  "total_records": 12,\n  "locations": 3\n}',
        "7/models/model_comparison.json": '{"rf": {"r2": 0.12345}}',
        "8/dataset_summary.json": '{"total_records": 5',
        "drafts/dataset_summary.json": '{"total_records": 1}',
    }
    for name, text in files.items():
        (tmp_path / "runs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "runs" / name).write_text(text)
    summary_df = dashboard_summary_job(spark, str(tmp_path))
    expected = [(7, 12, 0.1235), (8, None, None)]
    assert_same_rows(summary_df.select("run_id", "total_records", "model_r2"), expected)


def test_missing_or_partially_written_report_reads_as_empty(spark, tmp_path):
    assert read_report(spark, str(tmp_path), "report", "id long").count() == 0
    assert write_report(spark.range(3), str(tmp_path), "report").count() == 3
    (tmp_path / "unfinished").mkdir()
    (tmp_path / "unfinished" / "part-0.json").write_text('{"id": 1}')
    assert read_report(spark, str(tmp_path), "unfinished", "id long").count() == 0


def test_read_report_parses_json_file_or_falls_back_to_default(spark, tmp_path):
    (tmp_path / "listed.json").write_text('[\n  {"id": 4},\n  {"id": 5}\n]')
    for name, text in {
        "alone": '{"id": 6}',
        "empty": "[]",
        "cut": '[{"id": 4}, {"id',
    }.items():
        (tmp_path / f"{name}.json").write_text(text)
    write_report(spark.range(0), str(tmp_path), "no_records")
    fallback_cases = dict.fromkeys(["absent", "empty", "cut", "no_records"], [(0,)])
    for name, expected in (
        {"listed": [(4,), (5,)], "alone": [(6,)]} | fallback_cases
    ).items():
        report_df = read_report(
            spark, str(tmp_path), name, "id long", default=spark.range(1)
        )
        assert collect_tuples(report_df) == expected


def test_write_overwrites_only_output_with_same_name(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for size in (5, 2):
        stored_df = write_report(spark.range(size), str(tmp_path), "report")
        storage.write_document(spark, str(tmp_path), "size.json", {"size": size})
    assert stored_df.count() == 2
    assert storage.read_document(spark, str(tmp_path), "size.json") == {"size": 2}
    assert storage.list_names(spark, str(tmp_path)) == [
        "notes.txt",
        "report",
        "size.json",
    ]


def test_materialize_writes_to_configured_shared_folder(spark):
    (file_uri,) = storage.materialize(spark.range(0, 1, 1, 1), "probe").inputFiles()
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert Path(file_uri.removeprefix("file:")).is_relative_to(shared_dir)


def test_local_mode_gets_shared_folder_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_work_scope_removes_only_folders_created_inside_it(spark):
    unscoped_dir = Path(
        storage.create_work_folder(spark, "outside").removeprefix("file:")
    )
    with storage.work_scope(spark):
        scoped_dir = Path(
            storage.create_work_folder(spark, "inside").removeprefix("file:")
        )
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("table", ["readings", "export_lines"])
def test_deliveries_contain_every_row_exactly_once(spark, awkward_dir, table):
    deliveries = load_table_deliveries(spark, awkward_dir, table, count=4)
    delivered_rows = [
        row for delivery in deliveries for row in collect_tuples(delivery)
    ]
    assert len(deliveries) == 4
    assert Counter(delivered_rows) == Counter(
        collect_tuples(read_table(spark, awkward_dir, table))
    )
