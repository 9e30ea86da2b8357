"""Test the current readings table after the last delivery has been upserted."""

from roadflow.jobs import incremental
from roadflow.sources.stored_table import StoredTable
from tests.support import (
    HOUR,
    MONDAY,
    assert_same_rows,
    make_hourly_readings,
    make_reading,
    record_calls,
    write_tables,
)


def test_upsert_deduplicates_only_corrected_readings(spark, tmp_path, monkeypatch):
    dedup_calls = record_calls(monkeypatch, StoredTable, "_latest")
    readings = [
        *make_hourly_readings(50),
        make_reading(50, received_at=MONDAY + 60 * HOUR),
    ]
    current_df = incremental.upsert_readings(
        spark, write_tables(tmp_path, readings=readings)
    )
    assert_same_rows(
        current_df.select("reading_id"), [(reading_id,) for reading_id in range(1, 51)]
    )
    assert_same_rows(dedup_calls[-1][1].select("reading_id"), [(0,), (50,)])
