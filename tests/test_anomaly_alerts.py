"""Tests for the per-batch processing cost of the anomaly alert stream."""

from roadflow.streaming.alerts import AnomalyAlerts, fit_anomaly_model
from tests.support import (
    to_dataframe,
    make_hourly_readings,
    make_reading,
    collect_tuples,
)


def test_batch_is_scored_only_once(spark, tmp_path):
    fit_anomaly_model(
        to_dataframe(spark, "readings", make_hourly_readings(72)), str(tmp_path)
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    micro_batch = to_dataframe(
        spark,
        "readings",
        [make_reading(100, volume=90_000), make_reading(101, volume=504)],
    )
    alerts = AnomalyAlerts(spark, str(tmp_path))
    alerts.apply(micro_batch.mapInArrow(count_rows, micro_batch.schema))
    assert collect_tuples(alerts.result().select("reading_id")) == [(100,)]
    assert rows_read.value == 2
