"""Streaming job entry points. Each returns its main output table once all input is processed.

With ``inbox``, a job processes the files in that directory, and ``every`` keeps it running at that
trigger interval. Without ``inbox``, it replays its input table through the same stream in several
deliveries. Repeated replays into the same output directory add only new messages.
"""

from pyspark.sql import DataFrame, SparkSession

from roadflow.plans.inputs import load_materialized_series
from roadflow.sources.results import resolve_output_folder
from roadflow.sources.tables import read_table
from roadflow.streaming import alerts
from roadflow.streaming.feed import InboxStream
from roadflow.streaming.heatmap import ExportHeatmap
from roadflow.streaming.readings import ForecastInputs, ReadingIngest, SiteHours
from roadflow.streaming.requests import RequestScoring


def _run(
    stream: InboxStream, data_dir: str, inbox: str | None, every: str | None
) -> DataFrame:
    if inbox is None:
        return stream.replay(read_table(stream.spark, data_dir, stream.source))
    stream.start(inbox, every).awaitTermination()
    return stream.result()


def stream_ingest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest live readings into a stored table exactly once, quarantining rows with null keys."""
    return _run(
        ReadingIngest(spark, resolve_output_folder(spark, output_dir)),
        data_dir,
        inbox,
        every,
    )


def stream_site_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate live readings by site and clock hour, quarantining those over 24 hours late."""
    return _run(
        SiteHours(spark, resolve_output_folder(spark, output_dir)),
        data_dir,
        inbox,
        every,
    )


def stream_forecast_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the lag and rolling mean features for each site's next forecast."""
    return _run(
        ForecastInputs(spark, resolve_output_folder(spark, output_dir)),
        data_dir,
        inbox,
        every,
    )


def stream_congestion_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize severe congestion readings into alerts, extending each while congestion lasts.

    A reading is severe above 90% of capacity. Severe readings at most an hour apart share an alert.
    Later corrections never retract an alert.
    """
    sites_df = read_table(spark, data_dir, "sites")
    stream = alerts.CongestionAlerts(
        spark, resolve_output_folder(spark, output_dir), sites_df
    )
    return _run(stream, data_dir, inbox, every)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert for each live reading that deviates too far from its site's baseline volume.

    Baselines and thresholds are fitted to the readings table on the first run and reused afterwards.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not alerts.has_anomaly_model(spark, folder):
        alerts.fit_anomaly_model(load_materialized_series(spark, data_dir), folder)
    return _run(alerts.AnomalyAlerts(spark, folder), data_dir, inbox, every)


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming forecast request once and maintain a daily rollup of the results."""
    profile_tables = [
        read_table(spark, data_dir, name)
        for name in ("base_volumes", "weather_factors")
    ]
    stream = RequestScoring(
        spark, resolve_output_folder(spark, output_dir), *profile_tables
    )
    return _run(stream, data_dir, inbox, every)


def stream_export_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the congestion heatmap as CSV export files arrive."""
    return _run(
        ExportHeatmap(spark, resolve_output_folder(spark, output_dir)),
        data_dir,
        inbox,
        every,
    )
