"""Streaming jobs that generate alerts from live readings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval

from roadflow.functions.clock import epoch_day
from roadflow.functions.traffic import SEVERE_LOAD
from roadflow.operators import anomalies, enrich
from roadflow.operators.series import drop_incomplete
from roadflow.operators.spells import MAX_STEP_MINUTES, find_episodes
from roadflow.operators.upserts import append_new
from roadflow.schemas import (
    TIMESTAMP_NTZ,
    DOUBLE,
    INT,
    LONG,
    READING_ID,
    READINGS_SCHEMA,
    SITE,
    STRING,
    TIME,
    VOLUME,
    build_schema,
    select_fields,
)
from roadflow.sources.results import write_table
from roadflow.sources.storage import cached, child, is_write_complete
from roadflow.sources.stored_table import ALL_DAYS, Scope, StoredTable
from roadflow.streaming.feed import InboxStream

CONGESTION_ALERTS_SCHEMA = build_schema(
    location_id=STRING,
    start_time=TIMESTAMP_NTZ,
    end_time=TIMESTAMP_NTZ,
    records=LONG,
    peak_volume=INT,
)
ANOMALY_ALERTS_SCHEMA = build_schema(
    reading_id=LONG,
    location_id=STRING,
    datetime=TIMESTAMP_NTZ,
    score=DOUBLE,
    threshold=DOUBLE,
)
START, END = "start_time", "end_time"
NORMS = "volume_norms"
THRESHOLDS = "anomaly_thresholds"


class CongestionAlerts(InboxStream):
    """Maintains one alert per severe congestion episode. Late data can extend or merge alerts."""

    def __init__(self, spark: SparkSession, folder: str, sites: DataFrame):
        super().__init__(spark, folder)
        self.roads = sites.select(SITE, "lanes")
        severe_schema = select_fields(READINGS_SCHEMA, SITE, TIME, READING_ID, VOLUME)
        self.severe = StoredTable(
            spark, child(folder, "severe_readings"), severe_schema, TIME
        )
        self.alerts = StoredTable(
            spark,
            child(folder, "congestion_alerts"),
            CONGESTION_ALERTS_SCHEMA,
            END,
            keys=(SITE, END),
        )

    def apply(self, batch: DataFrame) -> None:
        valid_df = drop_incomplete(batch, [SITE, TIME, VOLUME])
        enriched_df = enrich.with_utilisation(enrich.with_sites(valid_df, self.roads))
        severe_df = enriched_df.filter(col("load") > SEVERE_LOAD).select(
            *self.severe.schema.names
        )
        with cached(severe_df):
            if append_new(self.severe, severe_df, READING_ID):
                self._redo_alerts(severe_df)

    def _redo_alerts(self, batch: DataFrame) -> None:
        """Recompute alerts within ``MAX_STEP_MINUTES`` of each site's time range in the batch."""
        scope = Scope.of(batch, TIME, SITE)
        max_gap = make_dt_interval(mins=lit(MAX_STEP_MINUTES))
        batch_ranges = batch.groupBy(SITE).agg(
            F.min(TIME).alias("_from"), F.max(TIME).alias("_to")
        )
        is_affected = (col(END) >= col("_from") - max_gap) & (
            col(START) <= col("_to") + max_gap
        )
        candidates = self.alerts.read(
            replace(scope, days=range(scope.days[0] - 1, ALL_DAYS.stop))
        )
        with cached(
            candidates.join(batch_ranges, SITE).filter(is_affected).drop("_from", "_to")
        ) as affected_alerts:
            recompute_ranges = (
                batch_ranges.union(affected_alerts.select(SITE, START, END))
                .groupBy(SITE)
                .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
            )
            first_day, last_day = recompute_ranges.agg(
                epoch_day(F.min("_from")), epoch_day(F.max("_to"))
            ).first()
            readings_by_time = (
                self.severe.read(replace(scope, days=range(first_day, last_day + 1)))
                .join(recompute_ranges, SITE)
                .filter(col(TIME).between(col("_from"), col("_to")))
                .groupBy(SITE, TIME)
                .agg(count("*").alias("readings"), F.max(VOLUME).alias(VOLUME))
            )
            episodes = find_episodes(
                readings_by_time, lit(True), {"records": F.sum("readings")}
            )
            with cached(episodes.select(*CONGESTION_ALERTS_SCHEMA.names)) as alerts:
                superseded = affected_alerts.join(alerts, self.alerts.keys, "anti")
                self.alerts.append(
                    alerts.subtract(affected_alerts), withdrawn=superseded
                )

    def result(self) -> DataFrame:
        return self.alerts.read()


def has_anomaly_model(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a complete model written by ``fit_anomaly_model``."""
    return all(
        is_write_complete(spark, child(folder, name)) for name in (NORMS, THRESHOLDS)
    )


def fit_anomaly_model(series: DataFrame, folder: str) -> None:
    """Fit and save each site's baseline volumes and alert threshold from historical readings."""
    norms = write_table(anomalies.fit_volume_norms(series), folder, NORMS)
    scored_df = anomalies.with_norm_scores(series, norms)
    write_table(anomalies.fit_thresholds(scored_df, discrete=True), folder, THRESHOLDS)


class AnomalyAlerts(InboxStream):
    """Emits one alert for each reading flagged as anomalous by the model saved in the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.norms = spark.read.parquet(child(folder, NORMS))
        self.thresholds = spark.read.parquet(child(folder, THRESHOLDS))
        self.alerts = StoredTable(
            spark, child(folder, "anomaly_alerts"), ANOMALY_ALERTS_SCHEMA, TIME
        )

    def apply(self, batch: DataFrame) -> None:
        valid_df = drop_incomplete(batch, [SITE, TIME, VOLUME])
        scored_df = anomalies.with_norm_scores(valid_df, self.norms)
        flagged_df = anomalies.with_flags(scored_df, self.thresholds)
        # Cache because append_new reads its input twice and scoring may shuffle the whole batch.
        with cached(
            flagged_df.filter("is_anomaly").select(*ANOMALY_ALERTS_SCHEMA.names)
        ) as alerts:
            append_new(self.alerts, alerts, READING_ID)

    def result(self) -> DataFrame:
        return self.alerts.read()
