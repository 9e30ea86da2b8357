"""Jobs that update stored tables incrementally, handling late-arriving data and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadflow.functions.exact import mean_from_fixed_point, fixed_point_sum
from roadflow.operators.upserts import append_new, upsert_latest, split_by_key_presence
from roadflow.schemas import (
    READING_ID,
    READINGS_SCHEMA,
    SITE,
    TIME,
    VOLUME,
    select_fields,
)
from roadflow.sources.deliveries import DEFAULT_DELIVERIES, load_table_deliveries
from roadflow.sources.results import resolve_output_folder
from roadflow.sources.storage import child
from roadflow.sources.stored_table import Rollup, StoredTable

KEY = (SITE, TIME)


class CurrentReadings:
    """Table of the latest reading per site and timestamp, with a quarantine for null keys."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, child(folder, "current_readings"), READINGS_SCHEMA, TIME, KEY
        )
        self.quarantine = StoredTable(
            spark, child(folder, "keyless_readings"), READINGS_SCHEMA, "received_at"
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch. This is idempotent, and batches may arrive out of order."""
        valid_df, null_key_df = split_by_key_presence(batch_df)
        append_new(self.quarantine, null_key_df, READING_ID)
        upsert_latest(self.table, valid_df)


class SiteReport:
    """Per-site report on the current readings, updated incrementally without a full scan.

    A maximum cannot be retracted when a reading is corrected, so partial aggregates are stored per
    site and day. Each batch recomputes the affected aggregates, then rolls up the affected sites.
    """

    MEANS = {"avg_traffic": VOLUME, "avg_speed": "avg_speed_kmh"}

    def __init__(self, spark: SparkSession, folder: str):
        schema = select_fields(
            READINGS_SCHEMA,
            READING_ID,
            SITE,
            TIME,
            *self.MEANS.values(),
            "incident_flag",
        )
        self.readings = StoredTable(
            spark, child(folder, "counted_readings"), schema, TIME, KEY
        )
        site_key = {SITE: col(SITE)}
        day_key = {"day": col(TIME).cast("date")}
        self.totals = Rollup(
            self.readings,
            child(folder, "site_totals"),
            site_key | day_key,
            self._daily_totals(),
            "day",
        )
        self.report = Rollup(
            self.totals, child(folder, "site_report"), site_key, self._added_up()
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Update the report from a batch. Rows for sites absent from the batch are unchanged."""
        valid_df, _ = split_by_key_presence(batch_df)
        scope = upsert_latest(self.readings, valid_df)
        self.totals.refresh(valid_df, scope)
        self.report.refresh(valid_df, scope)

    def _daily_totals(self) -> list[Column]:
        return [
            *[
                fixed_point_sum(col(name)).alias(f"{name}_units")
                for name in self.MEANS.values()
            ],
            *[count(name).alias(f"{name}_count") for name in self.MEANS.values()],
            F.max(VOLUME).alias("max_traffic"),
            F.sum("incident_flag").alias("total_incidents"),
            count("*").alias("records"),
        ]

    def _added_up(self) -> list[Column]:
        avg_traffic, avg_speed = (
            mean_from_fixed_point(
                F.sum(f"{name}_units"), F.sum(f"{name}_count"), 1
            ).alias(alias)
            for alias, name in self.MEANS.items()
        )
        return [
            avg_traffic,
            F.max("max_traffic").alias("max_traffic"),
            avg_speed,
            F.sum("total_incidents").alias("total_incidents"),
            F.sum("records").alias("records"),
        ]


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Upsert readings in batches into a table with one current row per site and timestamp.

    A reading replaces the stored row only if its id is higher, so one that arrives after its
    correction is ignored. Readings with a null site or timestamp are quarantined.
    """
    current_readings = CurrentReadings(spark, resolve_output_folder(spark, output_dir))
    for batch_df in load_table_deliveries(spark, data_dir, "readings", deliveries):
        current_readings.apply(batch_df)
    return current_readings.table.read(seldom_replaced=True)


def incremental_location_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Update the per-site report after each batch, retracting superseded readings."""
    site_report = SiteReport(spark, resolve_output_folder(spark, output_dir))
    for batch_df in load_table_deliveries(spark, data_dir, "readings", deliveries):
        site_report.apply(batch_df)
    return site_report.report.read()
