"""Streams that ingest live readings, aggregate them by hour and maintain forecast features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    make_dt_interval,
    sort_array,
    struct,
)

from roadflow.functions.clock import hour_number, hour_start
from roadflow.operators.features import LAGS, ROLLING_SIZES
from roadflow.operators.series import drop_incomplete, latest_rows, latest_versions
from roadflow.operators.upserts import append_new, upsert_latest, split_by_key_presence
from roadflow.schemas import (
    READING_ID,
    READINGS_SCHEMA,
    SITE,
    TIME,
    VOLUME,
    select_fields,
)
from roadflow.sources.storage import child, create_empty_df
from roadflow.sources.stored_table import Rollup, Scope, StoredTable
from roadflow.streaming.feed import InboxStream

ALLOWED_LATENESS_HOURS = 24


class ReadingIngest(InboxStream):
    """Stores each message once, including corrections, and quarantines rows with null keys."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, child(folder, "ingested_readings"), READINGS_SCHEMA, "received_at"
        )
        self.quarantine = StoredTable(
            spark, child(folder, "ingest_quarantine"), READINGS_SCHEMA, "received_at"
        )

    def apply(self, batch_df: DataFrame) -> None:
        valid_df, missing_key_df = split_by_key_presence(batch_df)
        append_new(self.quarantine, missing_key_df, READING_ID)
        append_new(self.table, valid_df, READING_ID)

    def result(self) -> DataFrame:
        return self.table.read()


def _build_hourly_rollup(readings: StoredTable, folder: str) -> Rollup:
    group_keys = {SITE: col(SITE), "hour_start": hour_start(hour_number(col(TIME)))}
    aggregations = [
        count("*").alias("records"),
        avg(VOLUME).alias("avg_traffic"),
        F.max(VOLUME).alias("max_traffic"),
        count_if(col("incident_flag") == 1).alias("incidents"),
    ]
    return Rollup(readings, folder, group_keys, aggregations, "hour_start")


class SiteHours(InboxStream):
    """Aggregates the latest on-time version of each reading by site and clock hour.

    Lateness is based on each reading's own arrival time. A watermark would make it depend on the
    contents of earlier micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay_hours: int = ALLOWED_LATENESS_HOURS,
    ):
        super().__init__(spark, folder)
        self.delay_hours = delay_hours
        on_time_schema = select_fields(
            READINGS_SCHEMA, READING_ID, SITE, TIME, VOLUME, "incident_flag"
        )
        self.timely = StoredTable(
            spark,
            child(folder, "timely_readings"),
            on_time_schema,
            TIME,
            keys=(SITE, TIME),
        )
        self.too_late = StoredTable(
            spark, child(folder, "late_readings"), READINGS_SCHEMA, "received_at"
        )
        self.hours = _build_hourly_rollup(self.timely, child(folder, "site_hours"))

    def apply(self, batch_df: DataFrame) -> None:
        valid_df, _ = split_by_key_presence(batch_df)
        deadline = col(TIME) + make_dt_interval(hours=lit(self.delay_hours))
        is_late = col("received_at") > deadline
        append_new(self.too_late, valid_df.filter(is_late), READING_ID)
        on_time_df = valid_df.filter(~is_late)
        self.hours.refresh(on_time_df, upsert_latest(self.timely, on_time_df))

    def result(self) -> DataFrame:
        return self.hours.read()


def _build_next_features(versions_df: DataFrame) -> DataFrame:
    """Build the features for each site's next reading, keeping their source rows in ``recent``."""
    recent_readings = sort_array(
        collect_list(struct(TIME, READING_ID, VOLUME)), asc=False
    )

    def lag(offset: int) -> Column:
        return get("recent", offset - 1)[VOLUME]

    def rolling_mean(size: int) -> Column:
        return sum((lag(offset) for offset in range(1, size + 1)), lit(0.0)) / size

    return (
        latest_rows(latest_versions(versions_df), max(*LAGS, *ROLLING_SIZES))
        .groupBy(SITE)
        .agg(recent_readings.alias("recent"))
        .select(
            SITE,
            col("recent")[0][TIME].alias("last_datetime"),
            *[lag(offset).alias(f"lag_{offset}") for offset in LAGS],
            *[
                rolling_mean(size).alias(f"rolling_mean_{size}")
                for size in ROLLING_SIZES
            ],
            "recent",
        )
    )


class ForecastInputs(InboxStream):
    """Maintains each site's latest lag and rolling mean features.

    Rows are inserted or updated but never deleted, so a row that falls outside a site's latest 24
    cannot re-enter that window. Only those 24 rows need to be retained as state.
    """

    VERSIONS = select_fields(READINGS_SCHEMA, SITE, TIME, READING_ID, VOLUME)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = _build_next_features(create_empty_df(spark, self.VERSIONS)).schema
        self.table = StoredTable(
            spark, child(folder, "forecast_inputs"), schema, keys=[SITE]
        )

    def apply(self, batch_df: DataFrame) -> None:
        incoming_df = drop_incomplete(batch_df, self.VERSIONS.names).select(
            *self.VERSIONS.names
        )
        if scope := Scope.of(incoming_df, TIME, SITE):
            existing_df = self.table.read(scope).join(
                incoming_df.select(SITE), SITE, "left_semi"
            )
            updated_df = _build_next_features(
                existing_df.select(SITE, inline("recent")).unionByName(incoming_df)
            )
            self.table.append(updated_df.subtract(existing_df))

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")
