"""Traffic reports over any DataFrame that has the dataset's columns.

Each report is a single aggregation with partial aggregation before the shuffle. Means use exact
arithmetic. Rankings and bands use the rounded mean so they are consistent with the reported values.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
)

from roadflow.functions.clock import day_name
from roadflow.functions.exact import WIDE_INTEGER, rounded_mean, rounded_ratio
from roadflow.operators.enrich import with_volume_band
from roadflow.operators.series import drop_incomplete
from roadflow.schemas import SITE, VOLUME

UNKNOWN_DAY = "?"
SLOT = ("day_of_week", "hour")


def _mean_volume(places: int = 1) -> Column:
    return rounded_mean(VOLUME, places).alias("avg_traffic")


def _mean_speed() -> Column:
    return rounded_mean("avg_speed_kmh", 1).alias("avg_speed")


def _day_name() -> Column:
    return day_name(col("day_of_week"), UNKNOWN_DAY).alias("day_name")


def dataset_summary(df: DataFrame, num_columns: int) -> DataFrame:
    """Return a single row with the record, distinct site, distinct year and column counts."""
    site_years = df.groupBy(SITE, "year").count()
    return site_years.agg(
        coalesce(F.sum("count"), lit(0)).alias("total_records"),
        count_distinct(SITE).alias("locations"),
        count_distinct("year").alias("years"),
        lit(num_columns).alias("features"),
    )


def hourly_report(df: DataFrame) -> DataFrame:
    """Aggregate volume, speed and occupancy by hour of day."""
    report = df.groupBy("hour").agg(
        _mean_volume(),
        _mean_speed(),
        rounded_mean("occupancy_pct", 1).alias("avg_occ"),
        F.max(VOLUME).alias("max_traffic"),
        count("*").alias("records"),
    )
    return report.orderBy(asc_nulls_last("hour"))


def site_aggregates() -> list[Column]:
    """Return the aggregate expressions for the site report."""
    return [
        _mean_volume(),
        F.max(VOLUME).alias("max_traffic"),
        _mean_speed(),
        rounded_mean("occupancy_pct", 1).alias("avg_occupancy"),
        F.sum("incident_flag").alias("total_incidents"),
        count("*").alias("records"),
    ]


def site_report(df: DataFrame) -> DataFrame:
    """Aggregate volume, speed, occupancy and incidents by site, highest mean volume first."""
    keys = (SITE, "location_name")
    return _order_by_traffic_desc(df.groupBy(*keys).agg(*site_aggregates()), keys)


def weather_report(df: DataFrame) -> DataFrame:
    """Aggregate volume and speed by weather category, highest mean volume first."""
    aggregates = (_mean_volume(), _mean_speed(), count("*").alias("occurrences"))
    return _order_by_traffic_desc(
        df.groupBy("weather_main").agg(*aggregates), ["weather_main"]
    )


def _order_by_traffic_desc(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    return report.orderBy(desc_nulls_last("avg_traffic"), *map(asc_nulls_last, keys))


def heatmap_cells(df: DataFrame) -> DataFrame:
    """Compute volume, occupancy and band by weekday and hour, unsorted to support streaming."""
    cells = df.groupBy(*SLOT).agg(
        _mean_volume(places=0),
        rounded_mean("occupancy_pct", 1).alias("avg_occ"),
        count("*").alias("records"),
    )
    return with_volume_band(cells.select("*", _day_name()), "avg_traffic")


def heatmap_report(df: DataFrame) -> DataFrame:
    """Return the congestion heatmap, sorted by day of week (Monday first) and hour."""
    return heatmap_cells(df).drop("records").orderBy(*map(asc_nulls_last, SLOT))


def volume_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum and count volumes per group, excluding rows with a null ``hour`` or volume."""
    valid_df = drop_incomplete(df, ["hour", VOLUME])
    return valid_df.groupBy(*keys).agg(
        F.sum(VOLUME).alias("total"), count("*").alias("records")
    )


def means_from_totals(
    totals: DataFrame, keys: Sequence[str], places: int = 1
) -> DataFrame:
    """Compute rounded mean volumes from ``volume_totals`` at the same or a coarser grain."""
    record_count = F.sum("records")
    mean = rounded_ratio(F.sum("total").cast(WIDE_INTEGER), record_count, places)
    return totals.groupBy(*keys).agg(
        mean.alias("avg_traffic"), record_count.alias("records")
    )


def mean_volumes(df: DataFrame, keys: Sequence[str], places: int = 1) -> DataFrame:
    """Compute the rounded mean and count of volumes per group where ``hour`` is not null."""
    return means_from_totals(volume_totals(df, keys), keys, places)


def busiest_slots(slots: DataFrame, per: str) -> DataFrame:
    """Return the highest-mean slot per group (at most 168 slots each); ties go to the earliest."""
    window = Window.partitionBy(per).orderBy(desc("avg_traffic"), *SLOT)
    ranked = slots.withColumn("_place", row_number().over(window))
    return ranked.filter(col("_place") == 1).drop("_place")


def peak_report(df: DataFrame, places: int = 1) -> DataFrame:
    """Return the peak hour for each day of the week, Monday first."""
    peaks = busiest_slots(mean_volumes(df, SLOT, places), per="day_of_week")
    return peaks.select(*SLOT, "avg_traffic", _day_name()).orderBy(
        asc_nulls_last("day_of_week")
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Union reports by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def kpi_report(summary: DataFrame, hourly: DataFrame, peaks: DataFrame) -> DataFrame:
    """Build the dashboard KPI row from the dataset summary and the hourly and peak reports.

    ``overall_avg`` weights each hour of the day equally. The reports are unioned and aggregated
    globally, so the result has one row even when some inputs are empty.
    """
    peak = struct(
        col("avg_traffic").alias("volume"),
        (-col("day_of_week")).alias("earliness"),
        "hour",
        "day_name",
    )
    reports = (
        summary.select("total_records", "locations"),
        hourly.select("avg_traffic"),
        peaks.select(peak.alias("peak")),
    )
    max_peak = F.max("peak")
    return union_reports(reports).agg(
        coalesce(F.max("total_records"), lit(0)).alias("total_records"),
        coalesce(F.max("locations"), lit(0)).alias("locations"),
        rounded_mean("avg_traffic", 0).alias("overall_avg"),
        max_peak["hour"].alias("peak_hour"),
        max_peak["day_name"].alias("peak_day"),
        max_peak["volume"].alias("peak_volume"),
    )
