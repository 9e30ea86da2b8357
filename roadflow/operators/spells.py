"""Gaps-and-islands detection of episodes in a site's readings, such as periods of congestion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    make_dt_interval,
    when,
)

from roadflow.operators.series import BLOCK, block_window, with_blocks
from roadflow.schemas import SITE, TIME, VOLUME

MAX_STEP_MINUTES = 60


def _continues_episode(
    window: WindowSpec, start: str, end: str, max_gap_minutes: int
) -> Column:
    """Check whether the current and previous rows are both active and within the maximum gap."""
    max_gap = make_dt_interval(mins=lit(max_gap_minutes))
    within_gap = col(start) <= lag(end).over(window) + max_gap
    return coalesce(
        col("_active") & lag("_active").over(window) & within_gap, lit(False)
    )


def _find_block_runs(
    df: DataFrame,
    is_active: Column,
    aggregates: Mapping[str, Column],
    max_gap_minutes: int,
) -> DataFrame:
    """Aggregate each block's active runs, keeping its first and last rows even if inactive."""
    window = block_window()
    flags = {
        "_opens": ~_continues_episode(window, TIME, TIME, max_gap_minutes),
        "_first": lag(TIME).over(window).isNull(),
        "_last": lead(TIME).over(window).isNull(),
    }
    is_boundary = col("_first") | col("_last")
    return (
        with_blocks(df)
        .withColumn("_active", coalesce(is_active, lit(False)))
        .withColumns(flags)
        .withColumn("_run", count_if("_opens").over(window))
        .filter(col("_active") | is_boundary)
        .groupBy(SITE, BLOCK, "_run", "_active")
        .agg(
            bool_or("_first").alias("_first"),
            bool_or(is_boundary).alias("_edge"),
            F.min(TIME).alias("start_time"),
            F.max(TIME).alias("end_time"),
            F.max(VOLUME).alias("peak_volume"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )


def find_episodes(
    df: DataFrame,
    is_active: Column,
    aggregates: Mapping[str, Column],
    max_gap_minutes: int = MAX_STEP_MINUTES,
) -> DataFrame:
    """Return one row per maximal run of consecutive active rows at most ``max_gap_minutes`` apart.

    Each episode has ``start_time``, ``end_time``, ``peak_volume`` and the ``aggregates``, which
    must be sums or counts. Runs are detected within time blocks. Only the first and last run of
    each block are then partitioned by site and merged across block boundaries.
    """
    runs = _find_block_runs(df, is_active, aggregates, max_gap_minutes)
    window = Window.partitionBy(SITE, "_inside").orderBy("start_time")
    should_merge = col("_first") & _continues_episode(
        window, "start_time", "end_time", max_gap_minutes
    )
    return (
        runs.withColumn("_inside", when(~col("_edge"), col(BLOCK)))
        .withColumn("_opens", ~should_merge)
        .withColumn("_spell", count_if("_opens").over(window))
        .filter("_active")
        .groupBy(SITE, "_inside", "_spell")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.max("peak_volume").alias("peak_volume"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
        .drop("_inside", "_spell")
    )
