"""Hourly resampling and gap filling, with an explicit row for each missing hour.

Work is partitioned into four-week blocks per site, so neither a long series nor a long gap ends
up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_first,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from roadflow.functions.clock import HOURS_PER_DAY, hour_number, hour_start
from roadflow.operators.features import LAGS, ROLLING_SIZES
from roadflow.operators.series import BLOCK_DAYS, drop_incomplete
from roadflow.schemas import READING_ID, SITE, TIME, VOLUME

HOUR = "hour_number"
HOUR_BLOCK = "_stretch"
HOURS_PER_BLOCK = BLOCK_DAYS * HOURS_PER_DAY


def _hour_block_id(hour: Column) -> Column:
    return floor(hour / HOURS_PER_BLOCK)


def with_hour_number(df: DataFrame) -> DataFrame:
    """Add ``hour_number``, the index of the hour containing each row's timestamp."""
    return df.withColumn(HOUR, hour_number(col(TIME)))


def first_reading_per_hour(readings: DataFrame) -> DataFrame:
    """Return the distinct reading count and earliest reading (latest version) per site and hour."""
    valid_df = drop_incomplete(readings, [SITE, TIME]).select(
        SITE, TIME, READING_ID, VOLUME
    )
    id_desc = bitwise_not(READING_ID)
    earliest = F.min(struct(TIME, id_desc, READING_ID, VOLUME))
    return (
        with_hour_number(valid_df.distinct())
        .groupBy(SITE, HOUR)
        .agg(
            count("*").alias("reading_count"),
            earliest[READING_ID].alias(READING_ID),
            earliest[VOLUME].alias(VOLUME),
        )
    )


def _expand_hour_blocks(hourly_df: DataFrame, lead_in: int) -> DataFrame:
    """Expand each block in a site's time range to hourly rows, with ``lead_in`` hours of lookback.

    Each block starts with a sentinel row. Sentinels and observed hours are exploded to fill the gap
    that follows them, which avoids a join with a calendar table.
    """
    hour = col(HOUR)
    first = col("_first")
    last = col("_last")
    block_start = col(HOUR_BLOCK) * HOURS_PER_BLOCK
    sentinels_df = (
        hourly_df.groupBy(SITE)
        .agg(F.min(hour).alias("_first"), F.max(hour).alias("_last"))
        .withColumn(
            HOUR_BLOCK, explode(sequence(_hour_block_id(first), _hour_block_id(last)))
        )
        .select(
            SITE,
            HOUR_BLOCK,
            greatest(first, block_start - lead_in).alias(HOUR),
            least(last, block_start + (HOURS_PER_BLOCK - 1)).alias("_end"),
        )
    )
    block_ids = sequence(_hour_block_id(hour), _hour_block_id(hour + lead_in))
    observed_df = hourly_df.withColumn(HOUR_BLOCK, explode(block_ids)).withColumn(
        "_known", hour
    )

    window = Window.partitionBy(SITE, HOUR_BLOCK).orderBy(
        HOUR, asc_nulls_first("_known")
    )
    block_end = F.max("_end").over(window)
    is_observed = hour.eqNullSafe(col("_known"))
    value_cols = [name for name in hourly_df.columns if name not in (SITE, HOUR)]
    return (
        observed_df.unionByName(sentinels_df, allowMissingColumns=True)
        .withColumns(
            {
                "_end": block_end,
                "_until": coalesce(lead(hour).over(window) - 1, block_end),
            }
        )
        .filter(col("_end").isNotNull() & (hour <= col("_until")))
        .withColumn(HOUR, explode(sequence(hour, "_until")))
        .select(
            SITE,
            HOUR_BLOCK,
            HOUR,
            hour_start(hour).alias("hour_start"),
            *[when(is_observed, col(name)).alias(name) for name in value_cols],
            (~is_observed).alias("is_gap"),
        )
    )


def fill_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Fill the gaps between each site's first and last hour, given one row per site and hour.

    Adds ``hour_start`` and ``is_gap``. Value columns are null for missing hours.
    """
    return _expand_hour_blocks(hourly_df, lead_in=0).drop(HOUR_BLOCK, HOUR)


def with_hourly_lags(
    hourly_df: DataFrame,
    column: str,
    lags: Sequence[int] = LAGS,
    sizes: Sequence[int] = ROLLING_SIZES,
) -> DataFrame:
    """Fill missing hours, then add ``lag_k`` and ``rolling_mean_n`` over the preceding n hours."""
    max_lag = max(*lags, *sizes)
    window = Window.partitionBy(SITE, HOUR_BLOCK).orderBy(HOUR)
    lagged = {k: lag(column, k).over(window) for k in range(1, max_lag + 1)}
    means = {
        f"rolling_mean_{n}": sum(lagged[k] for k in range(1, n + 1)) / n for n in sizes
    }
    return (
        _expand_hour_blocks(hourly_df, lead_in=max_lag)
        .withColumns({f"lag_{k}": lagged[k] for k in lags} | means)
        .filter(_hour_block_id(col(HOUR)) == col(HOUR_BLOCK))
        .drop(HOUR_BLOCK, HOUR)
    )


def find_gaps(df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive missing hours between a site's observed hours."""
    observed_hours = col("_covered")
    blocks_df = df.groupBy(SITE, _hour_block_id(col(HOUR)).alias(HOUR_BLOCK)).agg(
        sort_array(collect_set(HOUR)).alias("_covered")
    )
    intra_block_df = blocks_df.select(
        "*", posexplode(observed_hours).alias("_at", "before")
    ).select(SITE, "before", get(observed_hours, col("_at") + 1).alias("after"))
    next_observed = lead(array_min(observed_hours)).over(
        Window.partitionBy(SITE).orderBy(HOUR_BLOCK)
    )
    cross_block_df = blocks_df.select(
        SITE, array_max(observed_hours).alias("before"), next_observed.alias("after")
    )

    gap_start = col("before") + 1
    gap_end = col("after") - 1
    return (
        intra_block_df.unionByName(cross_block_df)
        .filter(gap_start <= gap_end)
        .select(
            SITE,
            hour_start(gap_start).alias("first_hour"),
            hour_start(gap_end).alias("last_hour"),
            (gap_end - gap_start + 1).alias("missing_hours"),
        )
    )
