"""Feature engineering: lags, rolling means, input sequences, feature vectors and random splits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    weekday,
    when,
    xxhash64,
)

from roadflow.functions.clock import cyclical_hour_encoding
from roadflow.operators.scaling import scaled, with_ranges
from roadflow.operators.series import (
    BLOCK,
    SPLIT,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    drop_incomplete,
    lag_rows,
    split_materialized_series,
    to_blocked_series,
    with_blocks,
    with_lag_columns,
)
from roadflow.schemas import READING_ID, SITE, TIME, VOLUME
from roadflow.sources.storage import materialize

LAGS = (1, 2, 3, 6, 12, 24)
ROLLING_SIZES = (3, 6, 12)
SEQUENCE_LENGTH = 24
SEED = 42

# Features for the lag forest and dense network, and per-timestep features for the recurrent network.
FORECAST_WEATHER = ("temp_celsius", "rain_1h", "clouds_all")
FORECAST_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(f"rolling_mean_{size}" for size in ROLLING_SIZES),
    "hour_sin",
    "hour_cos",
    "day_of_week",
    *FORECAST_WEATHER,
)
SEQUENCE_FEATURES = (VOLUME, "hour_sin", "hour_cos", "temp_celsius", "rain_1h")

# Measurement columns used by sequences and the autoencoder, and their names after scaling.
MEASUREMENTS = (VOLUME, "temp_celsius", "rain_1h")
SCALED_MEASUREMENTS = ("scaled_volume", "scaled_temp", "scaled_rain")

RANDOM_BUCKETS = 1_000_000


def lag_columns(column: str = VOLUME, lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Return a ``lag_k`` expression for each k in ``lags``, giving the value k rows earlier."""
    return {f"lag_{lag}": lag_rows(column, lag) for lag in lags}


def rolling_mean(column: str, size: int, include_current: bool = True) -> Column:
    """Return a rolling mean for ``with_lag_columns``, null until ``size`` rows are available."""
    min_lag = 0 if include_current else 1
    return (
        sum((lag_rows(column, min_lag + offset) for offset in range(size)), lit(0.0))
        / size
    )


def with_lags(
    series: DataFrame, column: str = VOLUME, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``lag_k`` for each k. Lags are measured in rows, not hours, so they span gaps."""
    return with_lag_columns(series, max(lags), lag_columns(column, lags))


def with_rolling_means(
    series: DataFrame, column: str = VOLUME, sizes: Sequence[int] = ROLLING_SIZES
) -> DataFrame:
    """Add ``rolling_mean_n`` (including the current row) and ``prior_mean_n`` (excluding it).

    Only ``prior_mean_n`` avoids target leakage when predicting the same column.
    """
    rolling = {f"rolling_mean_{n}": rolling_mean(column, n) for n in sizes}
    prior = {
        f"prior_mean_{n}": rolling_mean(column, n, include_current=False) for n in sizes
    }
    return with_lag_columns(series, max(sizes), rolling | prior)


def with_cyclic_hour(rows: DataFrame, time: str = TIME) -> DataFrame:
    """Add ``hour_sin`` and ``hour_cos``."""
    encoders = {"hour_sin": math.sin, "hour_cos": math.cos}
    return rows.withColumns(
        {name: cyclical_hour_encoding(col(time), fn) for name, fn in encoders.items()}
    )


def to_sequences(
    series: DataFrame,
    columns: Sequence[str] = SEQUENCE_FEATURES,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Build one sample per row with ``length`` preceding rows, after the last shuffle.

    ``history`` holds their ``columns``, oldest first. ``target`` is the current row's ``columns[0]``.
    """
    step = array(*[col(name).cast("double") for name in columns]).alias("_step")
    steps_df = with_blocks(series).select(
        SITE, BLOCK, TIME, step, col(columns[0]).alias("target")
    )
    history = array(*[lag_rows("_step", lag) for lag in range(length, 0, -1)])
    samples_df = with_lag_columns(steps_df, length, {"history": history})
    return samples_df.filter(col("history")[0].isNotNull()).select(
        SITE, TIME, "history", "target"
    )


def with_scaled_measurements(
    rows: DataFrame, ranges: DataFrame, how: str = "left"
) -> DataFrame:
    """Add volume, temperature and rain scaled by each site's ranges, where available."""
    scaled_cols = [
        scaled(name).alias(alias)
        for name, alias in zip(MEASUREMENTS, SCALED_MEASUREMENTS)
    ]
    return with_ranges(rows, ranges, how).select(*rows.columns, *scaled_cols)


def select_features(
    rows: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str] = (),
    fill_value: float = 0.0,
) -> DataFrame:
    """Select features in order as doubles, using ``fill_value`` for missing columns."""
    values = (
        col(name) if name in rows.columns else lit(fill_value) for name in features
    )
    return rows.select(
        *keep_cols, *[v.cast("double").alias(n) for v, n in zip(values, features)]
    )


def feature_array(features: Sequence[str]) -> Column:
    """Assemble features in order into an array of doubles, replacing nulls with NaN."""
    return array(
        *[coalesce(col(name).cast("double"), lit(math.nan)) for name in features]
    )


def split_by_hash(
    rows: DataFrame,
    key: str = READING_ID,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/test ``split`` column based on a seeded hash of the key.

    Unlike ``randomSplit``, this keeps duplicates in the same split and is independent of partitioning.
    """
    bucket = pmod(xxhash64(lit(seed), key), RANDOM_BUCKETS)
    return rows.withColumn(
        SPLIT, when(bucket < train_fraction * RANDOM_BUCKETS, TRAIN).otherwise(TEST)
    )


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Build the 15 forecasting features, label, split and ``n_train`` for each complete series row.

    Rolling means exclude the current row to avoid target leakage. Rows with missing weather
    are dropped only after they have served as lags for later rows.
    """
    series = to_blocked_series(readings, optional=FORECAST_WEATHER)
    lag_features = lag_columns() | {
        f"rolling_mean_{n}": rolling_mean(VOLUME, n, include_current=False)
        for n in ROLLING_SIZES
    }
    features_df = (
        with_lag_columns(series, max(*LAGS, *ROLLING_SIZES), lag_features)
        .transform(with_cyclic_hour)
        .withColumn("day_of_week", weekday(TIME))
        .transform(drop_incomplete, FORECAST_FEATURES)
    )
    split_df = split_materialized_series(
        materialize(features_df.drop(BLOCK), "features")
    )
    return split_df.select(SITE, TIME, *FORECAST_FEATURES, VOLUME, SPLIT, "n_train")
