"""Feature engineering queries. Time series use the latest reading per site and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from roadflow.models.volume_forest import CATEGORY_FEATURES, FEATURES
from roadflow.operators import features
from roadflow.operators.categories import index_categories, save_indexes, with_indexes
from roadflow.operators.enrich import with_season
from roadflow.operators.joins import join_lookup
from roadflow.operators.ranking import POSITION
from roadflow.operators.scaling import fit_ranges, unscaled, with_ranges
from roadflow.operators.series import (
    BLOCK,
    SPLIT,
    TEST,
    TRAIN,
    drop_incomplete,
    split_by_time,
)
from roadflow.plans.inputs import (
    load_enriched_readings,
    load_blocked_series,
    load_readings_with_weather,
)
from roadflow.schemas import READING_ID, SITE, TIME, VOLUME
from roadflow.sources.storage import materialize, create_work_folder
from roadflow.sources.tables import read_table

REQUESTED_FEATURES = (VOLUME, "temp_celsius", "rain_1h", "visibility_km")


def complete_feature_rows(
    spark: SparkSession, data_dir: str, requested: Sequence[str] = REQUESTED_FEATURES
) -> DataFrame:
    """Select the requested features and drop incomplete rows. Missing columns are zero-filled."""
    readings = read_table(spark, data_dir, "readings", infer=True)
    return drop_incomplete(
        features.select_features(readings, requested, [READING_ID]), requested
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add volume lags of 1, 2, 3, 6, 12 and 24 rows to each site's series."""
    return features.with_lags(load_blocked_series(spark, data_dir)).drop(BLOCK)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling mean volumes over 3, 6 and 12 rows, including and excluding the current row."""
    return features.with_rolling_means(load_blocked_series(spark, data_dir)).drop(BLOCK)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 24-row sliding windows of volume, hour and weather, with the next volume as target."""
    series = load_blocked_series(spark, data_dir, required=features.MEASUREMENTS)
    return features.to_sequences(features.with_cyclic_hour(series))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series chronologically into 80% train and 20% test, excluding lag warm-up rows.

    A site's test rows all come after its training rows, as they would in production.
    """
    split_series = split_by_time(
        load_blocked_series(spark, data_dir), warm_up=max(features.LAGS)
    )
    return split_series.filter(col(POSITION) > 0).select(SITE, TIME, POSITION, SPLIT)


def forecast_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 features, label and split used to train the lag forest and dense network."""
    return features.build_forecast_features(
        read_table(spark, data_dir, "readings")
    ).drop("n_train")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the site, weather class and season categories by descending frequency.

    Each feature also has a row with a null category, whose index is reserved for missing and
    unseen values.
    """
    return index_categories(
        with_season(load_readings_with_weather(spark, data_dir)), CATEGORY_FEATURES
    )


def forest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a labelled vector of 16 calendar, weather and site features for each reading.

    Missing numeric values become NaN and missing categories use the feature's reserved index, so
    no rows are dropped.
    """
    work_dir = create_work_folder(spark, "indexes")
    indexes = save_indexes(category_indexes(spark, data_dir), work_dir, "indexes")
    indexed = with_indexes(
        load_enriched_readings(spark, data_dir), indexes, CATEGORY_FEATURES
    )
    vector = features.feature_array(FEATURES).alias("features")
    return indexed.select(READING_ID, vector, col(VOLUME).alias("label"))


def minmax_unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast by inverse min-max scaling the fixed daily profile to each site's training range.

    The profile, normalised to a maximum of 1, substitutes for a model's scaled output.
    """
    split_series = materialize(
        split_by_time(load_blocked_series(spark, data_dir)), "series"
    )
    ranges = materialize(
        fit_ranges(split_series.filter(col(SPLIT) == TRAIN), [VOLUME]), "ranges"
    )
    base_volumes = read_table(spark, data_dir, "base_volumes")
    scaled_volume = (
        col("base_volume") / base_volumes.select(F.max("base_volume")).scalar()
    )
    profile = base_volumes.select(
        "hour_of_day", scaled_volume.alias("scaled_prediction")
    )
    prediction = unscaled(col("scaled_prediction"), VOLUME).alias("prediction")
    return (
        split_series.filter(col(SPLIT) == TEST)
        .withColumn("hour_of_day", hour(TIME).cast("long"))
        .transform(join_lookup, profile, "hour_of_day")
        .transform(with_ranges, ranges)
        .select(SITE, TIME, "scaled_prediction", prediction)
    )
