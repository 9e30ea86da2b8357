"""Jobs that prepare training data and write the metadata that downstream steps need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.operators import features
from roadflow.operators.scaling import fit_ranges
from roadflow.operators.series import SPLIT, TEST, TRAIN, split_by_time
from roadflow.plans.inputs import load_blocked_series
from roadflow.schemas import READING_ID, SITE, TIME
from roadflow.sources.results import resolve_output_folder, report_counts, write_table
from roadflow.sources.storage import materialize
from roadflow.sources.tables import read_table


def random_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = features.SEED,
) -> DataFrame:
    """Create a deterministic 80/20 train/test split of distinct readings and report both sizes."""
    folder = resolve_output_folder(spark, output_dir)
    readings_df = (
        read_table(spark, data_dir, "readings").select(READING_ID, SITE).distinct()
    )
    split_df = write_table(
        features.split_by_hash(readings_df, seed=seed), folder, "random_split"
    )
    report_counts(split_df, SPLIT, (TRAIN, TEST), folder, "split_sizes")
    return split_df


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale volume, temperature and rain per site, and write the fitted ranges.

    Ranges are fitted on each site's earliest 80% of rows. Later values may fall outside [0, 1].
    """
    series_df = load_blocked_series(
        spark, data_dir, optional=["temp_celsius", "rain_1h"]
    )
    split_df = split_by_time(series_df).select(
        SITE, TIME, SPLIT, *features.MEASUREMENTS
    )
    split_df = materialize(split_df, "series")
    ranges_df = fit_ranges(split_df.filter(col(SPLIT) == TRAIN), features.MEASUREMENTS)
    saved_ranges_df = write_table(
        ranges_df, resolve_output_folder(spark, output_dir), "scaling_ranges"
    )
    return features.with_scaled_measurements(split_df, saved_ranges_df).drop(
        *features.MEASUREMENTS
    )
