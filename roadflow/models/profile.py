"""The rule-based predictor: a predefined daily profile, adjusted for weekends and weather."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from roadflow.functions.exact import FIXED_POINT_SCALE, to_fixed_point, integer_divide
from roadflow.operators.enrich import with_volume_band
from roadflow.operators.joins import join_lookup
from roadflow.operators.metrics import PREDICTION

# ISO day numbers (Monday = 1). Weekend volume is halved, and predictions have a positive floor.
WEEKEND_DAYS = (6, 7)
WEEKEND_DIVISOR = 2
LOWEST_PREDICTION = 50


def predict_from_profile(
    df: DataFrame, base_volumes: DataFrame, factors: DataFrame
) -> DataFrame:
    """Add ``prediction`` and its ``congestion`` band from ``hour``, ``day`` and ``weather``.

    The hourly base volume is halved on weekends and multiplied by the weather factor, which is 1
    for unknown weather. Each step rounds down. Rows with a null hour get a null prediction.
    """
    base_lookup = base_volumes.select(
        col("hour_of_day").cast("int").alias("hour"), "base_volume"
    )
    weather_lookup = factors.select(col("weather_main").alias("weather"), "factor")
    divisor = when(col("day").isin(*WEEKEND_DAYS), WEEKEND_DIVISOR).otherwise(1)
    adjusted_base = integer_divide(col("base_volume"), divisor)
    volume = integer_divide(
        adjusted_base * to_fixed_point(coalesce("factor", lit(1.0))), FIXED_POINT_SCALE
    )
    prediction = when(volume < LOWEST_PREDICTION, LOWEST_PREDICTION).otherwise(volume)
    return (
        df.transform(join_lookup, base_lookup, "hour")
        .transform(join_lookup, weather_lookup, "weather")
        .select(*df.columns, prediction.cast("int").alias(PREDICTION))
        .transform(with_volume_band, PREDICTION)
    )
