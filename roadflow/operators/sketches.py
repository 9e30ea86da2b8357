"""Approximate aggregates from mergeable sketches, for tables too large to count or sort exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    xxhash64,
    year,
)

from roadflow.functions.clock import hour_number
from roadflow.operators.series import drop_incomplete
from roadflow.schemas import SITE, TIME, VOLUME

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
VOLUME_PERCENTILES = (50, 85, 95)
ALL_PERIODS = "all"


def coverage_by_period(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sites and site-hours per month, per year and overall.

    Sketches are built once at the monthly grain and merged for the longer periods.
    """

    def build_sketch(*columns: Column | str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    monthly_sketches = (
        drop_incomplete(readings, [SITE, TIME])
        .groupBy(year(TIME).alias("year"), month(TIME).alias("month"))
        .agg(
            count("*").alias("records"),
            build_sketch(SITE).alias("locations"),
            build_sketch(SITE, hour_number(col(TIME))).alias("site_hours"),
        )
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit(ALL_PERIODS),
    )
    # This placeholder row keeps the overall period in the result when the input is empty.
    overall = readings.sparkSession.range(0, 1, 1, 1).select(
        lit(ALL_PERIODS).alias("period")
    )
    record_count = coalesce(F.sum("records"), lit(0)).alias("records")
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            record_count,
            estimate_distinct("locations"),
            estimate_distinct("site_hours"),
        )
    )


def estimate_volume_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = VOLUME_PERCENTILES
) -> DataFrame:
    """Return the count and approximate percentiles (``p<n>`` columns) of volumes per group."""
    estimates = percentile_approx(VOLUME, [p / 100 for p in percentiles], RANK_ACCURACY)
    percentile_cols = [
        estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    valid_df = drop_incomplete(df, [*keys, VOLUME])
    return valid_df.groupBy(*keys).agg(count("*").alias("records"), *percentile_cols)
