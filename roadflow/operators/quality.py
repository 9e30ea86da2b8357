"""Data-quality checks on raw readings and on exported rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    hour,
    inline,
    lit,
    month,
    split,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from roadflow.functions.traffic import congestion_level, road_capacity
from roadflow.operators.enrich import with_sites, with_weather
from roadflow.schemas import SITE, TIME, VOLUME


def _reading_checks() -> dict[str, Column]:
    """Return each check's failure condition, in reporting order. A null result is not a failure."""
    site, volume = col(SITE), col(VOLUME)
    capacity = road_capacity(col("lanes"))
    return {
        "missing_key": site.isNull() | col(TIME).isNull(),
        "unknown_site": site.isNotNull() & ~col("is_listed"),
        "missing_volume": volume.isNull(),
        "volume_range": (volume < 0) | ((capacity > 0) & (volume > capacity)),
        "unknown_weather": col("weather_desc").isNotNull()
        & col("weather_main").isNull(),
        "percent_range": ~col("clouds_all").between(0, 100)
        | ~col("humidity").between(0, 100),
    }


def validate_readings(
    readings: DataFrame, sites: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Deduplicate and validate readings, adding ``copies``, ``problems`` and ``is_valid``."""
    failed_checks = [
        when(predicate, name) for name, predicate in _reading_checks().items()
    ]
    return (
        readings.groupBy(*readings.columns)
        .agg(count("*").alias("copies"))
        .transform(with_sites, sites.select(SITE, "lanes"))
        .transform(with_weather, conditions)
        .select(
            *readings.columns,
            "copies",
            concat_ws(",", *failed_checks).alias("problems")
        )
        .withColumn("is_valid", col("problems") == "")
    )


def count_failures(validated_df: DataFrame) -> DataFrame:
    """Count the readings that fail each check, returning one row with a column per check."""
    problems = split("problems", ",")
    return validated_df.agg(
        *[
            count_if(array_contains(problems, name)).alias(name)
            for name in _reading_checks()
        ]
    )


def audit_derived_fields(df: DataFrame) -> DataFrame:
    """Recompute derived fields and count checked values and mismatches per site and field."""
    capacity = col("capacity")
    expected = {
        "hour": hour(TIME),
        "day_of_week": weekday(TIME),
        "month": month(TIME),
        "year": year(TIME),
        "week_of_year": weekofyear(TIME),
        "capacity": road_capacity(col("lanes")),
        "congestion_level": congestion_level(
            col(VOLUME) / when(capacity > 0, capacity)
        ),
    }

    def count_mismatches(field: str) -> Column:
        is_mismatch = col(field) != expected[field]
        return struct(
            lit(field).alias("field"),
            count(is_mismatch).alias("checked"),
            count_if(is_mismatch).alias("mismatches"),
        )

    counts_df = df.groupBy(SITE).agg(
        array(*map(count_mismatches, expected)).alias("tallies")
    )
    return counts_df.select(SITE, inline("tallies"))
