"""Holiday and seasonal effects on traffic, and evaluation of the traffic rules against readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from roadflow.functions.exact import FIXED_POINT_SCALE, to_fixed_point
from roadflow.functions.traffic import RISK_MULTIPLIERS
from roadflow.operators.metrics import error_aggregates
from roadflow.operators.series import drop_incomplete
from roadflow.schemas import SITE, VOLUME


def compute_holiday_effects(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each holiday's traffic to the non-holiday mean for the same site, weekday and hour.

    The series needs calendar and holiday columns. It is pre-aggregated by baseline key and holiday,
    so each window partition has at most one row per holiday, plus the baseline row.
    """
    baseline_keys = (SITE, "day_of_week", "hour")
    holiday_key = when(col("holiday") == 1, col("month_day")).alias("month_day")
    totals_df = series.groupBy(*baseline_keys, holiday_key).agg(
        F.sum(VOLUME).alias("total"), count("*").alias("rows")
    )
    non_holiday_mean = when(col("month_day").isNull(), col("total") / col("rows"))
    effects_df = (
        totals_df.withColumn(
            "baseline", F.max(non_holiday_mean).over(Window.partitionBy(*baseline_keys))
        )
        .transform(drop_incomplete, ["month_day", "baseline"])
        .groupBy("month_day")
        .agg(
            F.sum("rows").alias("records"),
            (F.sum("total") / F.sum("rows")).alias("avg_traffic"),
            (F.sum(col("baseline") * col("rows")) / F.sum("rows")).alias(
                "avg_baseline"
            ),
        )
    )
    return holidays.join(effects_df, "month_day", "left").withColumns(
        {
            "records": coalesce("records", lit(0)),
            "observed_factor": try_divide("avg_traffic", "avg_baseline"),
        }
    )


def compute_congestion_distribution(rows: DataFrame) -> DataFrame:
    """Compute the count and share of readings at each congestion level, per year and season."""
    keys = ["year", "season", "congestion_level"]
    counts_df = (
        drop_incomplete(rows, keys).groupBy(*keys).agg(count("*").alias("records"))
    )
    season_total = F.sum("records").over(Window.partitionBy("year", "season"))
    return counts_df.withColumn("share", col("records") / season_total)


def compare_risk_to_incidents(rows: DataFrame) -> DataFrame:
    """Compare expected and observed incidents for each combination of risk conditions."""
    counts_df = (
        drop_incomplete(rows, ["incident_flag"])
        .groupBy(*RISK_MULTIPLIERS)
        .agg(
            F.max("incident_risk").alias("incident_risk"),
            count("*").alias("records"),
            count_if(col("incident_flag") == 1).alias("incidents"),
        )
    )
    return drop_incomplete(counts_df, ["incident_risk"]).select(
        *RISK_MULTIPLIERS,
        "incident_risk",
        "records",
        (col("records") * col("incident_risk")).alias("expected_incidents"),
        "incidents",
        (col("incidents") / col("records")).alias("observed_rate"),
    )


def compute_speed_errors(rows: DataFrame) -> DataFrame:
    """Compute error metrics for speed estimates by weather class and congestion level."""
    metrics = error_aggregates("avg_speed_kmh", "speed_estimate")
    valid_df = drop_incomplete(rows, ["avg_speed_kmh", "speed_estimate"])
    return valid_df.groupBy("weather_main", "congestion_level").agg(
        *[metrics[name].alias(name) for name in ("n", "bias", "mae", "rmse")]
    )


def band_breaches(rows: DataFrame) -> DataFrame:
    """Count readings below, within and above the weather-adjusted demand band by site and day type."""
    volume = col(VOLUME).cast("long") * FIXED_POINT_SCALE
    factor = to_fixed_point(col("weather_factor"))
    is_below = volume < col("expected_low") * factor
    is_above = ~is_below & (volume > col("expected_high") * factor)
    valid_df = drop_incomplete(rows, [VOLUME, "weather_factor", "expected_high"])
    return valid_df.groupBy(SITE, "day_type").agg(
        count("*").alias("records"),
        count_if(is_below).alias("below_band"),
        count_if(~is_below & ~is_above).alias("within_band"),
        count_if(is_above).alias("above_band"),
    )
