"""Enrichment of readings with time, site, weather and load columns.

Each operator adds columns without dropping or duplicating rows. Values that cannot be derived are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    month,
    try_divide,
    weekday,
    weekofyear,
    when,
    year,
)

from roadflow.functions import clock, traffic
from roadflow.functions.exact import rounded_ratio
from roadflow.operators.joins import join_lookup
from roadflow.operators.series import drop_incomplete, latest_versions
from roadflow.repeats import resolve_repeats
from roadflow.schemas import DATASET_SCHEMA, SITE, TIME, VOLUME

# Default holiday name and factor for non-holidays.
NO_HOLIDAY_NAME = "None"
NO_HOLIDAY_FACTOR = 1.0


def with_calendar(rows: DataFrame, time: str = TIME) -> DataFrame:
    """Add hour, weekday (Monday = 0), month, calendar year, ISO week and English day/month names."""
    return rows.withColumns(
        {
            "hour": hour(time),
            "day_of_week": weekday(time),
            "day_name": clock.day_name(weekday(time)),
            "month": month(time),
            "month_name": clock.month_name(col(time)),
            "year": year(time),
            "week_of_year": weekofyear(time),
        }
    )


def with_time_flags(rows: DataFrame, time: str = TIME) -> DataFrame:
    """Add ``is_weekend``, ``is_peak_hour`` and ``is_night``, each as 0 or 1."""
    flags = {
        "is_weekend": clock.is_weekend(col(time)),
        "is_peak_hour": clock.in_hour_ranges(col(time), clock.PEAK_HOURS),
        "is_night": clock.in_hour_ranges(col(time), clock.NIGHT_HOURS),
    }
    return rows.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def with_season(rows: DataFrame, time: str = TIME) -> DataFrame:
    """Add ``season``."""
    return rows.withColumn("season", clock.season(col(time)))


def with_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Join the site lookup table and add ``is_listed``. Site IDs must match exactly."""
    joined_df = join_lookup(rows, sites.withColumn("is_listed", lit(True)), SITE)
    return joined_df.withColumn("is_listed", col("is_listed").isNotNull())


def with_holidays(rows: DataFrame, holidays: DataFrame, time: str = TIME) -> DataFrame:
    """Add ``month_day``, ``holiday`` (0 or 1), ``holiday_name`` and ``holiday_factor``."""
    keyed_df = rows.withColumn("month_day", clock.month_day(col(time)))
    joined_df = join_lookup(
        keyed_df, holidays.withColumn("holiday", lit(1)), "month_day"
    )
    defaults = {
        "holiday": 0,
        "holiday_name": NO_HOLIDAY_NAME,
        "holiday_factor": NO_HOLIDAY_FACTOR,
    }
    has_time = col(time).isNotNull()
    return joined_df.withColumns(
        {
            name: coalesce(name, when(has_time, value))
            for name, value in defaults.items()
        }
    )


def with_weather(rows: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join the weather class, demand factor and typical values on an exact ``weather_desc`` match."""
    return join_lookup(rows, conditions, "weather_desc")


def with_kelvin(rows: DataFrame, celsius: str = "temp_celsius") -> DataFrame:
    """Add ``temp_kelvin``."""
    return rows.withColumn("temp_kelvin", traffic.celsius_to_kelvin(col(celsius)))


def with_utilisation(
    rows: DataFrame,
    per_lane: int = traffic.LANE_CAPACITY,
    levels: traffic.LabelThresholds = traffic.CONGESTION_LEVELS,
) -> DataFrame:
    """Add road ``capacity`` and utilisation columns from volume and ``lanes``.

    ``load`` is the unrounded volume-to-capacity ratio, clamped to [0, 1]. ``occupancy_pct`` and
    ``congestion_index`` are rounded forms of it, and ``congestion_level`` is its label.
    """
    capacity = traffic.road_capacity(col("lanes"), per_lane)
    clamped_volume = traffic.clamp_volume(col(VOLUME), capacity)
    load = try_divide(clamped_volume, capacity)
    return rows.withColumns(
        {
            "capacity": capacity.try_cast("int"),
            "load": load,
            "occupancy_pct": rounded_ratio(clamped_volume * 100, capacity, 1),
            "congestion_index": rounded_ratio(clamped_volume, capacity, 4),
            "congestion_level": traffic.label_by_threshold(load, levels),
        }
    )


def hold_within_capacity(rows: DataFrame) -> DataFrame:
    """Clamp the volume to [0, ``capacity``] where the capacity is positive."""
    clamped_volume = traffic.clamp_volume(col(VOLUME), col("capacity"))
    return rows.withColumn(VOLUME, coalesce(clamped_volume, VOLUME))


def with_volume_band(
    rows: DataFrame,
    column: str = VOLUME,
    bands: traffic.LabelThresholds = traffic.VOLUME_BANDS,
) -> DataFrame:
    """Add the ``congestion`` band for an observed, mean or predicted volume."""
    return rows.withColumn("congestion", traffic.label_by_threshold(col(column), bands))


def with_speed_estimate(rows: DataFrame, places: int | None = 1) -> DataFrame:
    """Add ``speed_estimate`` from volume, ``capacity``, ``speed_limit`` and ``weather_factor``."""
    inputs = map(col, (VOLUME, "capacity", "speed_limit", "weather_factor"))
    return rows.withColumn(
        "speed_estimate", traffic.estimated_speed(*inputs, places=places)
    )


def with_incident_risk(
    rows: DataFrame, base_risk: float = traffic.BASE_INCIDENT_RISK
) -> DataFrame:
    """Add ``incident_risk`` and its condition flags from time, ``weather_main`` and ``load``."""
    conditions = traffic.risk_conditions(col(TIME), col("weather_main"), col("load"))
    risk = traffic.incident_probability(base_risk)
    return rows.withColumns(conditions).withColumn("incident_risk", risk)


def with_demand_band(
    rows: DataFrame, demand: traffic.DemandShares = traffic.DEMAND_SHARES
) -> DataFrame:
    """Add ``day_type`` and the expected volume bounds from time, holiday and ``capacity``."""
    weekend = clock.is_weekend(col(TIME))
    day_type = (
        when(col("holiday") == 1, "holiday")
        .when(weekend, "weekend")
        .when(~weekend, "weekday")
    )
    inputs = map(col, ("day_type", TIME, "capacity", "holiday_factor"))
    low, high = traffic.demand_bounds(*inputs, demand)
    day_type_df = rows.withColumn("day_type", day_type)
    return day_type_df.withColumns({"expected_low": low, "expected_high": high})


def build_dataset(
    readings: DataFrame, sites: DataFrame, conditions: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build the enriched 37-column dataset from the latest reading per site and timestamp."""
    return (
        resolve_repeats(
            drop_incomplete(readings, [SITE, TIME]), [SITE, TIME], latest_versions
        )
        .transform(with_sites, sites)
        .transform(with_weather, conditions)
        .transform(with_holidays, holidays)
        .transform(with_calendar)
        .transform(with_time_flags)
        .transform(with_season)
        .transform(with_kelvin)
        .transform(with_utilisation)
        .transform(hold_within_capacity)
        .select(*DATASET_SCHEMA.names)
    )
