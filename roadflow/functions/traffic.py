"""Traffic-engineering rules for capacity, congestion, speed, incident risk and expected demand."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    hour,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from roadflow.functions.clock import HOURS_PER_DAY, in_hour_ranges
from roadflow.functions.exact import (
    FIXED_POINT_SCALE,
    WIDE_INTEGER,
    rounded_ratio,
    to_fixed_point,
    integer_divide,
)

# Capacity of one lane, in vehicles per hour.
LANE_CAPACITY = 1800

# Congestion levels by volume-to-capacity ratio, and volume bands in vehicles per hour. Thresholds
# are exclusive lower bounds; the label without a threshold covers all lower values.
SEVERE_LOAD = 0.90
HIGH_LOAD = 0.75
CONGESTION_LEVELS = (
    ("Free Flow", None),
    ("Low", 0.25),
    ("Medium", 0.50),
    ("High", HIGH_LOAD),
    ("Severe", SEVERE_LOAD),
)
VOLUME_BANDS = (("Low", None), ("Medium", 2000), ("High", 4500))

# At capacity, speed drops by this percentage of the speed limit, but never below MIN_SPEED.
FULL_ROAD_SLOWDOWN_PERCENT = 80
MIN_SPEED = 5.0

# Base hourly incident probability, its multipliers, and the conditions that trigger them.
BASE_INCIDENT_RISK = 0.008
RISK_MULTIPLIERS = {"is_rush": 2, "is_bad_weather": 3, "is_heavy": 2}
RUSH_HOURS = ((7, 9), (16, 18))
BAD_WEATHER = ("Snow", "Fog", "Thunderstorm")
HEAVY_LOAD = 0.85

# Expected demand by day type, as (first hour, last hour, low share, high share) of capacity.
# Ranges cover each day in order. Holiday shares are also multiplied by the holiday's factor.
DEMAND_SHARES = {
    "weekday": (
        (0, 4, 0.03, 0.10),
        (5, 5, 0.15, 0.30),
        (6, 9, 0.70, 0.95),
        (10, 14, 0.45, 0.65),
        (15, 18, 0.75, 1.00),
        (19, 22, 0.25, 0.45),
        (23, 23, 0.03, 0.10),
    ),
    "weekend": (
        (0, 7, 0.04, 0.10),
        (8, 9, 0.20, 0.40),
        (10, 18, 0.35, 0.55),
        (19, 21, 0.20, 0.40),
        (22, 23, 0.04, 0.10),
    ),
    "holiday": ((0, 23, 0.60, 0.90),),
}

ZERO_CELSIUS_IN_KELVIN = 273.15

LabelThresholds = Sequence[tuple[str, float | None]]
DemandShares = Mapping[str, Sequence[tuple[int, int, float, float]]]


def label_by_threshold(value: Column, thresholds: LabelThresholds) -> Column:
    """Return the label of the highest threshold that the value exceeds. Nulls are preserved."""
    (default_label, _), *higher_levels = thresholds
    label = when(value.isNotNull(), default_label)
    for name, threshold in higher_levels:
        label = when(value > threshold, name).otherwise(label)
    return label


def congestion_level(load: Column) -> Column:
    """Classify a volume-to-capacity ratio from 'Free Flow' to 'Severe'."""
    return label_by_threshold(load, CONGESTION_LEVELS)


def volume_band(volume: Column) -> Column:
    """Classify a volume as 'Low', 'Medium' or 'High', regardless of capacity."""
    return label_by_threshold(volume, VOLUME_BANDS)


def road_capacity(lanes: Column, lane_capacity: int = LANE_CAPACITY) -> Column:
    """Return road capacity in vehicles per hour."""
    return lanes.cast("long") * lane_capacity


def clamp_volume(volume: Column, capacity: Column) -> Column:
    """Clamp volume to [0, capacity]; null if either input is null or capacity is not positive."""
    clamped = least(greatest(volume, lit(0)), capacity)
    return when(volume.isNotNull() & (capacity > 0), clamped)


def celsius_to_kelvin(celsius: Column) -> Column:
    """Convert Celsius to kelvin, rounded to two decimal places."""
    scaled_kelvin = to_fixed_point(celsius) + to_fixed_point(
        lit(ZERO_CELSIUS_IN_KELVIN)
    )
    return rounded_ratio(scaled_kelvin, lit(FIXED_POINT_SCALE), 2)


def _speed_fraction(inputs: Sequence[Column], dtype: str) -> tuple[Column, Column]:
    """Return the numerator and denominator of the speed formula, both computed as ``dtype``."""
    volume, capacity, speed_limit, weather_factor = inputs
    clamped_volume = clamp_volume(volume, capacity).cast(dtype)
    free_flow = capacity.cast(dtype) * capacity * 100
    congested = free_flow - clamped_volume * clamped_volume * FULL_ROAD_SLOWDOWN_PERCENT
    return (
        congested * (to_fixed_point(weather_factor) * speed_limit),
        free_flow * FIXED_POINT_SCALE,
    )


def estimated_speed(
    volume: Column,
    capacity: Column,
    speed_limit: Column,
    weather_factor: Column,
    places: int | None = 1,
) -> Column:
    """Estimate speed, which decreases quadratically with load and scales with the weather factor.

    Pass ``places=None`` to skip rounding. A null input yields null rather than ``MIN_SPEED``.
    """
    inputs = (volume, capacity, speed_limit, weather_factor)
    unrounded = speed = try_divide(*_speed_fraction(inputs, "double"))
    if places is not None:
        # Round using doubles, falling back to exact integer arithmetic near a rounding tie.
        scaled = unrounded * 10**places
        exact = rounded_ratio(*_speed_fraction(inputs, WIDE_INTEGER), places)
        is_unambiguous = F.abs(scaled - rint(scaled)) < 0.4999
        speed = when(is_unambiguous, rint(scaled) / 10**places).otherwise(exact)
    return when(unrounded.isNotNull(), greatest(speed, lit(MIN_SPEED)))


def risk_conditions(
    timestamp: Column, weather_main: Column, load: Column
) -> dict[str, Column]:
    """Return the conditions that increase incident risk, keyed by column name."""
    return {
        "is_rush": in_hour_ranges(timestamp, RUSH_HOURS),
        "is_bad_weather": weather_main.isin(*BAD_WEATHER),
        "is_heavy": load > HEAVY_LOAD,
    }


def incident_probability(base_risk: float = BASE_INCIDENT_RISK) -> Column:
    """Compute incident probability from the ``risk_conditions`` columns; null if any is null."""
    risk = lit(base_risk)
    for name, multiplier in RISK_MULTIPLIERS.items():
        risk = risk * when(col(name), multiplier).when(~col(name), 1)
    return risk


def demand_bounds(
    day_type: Column,
    timestamp: Column,
    capacity: Column,
    holiday_factor: Column,
    demand: DemandShares,
) -> tuple[Column, Column]:
    """Return lower and upper bounds on expected volume, computed exactly and rounded down."""
    hourly_shares = [
        shares
        for hour_ranges in demand.values()
        for start, end, *shares in hour_ranges
        for _ in range(start, end + 1)
    ]
    day_type_index = array_position(lit(list(demand)), day_type).cast("int") - 1
    share_index = day_type_index * HOURS_PER_DAY + hour(timestamp)

    def compute_bound(shares: Sequence[float]) -> Column:
        share = get(lit(list(shares)), share_index)
        product = capacity * to_fixed_point(share) * to_fixed_point(holiday_factor)
        return when(
            capacity > 0, integer_divide(product, FIXED_POINT_SCALE**2)
        ).try_cast("int")

    low_shares, high_shares = zip(*hourly_shares)
    return compute_bound(low_shares), compute_bound(high_shares)
