"""Calendar expressions for timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and
shift timestamps in a daylight-saving gap, so they are avoided here: every day has 24 hours.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    month,
    substring,
    timestamp_add,
    unix_date,
    weekday,
)

# English calendar names. Weekdays are numbered from Monday = 0 and months from January = 1.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
# Meteorological seasons: three months each, starting in December.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]
SATURDAY = 5

# Inclusive (start, end) hour ranges.
PEAK_HOURS = ((6, 9), (15, 18))
NIGHT_HOURS = ((0, 5), (22, 23))

HOURS_PER_DAY = 24
CYCLICAL_ENCODING_PLACES = 6


def day_name(day_of_week: Column, default: str | None = None) -> Column:
    """Return the English name of a weekday number, or ``default`` for anything but 0 to 6."""
    return coalesce(get(lit(DAY_NAMES), day_of_week), lit(default))


def month_name(timestamp: Column) -> Column:
    """Return the English month name of a timestamp."""
    return get(lit(MONTH_NAMES), month(timestamp) - 1)


def season(timestamp: Column) -> Column:
    """Return the season that a timestamp falls in."""
    return get(lit(SEASONS), (month(timestamp) % 12 / 3).cast("int"))


def is_weekend(timestamp: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= SATURDAY


def in_hour_ranges(timestamp: Column, hour_ranges: Sequence[tuple[int, int]]) -> Column:
    """Check whether a timestamp's hour falls in any of the inclusive ranges."""
    return reduce(
        or_, (F.hour(timestamp).between(start, end) for start, end in hour_ranges)
    )


def month_day(timestamp: Column) -> Column:
    """Format a timestamp as MM-dd."""
    return substring(timestamp.cast("date").cast("string"), -5, 5)


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(timestamp.cast("date"))


def hour_number(timestamp: Column) -> Column:
    """Return wall-clock hours since 1970-01-01 00:00, so consecutive hours differ by one."""
    return epoch_day(timestamp).cast("long") * HOURS_PER_DAY + F.hour(timestamp)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an ``hour_number`` to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", epoch_hour, lit("1970-01-01").cast("timestamp_ntz"))


def cyclical_hour_encoding(
    timestamp: Column, trig_func: Callable[[float], float]
) -> Column:
    """Encode the hour with ``math.sin`` or ``math.cos`` so that 23:00 is adjacent to midnight."""
    angles = (math.tau * hour / HOURS_PER_DAY for hour in range(HOURS_PER_DAY))
    # Adding 0.0 normalizes -0.0 to 0.0.
    values = [
        round(trig_func(angle), CYCLICAL_ENCODING_PLACES) + 0.0 for angle in angles
    ]
    return get(lit(values), F.hour(timestamp))
