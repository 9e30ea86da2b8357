"""Exact fixed-point arithmetic for metrics that are rounded on output.

Measurements are stored as doubles but represent decimals with at most four places. Floating-point
sums are order-dependent, so a mean on a rounding tie could round differently between runs. These
expressions use integers scaled by 10,000 instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, rint, when

FIXED_POINT_SCALE = 10_000
WIDE_INTEGER = "decimal(38,0)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_fixed_point(value: Column) -> Column:
    """Convert a measurement to an integer scaled by ``FIXED_POINT_SCALE``."""
    return rint(value * float(FIXED_POINT_SCALE)).try_cast("long")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two exact numbers and round to ``places`` decimals, with ties away from zero.

    Return null unless the denominator is positive.
    """
    scale = 10**places
    divisor = when(denominator > 0, denominator * 2)
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(numerator * (2 * scale) + rounding_offset, divisor) / scale


def fixed_point_sum(value: Column) -> Column:
    """Aggregate a measurement into an exact fixed-point sum.

    Integer and fractional parts are summed separately. Both sums then fit in 64 bits over trillions
    of rows, avoiding the per-row overhead of a decimal accumulator.
    """
    scaled = to_fixed_point(value)
    integer_sum = F.sum(integer_divide(scaled, FIXED_POINT_SCALE)).cast(WIDE_INTEGER)
    return integer_sum * FIXED_POINT_SCALE + F.sum(scaled % FIXED_POINT_SCALE)


def mean_from_fixed_point(scaled_sum: Column, count: Column, places: int) -> Column:
    """Compute the rounded mean of ``count`` values from their fixed-point sum."""
    return rounded_ratio(
        scaled_sum, count.cast(WIDE_INTEGER) * FIXED_POINT_SCALE, places
    )


def rounded_mean(column: str, places: int) -> Column:
    """Aggregate non-null values into an exact mean and round it; null if there are none."""
    return mean_from_fixed_point(fixed_point_sum(col(column)), F.count(column), places)
