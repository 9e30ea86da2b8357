"""Binary search in an array column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    when,
)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array. Return 0 for a null array."""

    def search_step(count: Column, power: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), power)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    max_power = ceil(log2(array_size(sorted_array) + 1)).cast("int")
    return coalesce(aggregate(sequence(max_power, lit(0)), lit(0), search_step), lit(0))
