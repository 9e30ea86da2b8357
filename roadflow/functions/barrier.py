"""Optimizer barriers that stop Spark from evaluating an expensive expression repeatedly per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def computed_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, which would parse the same
    text once per reference. The optimizer cannot push such a filter below a generator.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda x: body(x))[0]
