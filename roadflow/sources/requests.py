"""Parse logged forecast requests, whose JSON payloads are unvalidated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    from_json,
    json_object_keys,
    pmod,
    to_json,
    try_variant_get,
    when,
)

from roadflow.functions import csv_text
from roadflow.functions.barrier import computed_once
from roadflow.functions.clock import HOURS_PER_DAY
from roadflow.functions.json_text import STANDARD_JSON, is_object

REQUEST_FIELDS = ("hour", "day", "weather")

# Variants preserve each field's JSON type and distinguish a missing field from an explicit null.
REQUEST_SCHEMA = ", ".join(f"{name} variant" for name in REQUEST_FIELDS)

# Defaults for missing request fields. Days are numbered from Monday (1) to Sunday (7).
DEFAULT_HOUR = 8
DEFAULT_DAY = 2
DEFAULT_WEATHER = "Clear"


def _parse_int(member: Column) -> Column:
    """Parse a number (truncated toward zero) or quoted integer as int32; null on failure."""
    is_numeric = csv_text.matches(to_json(member), f'-?[0-9].*|"{csv_text.INTEGER}"')
    return when(is_numeric, try_variant_get(member, "$", "int"))


def _parse_string(member: Column) -> Column:
    """Decode a JSON string, returning null for any other type."""
    return when(to_json(member).startswith('"'), try_variant_get(member, "$", "string"))


def _get_field_or_default(
    name: str, parser: Callable[[Column], Column], default: int | str
) -> Column:
    """Return a field's parsed value, or the default if its key is missing from the payload."""
    member = col("members")[name]
    is_missing = member.isNull() & ~array_contains(json_object_keys("payload"), name)
    return when(is_missing, default).otherwise(parser(member))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``is_valid`` and the parsed hour, day and weather.

    A request is valid if its payload is a single JSON object whose hour and day are each parseable
    or missing. All three parsed fields are null for invalid requests.
    """
    payload = col("payload")
    members = when(
        is_object(payload), from_json(payload, REQUEST_SCHEMA, STANDARD_JSON)
    )
    parsed_fields = {
        "hour": pmod(
            _get_field_or_default("hour", _parse_int, DEFAULT_HOUR), HOURS_PER_DAY
        ),
        "day": _get_field_or_default("day", _parse_int, DEFAULT_DAY),
        "weather": _get_field_or_default("weather", _parse_string, DEFAULT_WEATHER),
    }
    is_valid = (
        col("members").isNotNull() & col("hour").isNotNull() & col("day").isNotNull()
    )
    return (
        requests.distinct()
        .select("*", computed_once(members=members))
        .select("*", computed_once(**parsed_fields))
        .withColumn("is_valid", is_valid)
        .withColumns({name: when(col("is_valid"), col(name)) for name in parsed_fields})
        .select(*requests.columns, "is_valid", *parsed_fields)
    )
