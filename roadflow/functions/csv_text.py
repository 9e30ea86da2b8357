"""Strict validation and field extraction for single CSV lines.

Spark's casts are lenient: they trim whitespace and accept '1d' as a number and '2021' as a
timestamp. Strings are therefore validated against a regex before casting. Quantifiers are
possessive, so fields of any length match without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
PADDED_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
LOOSE_TIME = PADDED_TIME.replace("{2}", "{1,2}")

QUOTED = r'"(?:[^"]++|"")*+"'
# A field is quoted only if it starts with a quote. An unclosed quote consumes the rest of the line.
FIELD = rf"(?:{QUOTED}?+)?+[^,]*+"

# Equivalent RFC 4180 quoting for Spark's CSV reader and writer. Preserves surrounding whitespace.
STANDARD_QUOTING = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(rf"\G,({FIELD})"))


def raw_field(line: Column, index: int) -> Column:
    """Return the field at a zero-based index, preserving quotes, or null if out of range."""
    pattern = rf"\A(?:{FIELD},){{{index}}}+({FIELD})"
    return get(regexp_extract_all(line, lit(pattern)), 0)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer (ASCII digits, optional sign and space padding); null if invalid."""
    return when(matches(text, f" *+{INTEGER} *+"), text.try_cast("int"))


def parse_timestamp(text: Column, pattern: str = PADDED_TIME) -> Column:
    """Parse a timestamp, returning null if it is invalid or does not match ``pattern``."""
    return when(matches(text, pattern), text.try_cast("timestamp_ntz"))
