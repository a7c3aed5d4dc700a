"""Strict parsers for the feed's string values. Each parser returns null for malformed input.

Spark's casts alone are too lenient: they accept padding, `NaN`, a bare year or a time zone offset.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, when

from forecourt.schemas import DOUBLE, LONG, TIMESTAMP_NTZ

_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# The feed gives coordinates in hundred-thousandths of a degree.
COORDINATE_SCALE = 100_000


def is_filled(text: Column) -> Column:
    """Return true if `text` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))


def parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(DOUBLE))


def parse_update_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp, with either a space or a `T` as the separator."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def scale_coordinate(text: Column) -> Column:
    """Convert a feed coordinate to degrees."""
    return parse_decimal(text) / COORDINATE_SCALE


def first_child_text(texts: Column) -> Column:
    """Return the untrimmed text of an element's first child, or null if it is missing or empty."""
    return nullif(get(texts, 0), lit(""))
