"""Strict string parsing. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for ingestion: they trim spaces, parse ``yes`` as true and
``1d`` as a number. Each conversion therefore validates the format first. Dates are built from
their components, so results do not depend on the session time zone or parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, timestamp_add, when

_INTEGER = r"[+-]?[0-9]++"
PLAIN_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]++)?"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _DECIMAL,
    "double": _DECIMAL,
    "boolean": r"(?i:true|false)",
}

_US_DATE = r"\d\d/\d\d/(?!0000)\d\d\d\d"
_CLOCK_12H = r"(?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_type_pattern(text: Column, data_type: str) -> Column:
    """Check whether the string has the format of a numeric or boolean type, ignoring its range."""
    return is_full_match(text, _TYPE_PATTERNS[data_type])


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null on malformed input or integer overflow."""
    if data_type == "string":
        return text
    if data_type not in _TYPE_PATTERNS:
        return text.try_cast(data_type)
    return when(matches_type_pattern(text, data_type), text.try_cast(data_type))


def _parse_date_part(text: Column) -> Column:
    year = text.substr(7, 4)
    month = text.substr(1, 2)
    day = text.substr(4, 2)
    return concat_ws("-", year, month, day).try_cast("date")


def us_date(text: Column) -> Column:
    """Parse a strict ``MM/dd/yyyy`` date; null for other formats and invalid dates."""
    return when(is_full_match(text, _US_DATE), _parse_date_part(text))


def us_timestamp(text: Column) -> Column:
    """Parse strict ``MM/dd/yyyy hh:mm:ss AM`` or ``PM`` as ``timestamp_ntz``; null if invalid."""
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    is_pm = text.substr(21, 1).isin("P", "p").cast("int")
    seconds = (hour % 12 + is_pm * 12) * 3600 + minute * 60 + second
    return when(
        is_full_match(text, f"{_US_DATE} {_CLOCK_12H}"),
        timestamp_add("SECOND", seconds, _parse_date_part(text).cast("timestamp_ntz")),
    )
