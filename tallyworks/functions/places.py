"""Parsing and validation of ``(latitude, longitude)`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from tallyworks.functions.parsing import PLAIN_DECIMAL, is_full_match

_PLAIN_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?"
_LOCATION = rf"\A\(({PLAIN_DECIMAL}), ({PLAIN_DECIMAL})\)\z"


def latitude(text: Column) -> Column:
    """Extract the latitude; null if the string is malformed."""
    return regexp_extract(text, _LOCATION, 1).try_cast("double")


def longitude(text: Column) -> Column:
    """Extract the longitude; null if the string is malformed."""
    return regexp_extract(text, _LOCATION, 2).try_cast("double")


def is_location(text: Column) -> Column:
    """Check for valid coordinates other than ``(0, 0)``, the sentinel for an unknown location."""
    abs_lat = F.abs(latitude(text))
    abs_lon = F.abs(longitude(text))
    return (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0)


def is_plain_location(text: Column) -> Column:
    """Check for a valid location with no plus signs and digits on both sides of any decimal point."""
    return is_full_match(text, rf"\({_PLAIN_NUMBER}, {_PLAIN_NUMBER}\)") & is_location(
        text
    )
