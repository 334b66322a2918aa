"""Column expressions for departure dates (``MMddHHmm`` strings) and delays in minutes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    try_make_timestamp_ntz,
    when,
)

from tallyworks.functions.parsing import is_full_match

ON_TIME_MINUTES = 10

# Delay labels for the published reports, with inclusive bounds in minutes. Downstream consumers
# depend on both the gaps at exactly 60, 120 and 360 minutes and the trailing space in one label.
REPORT_BANDS = (
    ("Very Long Delays", 361, None),
    ("Long Delays ", 121, 359),
    ("Short Delays", 61, 119),
    ("Tolerable Delays", 1, 59),
)
NO_DELAY = "No Delays"

# The same bands without gaps, for statistics that must cover every delay value.
CONTIGUOUS_BANDS = (
    ("very_long", 361, None),
    ("long", 121, 360),
    ("short", 61, 120),
    ("tolerable", 1, 60),
    ("none", None, 0),
)


def is_valid_flight_date(flight_date: Column) -> Column:
    """Check whether the string is eight digits in ``MMddHHmm`` format."""
    month = "0[1-9]|1[0-2]"
    day = "0[1-9]|[12][0-9]|3[01]"
    hour = "[01][0-9]|2[0-3]"
    return is_full_match(flight_date, f"(?:{month})(?:{day})(?:{hour})[0-5][0-9]")


def flight_month(flight_date: Column) -> Column:
    """Extract the month from a valid flight date."""
    return flight_date.substr(1, 2).try_cast("int")


def flight_day(flight_date: Column) -> Column:
    """Extract the day of the month from a valid flight date."""
    return flight_date.substr(3, 2).try_cast("int")


def flight_hour(flight_date: Column) -> Column:
    """Extract the hour from a valid flight date."""
    return flight_date.substr(5, 2).try_cast("int")


def scheduled_time(flight_date: Column, year: int) -> Column:
    """Build a ``timestamp_ntz`` in ``year``; null if the date is invalid or not in that year."""
    parts = (flight_date.substr(start, 2).try_cast("int") for start in (1, 3, 5, 7))
    timestamp = try_make_timestamp_ntz(lit(year), *parts, lit(0))
    return when(is_valid_flight_date(flight_date), timestamp)


def readable_flight_date(flight_date: Column) -> Column:
    """Format ``11230745`` as ``11/23 07:45`` without validation; null if under eight characters."""
    month, day, hour, minute = (flight_date.substr(start, 2) for start in (1, 3, 5, 7))
    formatted = concat(month, lit("/"), day, lit(" "), hour, lit(":"), minute)
    return when(length(flight_date) >= 8, formatted)


def is_on_time(delay: Column) -> Column:
    """Check whether the flight departed on time; false for a null delay."""
    return coalesce(delay <= ON_TIME_MINUTES, lit(False))


def flight_status(delay: Column) -> Column:
    """Label the flight as ``On-time`` or ``Delayed``."""
    return when(is_on_time(delay), "On-time").otherwise("Delayed")


def _label_delay(delay: Column, bands: tuple, fallback: str) -> Column:
    labels = []
    for label, lower_bound, upper_bound in bands:
        meets_lower_bound = lit(True) if lower_bound is None else delay >= lower_bound
        meets_upper_bound = lit(True) if upper_bound is None else delay <= upper_bound
        labels.append(when(meets_lower_bound & meets_upper_bound, label))
    return coalesce(*labels, lit(fallback))


def report_band(delay: Column) -> Column:
    """Return the delay label used in published reports; ``No Delays`` if no band matches."""
    return _label_delay(delay, REPORT_BANDS, NO_DELAY)


def gapless_band(delay: Column) -> Column:
    """Return the delay's label from the contiguous bands; ``unknown`` for a null delay."""
    return _label_delay(delay, CONTIGUOUS_BANDS, "unknown")
