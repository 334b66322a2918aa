"""Flight-level delay reports. Airport codes are matched exactly, and rows are not deduplicated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    lit,
    try_element_at,
    when,
)

from tallyworks.functions import departures
from tallyworks.functions.numbers import decimal_mean
from tallyworks.operators.aggregates import count_by, share_within
from tallyworks.operators.sorting import sort_repeated_rows, sort_rows

LONG_HAUL_MILES = 1000
LONG_DELAY_MINUTES = 120


def filter_by_route(flights: DataFrame, origin: str, destination: str) -> DataFrame:
    """Return flights from ``origin`` to ``destination``."""
    return flights.filter(
        (col("origin") == origin) & (col("destination") == destination)
    )


def long_flights(
    flights: DataFrame, threshold_miles: int = LONG_HAUL_MILES
) -> DataFrame:
    """Return flights over ``threshold_miles``, longest first. Pass only the columns needed."""
    return sort_repeated_rows(
        flights.filter(col("distance") > threshold_miles), desc("distance")
    )


def long_delays(
    flights: DataFrame, threshold_minutes: int = LONG_DELAY_MINUTES
) -> DataFrame:
    """Return flights delayed over ``threshold_minutes`` with formatted dates, longest delay first."""
    formatted_date = departures.readable_flight_date(col("flight_date")).alias(
        "date_fm"
    )
    delayed = flights.filter(col("delay") > threshold_minutes).select(
        formatted_date, "delay", "origin", "destination"
    )
    return sort_rows(delayed, desc("delay"))


def delay_bands(flights: DataFrame) -> DataFrame:
    """Label each flight with its delay band, sorted by origin and then by delay descending.

    The label is added after the sort to keep it out of the shuffle.
    """
    sorted_flights = sort_repeated_rows(
        flights.select("delay", "origin", "destination"), asc("origin"), desc("delay")
    )
    return sorted_flights.withColumn(
        "flight_delays", departures.report_band(col("delay"))
    )


def late_departures(flights: DataFrame, date_prefix: str) -> DataFrame:
    """Return delayed flights whose ``MMddHHmm`` flight date starts with ``date_prefix``."""
    return flights.filter(
        col("flight_date").startswith(date_prefix) & (col("delay") > 0)
    )


def delays_with_month(flights: DataFrame) -> DataFrame:
    """Return the destination, month and delay rows that ``month_pivot`` aggregates, for all months.

    As in ``month_pivot``, the month is the first two digits of the date; the rest is not validated.
    """
    date = col("flight_date")
    month = when(date.rlike(r"\A[0-9]{2}"), departures.flight_month(date))
    return flights.select("destination", month.alias("flight_month"), "delay")


def month_pivot(
    flights: DataFrame, months: Mapping[str, int], mean_type: str = "decimal(4,2)"
) -> DataFrame:
    """Pivot mean and maximum delay per destination into two columns for each given month.

    A mean that overflows ``mean_type`` is null. Passing explicit pivot values avoids the extra
    pass Spark would need to find the distinct months.
    """
    month_names = create_map(
        *(lit(item) for name, n in months.items() for item in (f"{n:02}", name))
    )
    month = try_element_at(month_names, col("flight_date").substr(1, 2))
    return (
        flights.withColumn("month", month)
        .groupBy("destination")
        .pivot("month", list(months))
        .agg(
            decimal_mean(col("delay"), mean_type).alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
        .orderBy("destination")
    )


def bands_by_month(flights: DataFrame) -> DataFrame:
    """Compute the distribution of delay bands for each month, excluding invalid dates."""
    date = col("flight_date")
    counts = count_by(
        flights.filter(departures.is_valid_flight_date(date)),
        "flights",
        departures.flight_month(date).alias("flight_month"),
        departures.gapless_band(col("delay")).alias("band"),
    )
    return counts.withColumn("month_share", share_within("flights", "flight_month"))


def delays_by_hour(flights: DataFrame) -> DataFrame:
    """Compute delay statistics by scheduled departure hour, excluding invalid dates."""
    date, delay = col("flight_date"), col("delay")
    return (
        flights.filter(departures.is_valid_flight_date(date))
        .groupBy(departures.flight_hour(date).alias("flight_hour"))
        .agg(
            count("*").alias("flights"),
            avg(departures.is_on_time(delay).cast("int")).alias("on_time_share"),
            avg(delay).alias("avg_delay"),
            count_if(delay > LONG_DELAY_MINUTES).alias("long_delays"),
        )
        .orderBy("flight_hour")
    )
