"""Joins between flights and the airport reference table.

The airport table has null and duplicate codes, and a code can map to two cities. Reports that must
count each flight once use ``build_airport_lookup``; the others join to every matching airport row.

No join uses a broadcast hint. Spark broadcasts the airport table while it is small enough, and
otherwise splits the skewed partitions of a shuffle join. Where only totals are needed, flights
are aggregated before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from tallyworks.operators.aggregates import count_by, zero_if_null


def build_airport_lookup(
    airports: DataFrame, value_column: str, key_alias: str, value_alias: str
) -> DataFrame:
    """Return one row per non-null code with the minimum of ``value_column``, aliased for a join."""
    valid_airports = airports.filter(col("iata").isNotNull())
    return valid_airports.groupBy(col("iata").alias(key_alias)).agg(
        F.min(value_column).alias(value_alias)
    )


def with_origin_city(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join flights to airports on origin, prepending the city and state of every match."""
    origin_locations = airports.select(col("iata").alias("origin"), "city", "state")
    return flights.join(origin_locations, "origin").select(
        "city", "state", *flights.columns
    )


def with_destination_city(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left join flights to airports on destination, adding the city and state of every match."""
    joined = flights.join(airports, col("destination") == col("iata"), "left")
    return joined.select(
        *flights.columns, "city", "state", isnotnull("iata").alias("listed")
    )


def find_unmatched_origin_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return flights whose origin is null or missing from the airport table."""
    return flights.join(airports, col("origin") == col("iata"), "left_anti")


def find_airports_with_delay_above(
    airports: DataFrame, flights: DataFrame, threshold_minutes: int
) -> DataFrame:
    """Return airport rows with at least one departure delay above ``threshold_minutes``."""
    origins = (
        flights.filter(col("delay") > threshold_minutes).select("origin").distinct()
    )
    return airports.join(origins, col("iata") == col("origin"), "left_semi")


def departure_totals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the departure count and total delay per airport row, including those with no flights."""
    totals = flights.groupBy("origin").agg(
        count("*").alias("departures"), F.sum("delay").alias("total_delay")
    )
    joined = totals.join(airports, col("origin") == col("iata"), "right")
    return joined.select(
        "iata", "city", "state", zero_if_null("departures"), "total_delay"
    )


def reconcile_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Reconcile origin codes with the airport table, counting each code's rows on both sides."""
    origin_counts = count_by(
        flights.select(col("origin").alias("code")).dropna(), "departures", "code"
    )
    airport_counts = count_by(
        airports.select(col("iata").alias("code")).dropna(), "listings", "code"
    )
    found_in = (
        when(col("listings").isNull(), "flights_only")
        .when(col("departures").isNull(), "list_only")
        .otherwise("both")
    )
    return origin_counts.join(airport_counts, "code", "full").select(
        "code",
        zero_if_null("departures"),
        zero_if_null("listings"),
        found_in.alias("found_in"),
    )


def state_pair_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute flight count, total miles and mean delay per state pair. Unknown states are null."""
    routes = flights.groupBy("origin", "destination").agg(
        count("*").alias("flights"),
        F.sum("distance").alias("miles"),
        F.sum("delay").alias("delay_sum"),
        count("delay").alias("delay_count"),
    )
    for join_key in ("origin", "destination"):
        routes = routes.join(
            build_airport_lookup(airports, "state", join_key, f"{join_key}_state"),
            join_key,
            "left",
        )
    return routes.groupBy("origin_state", "destination_state").agg(
        F.sum("flights").alias("flights"),
        F.sum("miles").alias("miles"),
        try_divide(F.sum("delay_sum"), F.sum("delay_count")).alias("avg_delay"),
    )
