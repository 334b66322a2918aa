"""Data quality rules that flights should pass before they are used in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.functions.departures import is_valid_flight_date
from tallyworks.operators.aggregates import count_by
from tallyworks.operators.rules import summarize_rule_violations, count_violations
from tallyworks.plans.flights.airports import build_airport_lookup


def quality_report(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per rule with the number of flights that violate it, using a single scan.

    Identical rows are grouped first, which also counts duplicates. Row-level violations are then
    aggregated per route, so only routes need to be joined to the airport table.
    """
    routes = (
        count_by(flights, "copies", *flights.columns)
        .groupBy("origin", "destination")
        .agg(
            count_violations(is_valid_flight_date(col("flight_date"))).alias(
                "bad_date"
            ),
            count_violations(col("delay").isNotNull()).alias("no_delay"),
            count_violations(col("distance") > 0).alias("bad_distance"),
            F.sum(col("copies") - 1).alias("repeated"),
            F.sum("copies").alias("copies"),
        )
    )
    for join_key in ("origin", "destination"):
        routes = routes.join(
            build_airport_lookup(airports, "iata", join_key, f"listed_{join_key}"),
            join_key,
            "left",
        )

    rules = {
        "bad_date": F.sum("bad_date"),
        "no_delay": F.sum("no_delay"),
        "bad_distance": F.sum("bad_distance"),
        "unknown_origin": count_violations(col("listed_origin").isNotNull()),
        "unknown_destination": count_violations(col("listed_destination").isNotNull()),
        "same_airport": F.sum(when(col("origin") == col("destination"), col("copies"))),
        "repeated": F.sum("repeated"),
    }
    return summarize_rule_violations(routes, rules)
