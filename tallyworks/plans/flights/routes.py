"""Route-level reports and route graph analysis. A route is a directed origin-destination pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last

from tallyworks.functions.departures import is_on_time
from tallyworks.operators.aggregates import count_by, zero_if_null
from tallyworks.operators.lanes import LanedGraph, write_partitioned_graph
from tallyworks.operators.pagerank import page_rank
from tallyworks.operators.paths import shortest_path_lengths
from tallyworks.operators.ranking import top_ranks_per_group
from tallyworks.plans.flights.airports import build_airport_lookup
from tallyworks.sources.tables import literal_table

ROUTE_KEY = ["origin", "destination"]


def _delay_aggregates() -> list[Column]:
    return [avg("delay").alias("avg_delay"), F.max("delay").alias("max_delay")]


def between(
    flights: DataFrame, origins: Sequence[str], destinations: Sequence[str]
) -> DataFrame:
    """Return flights from any of ``origins`` to any of ``destinations``."""
    return flights.filter(
        col("origin").isin(*origins) & col("destination").isin(*destinations)
    )


def on_time_scorecard(flights: DataFrame) -> DataFrame:
    """Compute each route's flight count, on-time count and rate, and mean and maximum delay."""
    flight_count = count("*")
    on_time_count = count_if(is_on_time(col("delay")))
    return (
        flights.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            flight_count.alias("flights"),
            on_time_count.alias("on_time"),
            (on_time_count / flight_count).alias("on_time_share"),
            *_delay_aggregates(),
        )
    )


def watchlist(flights: DataFrame, routes: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute flight counts and delay statistics for ``routes``, including those with no flights."""
    columns = dict.fromkeys(ROUTE_KEY, "string")
    watched_routes = literal_table(flights.sparkSession, dict.fromkeys(routes), columns)
    candidates = between(
        flights, [route[0] for route in routes], [route[1] for route in routes]
    )
    route_stats = candidates.groupBy(*ROUTE_KEY).agg(
        count("*").alias("flights"), *_delay_aggregates()
    )
    return watched_routes.join(route_stats, ROUTE_KEY, "left").withColumn(
        "flights", zero_if_null("flights")
    )


def delay_totals(flights: DataFrame) -> DataFrame:
    """Sum delays per route, including early departures. The sum is null if all delays are null."""
    return flights.groupBy(*ROUTE_KEY).agg(F.sum("delay").alias("total_delays"))


def worst_destinations(totals: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each origin's most delayed routes from ``delay_totals`` output, including ties."""
    return top_ranks_per_group(
        totals, ["origin"], desc_nulls_last("total_delays"), max_rank, "delay_rank"
    )


def worst_destinations_with_city(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each origin's top three destinations by total delay, with the city where available."""
    most_delayed = worst_destinations(
        delay_totals(flights.dropna(subset=[*ROUTE_KEY, "delay"]))
    )
    city_lookup = build_airport_lookup(
        airports, "city", "destination", "destination_city"
    )
    enriched = most_delayed.join(city_lookup, "destination", "left")
    return enriched.select(*ROUTE_KEY, "destination_city", "total_delays", "delay_rank")


def build_route_graph(flights: DataFrame) -> LanedGraph:
    """Build the route graph in one scan, weighting edges by flight count and excluding self-loops."""
    endpoints = col("origin").alias("source"), col("destination").alias("target")
    non_loop_flights = flights.filter(col("origin") != col("destination"))
    return write_partitioned_graph(count_by(non_loop_flights, "weight", *endpoints))


def fewest_legs(flights: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Compute the minimum number of legs from each origin to each airport, with the previous stop."""
    column_mapping = {"start": "start_code", "node": "airport", "hops": "legs"}
    return shortest_path_lengths(
        build_route_graph(flights), origins
    ).withColumnsRenamed(column_mapping)


def airport_importance(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the route graph, weighting routes by flight count."""
    return page_rank(build_route_graph(flights)).withColumnRenamed("node", "airport")
