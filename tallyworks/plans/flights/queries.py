"""Flight report queries that read tables from a data directory and apply fixed parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.flights import (
    airports,
    analysis,
    cleansing,
    comparison,
    numbering,
    prediction,
    quality,
    reports,
    routes,
    sharing,
)
from tallyworks.sources.scratch import new_scratch_path
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

FLIGHT_YEAR = 2018
WATCHED_ROUTES = (
    ("SEA", "SFO"),
    ("SFO", "ORD"),
    ("JFK", "LAX"),
    ("HNL", "JFK"),
    ("JFK", "AAA"),
)


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departure_delays")


def _read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def flight_long_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights longer than 1000 miles, sorted by distance descending."""
    flights = _read_flights(spark, data_dir)
    return reports.long_flights(flights.select("distance", "origin", "destination"))


def flight_sfo_ord_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SFO to ORD flights delayed by more than two hours, sorted by delay descending."""
    return analysis.sfo_ord_delays(_read_flights(spark, data_dir))


def flight_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flight with its delay band."""
    return reports.delay_bands(_read_flights(spark, data_dir))


def flight_bands_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of delay bands for each month."""
    return reports.bands_by_month(_read_flights(spark, data_dir))


def flight_delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and delay statistics for each hour of the day."""
    return reports.delays_by_hour(_read_flights(spark, data_dir))


def flight_month_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination, month and delay of each flight from SEA."""
    return reports.delays_with_month(
        _read_flights(spark, data_dir).filter(col("origin") == "SEA")
    )


def flight_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean and maximum delay from SEA per destination into January and February columns."""
    seattle_flights = _read_flights(spark, data_dir).filter(col("origin") == "SEA")
    return reports.month_pivot(seattle_flights, {"jan": 1, "feb": 2})


def flight_union_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all flights with the delayed New Year's morning flights, keeping duplicates."""
    flights = _read_flights(spark, data_dir)
    return sharing.register_union_view(
        flights, analysis.late_on_new_years_morning(flights)
    )


def flight_origin_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read SFO flights through a global temp view and JFK flights through a session temp view."""
    return sharing.read_via_origin_views(_read_flights(spark, data_dir), "SFO", "JFK")


def flight_sql_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SFO and JFK per destination via a SQL script that creates, reads and drops two views."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "comparison"))
    return comparison.compare_origins(_read_flights(spark, data_dir), warehouse)


def flight_cleanse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with cleaned codes, a parsed timestamp and any rejection reason."""
    flights = _read_flights(spark, data_dir)
    airports_df = _read_airports(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "cleansing"))
    return cleansing.cleanse(flights, airports_df, FLIGHT_YEAR, warehouse).all_flights()


def flight_origin_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights from known airports, replacing the origin code with its city and state."""
    flights = _read_flights(spark, data_dir)
    return airports.with_origin_city(flights, _read_airports(spark, data_dir)).drop(
        "origin"
    )


def flight_destination_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights, enriched with the destination city and state where available."""
    return airports.with_destination_city(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def flights_unlisted_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose origin has no match in the airports table."""
    return airports.find_unmatched_origin_flights(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def airport_departure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the departure count and total delay for each airport in the airports table."""
    return airports.departure_totals(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def airport_code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile origin codes with the airports table, including unmatched codes on both sides."""
    return airports.reconcile_codes(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def airports_with_long_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports with at least one departure delayed by more than six hours."""
    return airports.find_airports_with_delay_above(
        _read_airports(spark, data_dir), _read_flights(spark, data_dir), 360
    )


def state_pair_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count, miles and mean delay for each pair of states."""
    return airports.state_pair_delays(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that violate each basic data quality rule."""
    return quality.quality_report(
        _read_flights(spark, data_dir), _read_airports(spark, data_dir)
    )


def route_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight counts and delay statistics for ``WATCHED_ROUTES``."""
    return routes.watchlist(_read_flights(spark, data_dir), WATCHED_ROUTES)


def route_on_time_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and the mean and maximum delay for each route."""
    return routes.on_time_scorecard(_read_flights(spark, data_dir))


def route_worst_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by total delay for each origin."""
    flights = _read_flights(spark, data_dir)
    return routes.worst_destinations_with_city(flights, _read_airports(spark, data_dir))


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs to each airport from SEA, SFO and JFK."""
    return routes.fewest_legs(_read_flights(spark, data_dir), analysis.RANKED_ORIGINS)


def airport_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route graph."""
    return routes.airport_importance(_read_flights(spark, data_dir))


def flight_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay probability for flights on or after the 25th of each month."""
    return prediction.predict_delays(_read_flights(spark, data_dir))


def cubed_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integers from 1 through the flight count, with their cubes."""
    return numbering.cubed_range(spark, 1, _read_flights(spark, data_dir).count() + 1)
