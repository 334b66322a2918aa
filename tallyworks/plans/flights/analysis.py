"""Flight jobs that read raw files. Each overwrites its output, so reruns are idempotent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyworks.functions.departures import NO_DELAY, REPORT_BANDS, flight_status
from tallyworks.operators.aggregates import zero_if_null
from tallyworks.plans.flights import airports, loading, reports, routes
from tallyworks.sources.formats import read_files, write_files
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import literal_table
from tallyworks.sources.views import register_view
from tallyworks.sources.warehouse import Warehouse

RANKED_ORIGINS = ("SEA", "SFO", "JFK")
RANKED_DESTINATIONS = ("SEA", "SFO", "JFK", "DEN", "ORD", "LAX", "ATL")
ROUTE_TOTALS_TABLE = "route_delay_totals"
MORNING_VIEW = "late_morning_view"


def sfo_ord_delays(flights: DataFrame) -> DataFrame:
    """Return SFO to ORD flights delayed by more than two hours, longest delay first."""
    return reports.long_delays(reports.filter_by_route(flights, "SFO", "ORD"))


def late_on_new_years_morning(flights: DataFrame) -> DataFrame:
    """Return delayed SEA to SFO flights scheduled before 10:00 on January 1."""
    return reports.late_departures(
        reports.filter_by_route(flights, "SEA", "SFO"), "01010"
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write three sorted reports to Parquet and return each one's row count and maximum delay.

    The delay-band report is summarized per band. The CSV files are parsed once and materialized as
    Parquet, so each report reads only the columns it needs.
    """
    parsed_flights = materialize(loading.read_flights(spark, input_dir), "departures")
    flights = loading.register_flights_view(parsed_flights)

    def write_and_reload(name: str, report: DataFrame) -> DataFrame:
        write_files(report, f"{output_dir}/{name}", "parquet", overwrite=True)
        return read_files(spark, f"{output_dir}/{name}", "parquet", report.schema)

    def label_delays(report: DataFrame, report_name: Column) -> DataFrame:
        return report.select(report_name.alias("report"), "delay")

    distances = flights.select("distance", "origin", "destination", "delay")
    long_distance_report = write_and_reload(
        "long_distance", reports.long_flights(distances)
    )
    sfo_ord_report = write_and_reload("sfo_ord", sfo_ord_delays(flights))
    delay_band_report = write_and_reload("delay_bands", reports.delay_bands(flights))
    summary = (
        label_delays(long_distance_report, lit("long_distance"))
        .union(label_delays(sfo_ord_report, lit("sfo_ord")))
        .union(label_delays(delay_band_report, col("flight_delays")))
        .groupBy("report")
        .agg(count("*").alias("flights"), F.max("delay").alias("max_delay"))
    )
    report_names = [
        "long_distance",
        "sfo_ord",
        *(label for label, _, _ in REPORT_BANDS),
        NO_DELAY,
    ]
    expected_reports = literal_table(
        spark, [(name,) for name in report_names], {"report": "string"}
    )
    return expected_reports.join(summary, "report", "left").withColumn(
        "flights", zero_if_null("flights")
    )


def rank_routes(
    spark: SparkSession, input_dir: str, output_dir: str, database: str = ""
) -> DataFrame:
    """Save total delays for the configured routes and rank each origin's three worst from that table."""
    flights = loading.read_flights_from_origins(spark, input_dir, RANKED_ORIGINS)
    totals = routes.delay_totals(
        routes.between(flights, RANKED_ORIGINS, RANKED_DESTINATIONS)
    )
    warehouse = Warehouse(spark, output_dir, database)
    warehouse.drop_table(ROUTE_TOTALS_TABLE)
    return routes.worst_destinations(
        warehouse.save_table(ROUTE_TOTALS_TABLE, totals, overwrite=True)
    )


def morning_status(
    spark: SparkSession, flights_dir: str, airports_dir: str
) -> DataFrame:
    """Return delayed New Year's morning flights with their origin city and a status instead of the delay.

    The flights, airports and delayed morning flights remain registered as temporary views.
    """
    loading.register_flights_view(loading.read_flights(spark, flights_dir, trim=True))
    airports_view = loading.register_airports_view(spark, airports_dir)
    seattle_departures = loading.read_flights_from_origins(spark, flights_dir, ["SEA"])
    morning_flights = register_view(
        late_on_new_years_morning(seattle_departures), MORNING_VIEW
    )
    return (
        airports.with_origin_city(morning_flights, airports_view)
        .withColumn("status", flight_status(col("delay")))
        .drop("delay")
        .withColumnRenamed("status", "flight_status")
    )
