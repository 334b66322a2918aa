"""Read the departure and airport files and register them as SQL views."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyworks.functions.sql import register_sql_functions
from tallyworks.sources import schemas
from tallyworks.sources.delimited import Layout, infer_layout, read_records, split_lines
from tallyworks.sources.text import read_text
from tallyworks.sources.views import register_view

log = logging.getLogger(__name__)

LAYOUT = Layout(schemas.FLIGHT)
FLIGHTS_VIEW = "departures_view"
AIRPORTS_VIEW = "airports_view"


def read_flights(spark: SparkSession, input_dir: str, trim: bool = False) -> DataFrame:
    """Read flights from CSV files. Set ``trim`` to allow spaces around delays and distances."""
    return read_records(spark, input_dir, LAYOUT, trim)


def read_flights_from_origins(
    spark: SparkSession, input_dir: str, origins: Sequence[str]
) -> DataFrame:
    """Read flights departing from ``origins``, allowing spaces around numeric fields.

    Text files have no predicate pushdown, so lines with none of the codes are dropped before parsing.
    """
    contains_origin = reduce(
        or_, (col("line_text").contains(code) for code in origins), lit(False)
    )
    raw_records = split_lines(
        read_text(spark, input_dir).filter(contains_origin), LAYOUT
    )
    return LAYOUT.typed(raw_records.filter(col("origin").isin(*origins)), trim=True)


def register_flights_view(flights: DataFrame) -> DataFrame:
    """Register and return a temporary view of the flights with a formatted date column.

    Also registers the date formatter as the SQL function ``readable_flight_date``.
    """
    register_sql_functions(flights.sparkSession, "readable_flight_date")
    with_formatted_date = flights.withColumn(
        "date_fm", expr("readable_flight_date(flight_date)")
    )
    return register_view(with_formatted_date, FLIGHTS_VIEW)


def register_airports_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return a temporary view of the tab-separated airport data.

    Column names come from the header and types are inferred from the values. The four known
    columns are always read as strings, since a code such as ``007`` is not a number.
    """
    inferred_layout = infer_layout(spark, input_dir, "\t")
    log.info("airport columns as inferred: %s", schemas.to_ddl(inferred_layout.columns))
    airports = read_records(spark, input_dir, inferred_layout.pinned(schemas.AIRPORT))
    return register_view(
        airports.filter(~col("iata").eqNullSafe("iata")), AIRPORTS_VIEW
    )
