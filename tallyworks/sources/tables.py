"""Read input tables from a data directory and build small DataFrames from in-memory rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallyworks.sources import schemas
from tallyworks.sources.files import Folder
from tallyworks.sources.views import register_view

TABLES = {
    "fire_calls": schemas.FIRE_CALL,
    "fire_call_updates": schemas.FIRE_CALL_UPDATE,
    "fire_call_lines": schemas.RAW_LINE,
    "departure_delays": schemas.FLIGHT,
    "flight_lines": schemas.RAW_LINE,
    "airports": schemas.AIRPORT,
    "airport_lines": schemas.RAW_LINE,
    "candy_counts": schemas.CANDY_FORM,
    "candy_lines": schemas.RAW_LINE,
    "book_lines": schemas.BOOK_LINE,
    "temperature_series": schemas.TEMPERATURE_SERIES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def register_table_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table found in ``data_dir`` as a temporary view of the same name."""
    folder = Folder(spark, data_dir)
    for name in TABLES:
        if folder.exists(f"{name}.parquet"):
            register_view(read_table(spark, data_dir, name), name)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: schemas.Columns
) -> DataFrame:
    """Create a DataFrame from in-memory rows of numbers, strings, booleans and lists.

    The rows are embedded in the query plan as a literal, because ``createDataFrame`` would route
    them through Python workers.
    """
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    schema = f"array<struct<{schemas.to_ddl(columns)}>>"
    parsed = from_json(lit(records_json), schema, {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
