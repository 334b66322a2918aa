"""Publish and export typed calls, and read exports back as downstream consumers would."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyworks.functions.numbers import finite_or_null
from tallyworks.plans.fire.calls import RESPONSE_TIME_COLUMN
from tallyworks.sources.formats import read_files, write_files
from tallyworks.sources.warehouse import Warehouse

TYPED_CALLS_TABLE = "fire_calls_typed"

# The type that JSON schema inference yields for each source type; all others become strings.
_JSON_TYPES = {
    "int": "bigint",
    "bigint": "bigint",
    "float": "double",
    "boolean": "boolean",
}


def publish(calls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the Parquet folder and managed table with the calls, and return the table."""
    return warehouse.save_folder_and_table(TYPED_CALLS_TABLE, calls, overwrite=True)


def export(calls: DataFrame, output_folder: str, file_format: str) -> str:
    """Overwrite ``fire_calls_<format>`` in the output folder, and return its path.

    CSV files have no header. JSON cannot represent NaN or infinity, so it uses null instead.
    """
    if file_format == "json":
        calls = calls.withColumn(
            RESPONSE_TIME_COLUMN, finite_or_null(col(RESPONSE_TIME_COLUMN))
        )
    folder = f"{output_folder}/fire_calls_{file_format}"
    write_files(calls, folder, file_format, overwrite=True)
    return folder


def round_trip(calls: DataFrame, output_folder: str, file_format: str) -> DataFrame:
    """Export the calls and read them back without an explicit schema.

    Avro and Parquet embed their schema, so they are lossless. JSON is read with inferred types
    and in alphabetical column order. CSV is read as the string columns ``_c0``, ``_c1``, ..., and
    empty strings become null.
    """
    reloaded = read_files(
        calls.sparkSession, export(calls, output_folder, file_format), file_format
    )
    if file_format == "json":
        expected_types = {
            name: _JSON_TYPES.get(data_type, "string")
            for name, data_type in sorted(calls.dtypes)
        }
    elif file_format == "csv":
        expected_types = {
            f"_c{position}": "string" for position in range(len(calls.columns))
        }
    else:
        return reloaded
    # Schema inference cannot recover all-null columns, and empty files yield no columns at all.
    missing_columns = expected_types.keys() - set(reloaded.columns)
    with_all_columns = reloaded.withColumns(dict.fromkeys(missing_columns, lit(None)))
    return with_all_columns.select(
        [col(name).cast(data_type) for name, data_type in expected_types.items()]
    )
