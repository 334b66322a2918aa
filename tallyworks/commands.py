"""CLI commands for running the jobs.

Each decorated function is one command. Positional parameters become arguments, keyword-only
parameters become options, and any returned DataFrame is shown when the job finishes.
"""

import inspect
import logging
import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.sql import register_sql_functions
from tallyworks.operators.aggregates import count_by
from tallyworks.plans.books import loading as book_loading
from tallyworks.plans.books import queries as book_queries
from tallyworks.plans.candy import analysis as candy
from tallyworks.plans.candy import queries as candy_queries
from tallyworks.plans.fire import analysis as fire
from tallyworks.plans.fire import backfill, history, publishing
from tallyworks.plans.fire import loading as fire_loading
from tallyworks.plans.fire import queries as fire_queries
from tallyworks.plans.fire.calls import typed
from tallyworks.plans.fire.corrections import CallStore, refresh_years
from tallyworks.plans.flights import analysis as flights
from tallyworks.plans.flights import cleansing, sharing
from tallyworks.plans.flights import queries as flight_queries
from tallyworks.plans.flights.loading import read_flights
from tallyworks.plans.temperatures import queries as temperature_queries
from tallyworks.sources import schemas
from tallyworks.sources.changes import ChangeTable, list_merged_folders
from tallyworks.sources.formats import read_files, write_files
from tallyworks.sources.partitioned import list_superseded_folders
from tallyworks.sources.scripts import run_script
from tallyworks.sources.tables import register_table_views
from tallyworks.sources.warehouse import Warehouse
from tallyworks.streaming import fire as fire_streams
from tallyworks.streaming import flights as flight_streams
from tallyworks.streaming.runner import Pace, read_parquet_stream

log = logging.getLogger(__name__)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = _get_public_functions(
    fire_queries, flight_queries, candy_queries, book_queries, temperature_queries
)
COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_parquet(spark: SparkSession, path: str, schema: schemas.Columns) -> DataFrame:
    return read_files(spark, path, "parquet", schemas.to_ddl(schema))


@_command
def report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str = "",
    file_format: str = "parquet",
) -> DataFrame | None:
    """Run a report on a data folder's tables and show it or write it to <output>/<name>."""
    report_df = REPORTS[name](spark, data_dir)
    if not output:
        return report_df
    write_files(report_df, f"{output}/{name}", file_format, overwrite=True, header=True)
    log.info("stored %s in %s", name, output)
    return None


@_command
def sql(spark: SparkSession, data_dir: str, script: str) -> DataFrame:
    """Run SQL statements or a .sql file using a data folder's tables and the SQL functions."""
    register_table_views(spark, data_dir)
    register_sql_functions(spark)
    is_file = script.endswith(".sql") and os.path.isfile(script)
    return run_script(spark, Path(script).read_text("utf-8-sig") if is_file else script)


@_command
def fire_profile(
    spark: SparkSession, csv_folder: str, *, sample: bool = False
) -> DataFrame:
    """Profile the columns of fire-call CSV files, using all rows or a 0.1% sample."""
    profile_fn = fire_loading.sampled_schema if sample else fire_loading.text_profile
    return profile_fn(spark, csv_folder).orderBy("field_no")


@_command
def fire_ingest(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    *,
    overwrite: bool = False,
    database: str = "",
) -> None:
    """Load fire-call CSV files into a Parquet folder and a table; invalid values become null."""
    fire_loading.ingest(csv_folder, Warehouse(spark, output, database), overwrite)


@_command
def fire_screen(
    spark: SparkSession, csv_folder: str, output: str, *, database: str = ""
) -> DataFrame:
    """Load valid rows from fire-call CSV files and quarantine the rest with a reason."""
    rejected_df = fire_loading.validate_and_load_files(
        csv_folder, Warehouse(spark, output, database)
    ).rejected
    return count_by(rejected_df, "lines", "reason", "bad_column")


@_command
def fire_analysis(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    *,
    year: int = fire_queries.REPORT_YEAR,
    database: str = "",
) -> DataFrame:
    """Build raw, typed and report tables from fire-call CSV files and show a summary."""
    return fire.run(spark, csv_folder, output, year, database)


@_command
def fire_publish(
    spark: SparkSession, calls: str, output: str, *, database: str = ""
) -> None:
    """Parse timestamps in raw Parquet calls and publish the result as a folder and a table."""
    raw_df = _read_parquet(spark, calls, schemas.FIRE_CALL)
    publishing.publish(typed(raw_df), Warehouse(spark, output, database))


@_command
def fire_export(
    spark: SparkSession, calls: str, output: str, *, file_format: str = "avro"
) -> None:
    """Parse timestamps in raw Parquet calls and export the result for downstream consumers."""
    publishing.export(
        typed(_read_parquet(spark, calls, schemas.FIRE_CALL)), output, file_format
    )


@_command
def fire_store(spark: SparkSession, calls: str, store: str) -> None:
    """Run a full load of the year-partitioned call store from raw Parquet calls."""
    CallStore(spark, store).load(_read_parquet(spark, calls, schemas.FIRE_CALL))


@_command
def fire_merge(spark: SparkSession, updates: str, store: str) -> DataFrame:
    """Merge Parquet corrections into the store, rewriting only the affected year partitions."""
    corrections_df = _read_parquet(spark, updates, schemas.FIRE_CALL_UPDATE)
    return refresh_years(CallStore(spark, store), corrections_df)


@_command
def fire_history(
    spark: SparkSession, calls: str, updates: str, output: str, *, database: str = ""
) -> None:
    """Save every version of each dispatch with its validity period (SCD Type 2)."""
    raw_df = _read_parquet(spark, calls, schemas.FIRE_CALL)
    corrections_df = _read_parquet(spark, updates, schemas.FIRE_CALL_UPDATE)
    history.save_history(raw_df, corrections_df, Warehouse(spark, output, database))


@_command
def fire_as_of(
    spark: SparkSession, history_folder: str, time: str, data_dir: str
) -> None:
    """Write a snapshot of the calls as of a time like 2019-01-15T12:00 to a new data folder."""
    history_df = _read_parquet(
        spark, f"{history_folder}/tables/{history.HISTORY_TABLE}", history.COLUMNS
    )
    snapshot_df = history.as_of(history_df, datetime.fromisoformat(time))
    write_files(snapshot_df, f"{data_dir}/fire_calls.parquet", "parquet")


@_command
def fire_backfill(
    spark: SparkSession, calls: str, output: str, *, database: str = ""
) -> None:
    """Publish raw Parquet calls, filling missing neighborhoods from the nearest known location."""
    raw_df = _read_parquet(spark, calls, schemas.FIRE_CALL)
    backfill.backfill_neighborhoods(raw_df, Warehouse(spark, output, database))


@_command
def flight_cleanse(
    spark: SparkSession,
    departures: str,
    airports: str,
    output: str,
    *,
    year: int = flight_queries.FLIGHT_YEAR,
    database: str = "",
) -> DataFrame:
    """Clean Parquet departures, publish valid rows and quarantine the rest with a reason."""
    departures_df = _read_parquet(spark, departures, schemas.FLIGHT)
    airports_df = _read_parquet(spark, airports, schemas.AIRPORT)
    result = cleansing.cleanse(
        departures_df, airports_df, year, Warehouse(spark, output, database)
    )
    return count_by(result.rejected, "flights", "reject_reason")


@_command
def flight_analysis(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Build the three sorted delay reports from departure CSV files."""
    return flights.run(spark, csv_folder, output)


@_command
def route_ranking(
    spark: SparkSession, csv_folder: str, output: str, *, database: str = ""
) -> DataFrame:
    """Save the total delay per monitored route and show the top three for each origin."""
    return flights.rank_routes(spark, csv_folder, output, database)


@_command
def flight_morning(
    spark: SparkSession, csv_folder: str, airport_folder: str
) -> DataFrame:
    """Show delayed New Year's morning flights from SEA to SFO with their city and status."""
    return flights.morning_status(spark, csv_folder, airport_folder)


@_command
def flight_tables(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Smoke-test a database by creating, reading and dropping managed and external flight tables."""
    return sharing.check_table_life_cycle(
        read_flights(spark, csv_folder), Warehouse(spark, output)
    )


@_command
def candy_analysis(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Count the poll responses in candy CSV files by state and color."""
    return candy.run(spark, csv_folder).totals


@_command
def book_stock(
    spark: SparkSession,
    text_folder: str,
    *,
    folder_key: str = "",
    keep_returns: bool = False,
) -> DataFrame:
    """Show the line count and the first line of each text file."""
    return book_loading.build_inventory(
        spark, text_folder, folder_key, keep_returns
    ).books


@_command
def stream_dispatches(
    spark: SparkSession, calls: str, output: str, *, every: str = ""
) -> None:
    """Deduplicate dispatches from a stream of Parquet calls and append them to a table."""
    fire_streams.publish_once(
        read_parquet_stream(spark, calls, schemas.FIRE_CALL), output, Pace(every)
    )


@_command
def stream_battalions(
    spark: SparkSession, calls: str, output: str, *, every: str = ""
) -> None:
    """Track battalion load over a 24-hour sliding window from a stream of Parquet calls."""
    stream_df = read_parquet_stream(spark, calls, schemas.FIRE_CALL)
    fire_streams.track_battalion_load(stream_df, output, Pace(every))


@_command
def stream_spells(
    spark: SparkSession, calls: str, output: str, *, every: str = ""
) -> None:
    """Track activity sessions per address from a stream of Parquet calls."""
    stream_df = read_parquet_stream(spark, calls, schemas.FIRE_CALL)
    fire_streams.track_address_spells(stream_df, output, Pace(every))


@_command
def stream_versions(
    spark: SparkSession, updates: str, output: str, *, every: str = ""
) -> None:
    """Track the latest version of each dispatch from a stream of Parquet corrections."""
    stream_df = read_parquet_stream(spark, updates, schemas.FIRE_CALL_UPDATE)
    fire_streams.track_latest_versions(stream_df, output, Pace(every))


@_command
def stream_flights(
    spark: SparkSession, csv_folder: str, output: str, *, every: str = ""
) -> None:
    """Incrementally append departure CSV files to a table, processing each file once."""
    flight_streams.ingest_new_files(spark, csv_folder, output, pace=Pace(every))


@_command
def stream_states(
    spark: SparkSession, departures: str, airports: str, output: str, *, every: str = ""
) -> None:
    """Track on-time and delayed counts per state from a stream of Parquet departures."""
    stream_df = read_parquet_stream(spark, departures, schemas.FLIGHT)
    airports_df = _read_parquet(spark, airports, schemas.AIRPORT)
    flight_streams.track_state_status(stream_df, airports_df, output, Pace(every))


@_command
def stream_table(
    spark: SparkSession, folder: str, *, output: str = ""
) -> DataFrame | None:
    """Show a stream's current battalions, sessions or versions, or copy them to new Parquet files."""
    snapshot_df = ChangeTable.open(spark, folder).read()
    if not output:
        return snapshot_df
    write_files(snapshot_df, output, "parquet")
    return None


@_command
def obsolete(spark: SparkSession, folder: str) -> None:
    """Print the folders of a store or a stream that are superseded and may be deleted."""
    for path in (
        *list_superseded_folders(spark, folder),
        *list_merged_folders(spark, folder),
    ):
        print(path)
