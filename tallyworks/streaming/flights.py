"""Streaming jobs for flight departures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyworks.functions.departures import flight_status
from tallyworks.plans.flights.airports import build_airport_lookup
from tallyworks.plans.flights.loading import LAYOUT
from tallyworks.sources.delimited import split_lines
from tallyworks.sources.partitioned import PartitionedTable
from tallyworks.sources.text import read_text_stream
from tallyworks.streaming.runner import (
    FILES_PER_BATCH,
    Pace,
    append_to_table,
    run_stream,
)

_STATUS_COLUMNS = {
    "origin_state": "string",
    "flight_status": "string",
    "flights": "bigint",
    "total_delay": "bigint",
}


def ingest_new_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    pace: Pace = Pace(),
    folder_key: str = "",
) -> DataFrame:
    """Append the records of each new CSV file to a table exactly once, with their ``file_name``.

    Files under a ``<folder_key>=name`` directory use ``name`` as their ``file_name``.
    """
    lines = read_text_stream(spark, input_folder, files_per_batch, folder_key)
    return append_to_table(
        LAYOUT.typed(split_lines(lines, LAYOUT)), output_folder, pace
    )


def summarize_loaded_files(loaded_df: DataFrame) -> DataFrame:
    """Compute per-file control totals for reconciliation against the source."""
    return loaded_df.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(col("delay").isNull()).alias("null_delays"),
        F.sum("delay").alias("delay_sum"),
    )


def track_state_status(
    flights: DataFrame, airports: DataFrame, folder: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain flight counts and total delay by origin state and flight status.

    The stream is aggregated by origin before joining the airport lookup, so busy airports cannot
    skew the join. Each micro-batch overwrites the small output table from the aggregation state.
    """
    spark = flights.sparkSession
    table = PartitionedTable(spark, folder, _STATUS_COLUMNS, "part")
    state_lookup = build_airport_lookup(airports, "state", "origin", "origin_state")

    def write_batch(origin_totals: DataFrame, _: int) -> None:
        state_totals = (
            state_lookup.join(origin_totals, "origin", "right")
            .groupBy("origin_state", "flight_status")
            .agg(
                F.sum("flights").alias("flights"),
                F.sum("total_delay").alias("total_delay"),
            )
        )
        table.replace_all(state_totals.withColumn("part", lit(0)))

    totals = flights.groupBy(
        "origin", flight_status(col("delay")).alias("flight_status")
    ).agg(count("*").alias("flights"), F.sum("delay").alias("total_delay"))
    run_stream(
        spark,
        totals.writeStream.outputMode("complete").foreachBatch(write_batch),
        folder,
        pace,
    )
    return table.read().drop("part")
