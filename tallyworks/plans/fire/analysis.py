"""End-to-end fire call analysis, from CSV files to warehouse tables and summary metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyworks.operators.aggregates import global_aggregate
from tallyworks.operators.ranking import order_by_frequency
from tallyworks.plans.fire import loading, publishing, reports
from tallyworks.plans.fire.calls import (
    RESPONSE_TIME_COLUMN,
    filter_by_year,
    incident_year,
    typed,
)
from tallyworks.sources.warehouse import Warehouse


def _most_frequent_value(counts_df: DataFrame) -> Column:
    return order_by_frequency(counts_df, "calls", 1).drop("calls").scalar()


def run(
    spark: SparkSession, input_dir: str, output_dir: str, year: int, database: str = ""
) -> DataFrame:
    """Save the raw calls, typed calls and four report tables, and return a one-row summary.

    The CSV files are parsed once; every later step reads the previous step's Parquet output. Each
    step overwrites its output, so an interrupted job is safe to rerun.
    """
    warehouse = Warehouse(spark, output_dir, database)
    raw_df = loading.ingest(input_dir, warehouse, overwrite=True).rows
    calls_df = publishing.publish(typed(raw_df), warehouse)
    year_calls_df = filter_by_year(calls_df, year)

    def save_report(table_name: str, counts_df: DataFrame) -> DataFrame:
        return warehouse.save_table(table_name, counts_df, overwrite=True)

    by_type_df = save_report("calls_by_type", reports.calls_by_type(calls_df))
    by_month_df = save_report("calls_by_month", reports.calls_by_month(year_calls_df))
    by_week_df = save_report("calls_by_week", reports.calls_by_week(year_calls_df))
    by_neighborhood_df = save_report(
        "calls_by_neighborhood", reports.calls_by_neighborhood(year_calls_df)
    )
    worst_response = reports.worst_response(year_calls_df).select(struct("*")).scalar()

    totals_df = calls_df.agg(
        count("*").alias("total_rows"),
        F.min(incident_year()).alias("first_year"),
        F.max(incident_year()).alias("last_year"),
    )
    return totals_df.withColumn("worst", worst_response).select(
        "total_rows",
        global_aggregate(by_type_df, count("*")).alias("call_types"),
        _most_frequent_value(by_type_df).alias("top_call_type"),
        "first_year",
        "last_year",
        _most_frequent_value(by_month_df).alias("busiest_month"),
        _most_frequent_value(by_week_df).alias("busiest_week"),
        _most_frequent_value(by_neighborhood_df).alias("busiest_neighborhood"),
        col("worst")[RESPONSE_TIME_COLUMN].alias("worst_delay"),
        col("worst")["neighborhood"].alias("worst_neighborhood"),
    )
