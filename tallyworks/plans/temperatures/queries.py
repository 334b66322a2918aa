"""Temperature report queries that read tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.temperatures import reports
from tallyworks.sources.tables import read_table

# The published series have always used a Fahrenheit offset of 31 instead of the correct 32.
PUBLISHED_OFFSET = 31


def temperature_array_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each series to Fahrenheit and compute its high readings, sum and mean."""
    series = read_table(spark, data_dir, "temperature_series")
    return reports.series_stats(series, offset=PUBLISHED_OFFSET)


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each temperature across all series."""
    return reports.histogram(read_table(spark, data_dir, "temperature_series"))


def temperature_hot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series that exceed 38 degrees Celsius, with their peak and longest run above 38."""
    return reports.hot_runs(read_table(spark, data_dir, "temperature_series"))
