"""Run the candy reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.candy import reports
from tallyworks.sources.tables import read_table


def candy_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, maximum, minimum, mean and number of non-null candy counts."""
    return reports.count_stats(read_table(spark, data_dir, "candy_counts"))


def candy_state_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of forms and the mean candy count per state."""
    return reports.state_averages(read_table(spark, data_dir, "candy_counts"))


def candy_favorite_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top color and its share of the state's candies."""
    return reports.favorite_colors(read_table(spark, data_dir, "candy_counts"))


def candy_state_color_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every state and color combination, including unreported pairs."""
    return reports.state_color_grid(read_table(spark, data_dir, "candy_counts"))
