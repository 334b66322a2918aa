"""Run the book reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.books import reports
from tallyworks.sources.tables import read_table


def book_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 lines of each book, both in full and truncated."""
    return reports.preview(read_table(spark, data_dir, "book_lines"))


def book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences and the books that contain it."""
    return reports.word_counts(read_table(spark, data_dir, "book_lines"))
