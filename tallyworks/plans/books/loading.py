"""Build an inventory of the book files in a directory."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tallyworks.sources.scratch import materialize
from tallyworks.sources.text import extract_file_name, read_lines_with_position

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BookInventory:
    """Each book's ``file_name``, ``line_count`` and ``first_line``, plus the total line count."""

    books: DataFrame
    total_lines: int


def build_inventory(
    spark: SparkSession,
    input_dir: str,
    folder_key: str = "",
    keep_returns: bool = False,
) -> BookInventory:
    """Count the lines of each text file, empty ones included, and find its first line.

    Large files are split across tasks, each of which shuffles one row per file. Files under a
    ``<folder_key>=name`` directory form one book. With ``keep_returns``, only LF ends a line.
    """
    file_stats_df = (
        read_lines_with_position(spark, input_dir, keep_returns)
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"), min_by("line_text", "position").alias("opening")
        )
    )
    books_df = file_stats_df.groupBy(
        extract_file_name(col("file_path"), folder_key).alias("file_name")
    ).agg(
        F.sum("lines").alias("line_count"),
        min_by("opening", "file_path").alias("first_line"),
    )
    books_df = materialize(books_df, "books")
    inventory = BookInventory(
        books_df, books_df.agg(F.sum("line_count")).first()[0] or 0
    )
    log.info("read %d lines from %s", inventory.total_lines, input_dir)
    return inventory
