"""Reports over book lines with ``book_id``, ``line_no`` and ``line_text`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, explode, lower

from tallyworks.functions.text import truncate_text, words
from tallyworks.operators.aggregates import count_by
from tallyworks.operators.ranking import top_n_per_group


def preview(lines_df: DataFrame, num_lines: int = 20, width: int = 20) -> DataFrame:
    """Return the first ``num_lines`` lines of each book, in full and truncated to ``width``."""
    first_lines_df = top_n_per_group(lines_df, ["book_id"], num_lines, asc("line_no"))
    return first_lines_df.withColumn("shown", truncate_text(col("line_text"), width))


def word_counts(lines_df: DataFrame) -> DataFrame:
    """Count each word's occurrences and the books that contain it, ignoring case.

    Pre-aggregating by word and book avoids skew from both common words and long books.
    """
    words_df = lines_df.select(
        "book_id", explode(words(col("line_text"))).alias("word")
    )
    per_book_df = count_by(words_df, "uses", lower("word").alias("word"), "book_id")
    return per_book_df.groupBy("word").agg(
        F.sum("uses").alias("occurrences"), count("*").alias("books")
    )
