"""Helpers for grouped counts, shares of a total and global aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide


def count_by(df: DataFrame, count_column: str, *keys: Column | str) -> DataFrame:
    """Count rows per key, treating null as a value of its own."""
    return df.groupBy(*keys).agg(count("*").alias(count_column))


def share_within(value_column: str, *keys: str) -> Column:
    """Return each row's share of its group total, or null if the total is 0. Use on aggregated rows."""
    return try_divide(
        col(value_column), F.sum(value_column).over(Window.partitionBy(*keys))
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery.

    An unpartitioned window would give the same result, but would move all rows to a single task.
    """
    return df.agg(aggregate).scalar()


def zero_if_null(name: str) -> Column:
    """Replace nulls, such as unmatched counts from an outer join, with 0, keeping the column name."""
    return coalesce(col(name), lit(0)).alias(name)
