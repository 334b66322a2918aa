"""Densify sparse aggregates by filling in missing key combinations and dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tallyworks.operators.aggregates import zero_if_null


def complete_grid(
    df: DataFrame, row_key: str, column_key: str, num_buckets: int = 32
) -> DataFrame:
    """Return every pair of non-null ``row_key`` and ``column_key`` values, with missing metrics as 0.

    ``df`` has one row per observed pair. The grid is bucketed by the hash of ``column_key`` and
    built by joining on the bucket, so neither axis has to fit in a single task.
    """
    metric_columns = [name for name in df.columns if name not in (row_key, column_key)]
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1))).alias("_strip")
    hash_bucket = pmod(F.hash(column_key), lit(num_buckets)).alias("_strip")
    row_axis = df.select(row_key).dropna().distinct().select(row_key, all_buckets)
    column_axis = (
        df.select(column_key).dropna().distinct().select(column_key, hash_bucket)
    )
    grid = row_axis.join(column_axis, "_strip").join(df, [row_key, column_key], "left")
    return grid.select(row_key, column_key, *map(zero_if_null, metric_columns))


def daily_with_trailing_mean(
    counts: DataFrame,
    date_column: str,
    count_column: str,
    window_days: int,
    mean_column: str,
) -> DataFrame:
    """Return every date in the observed range with its count and ``window_days`` trailing mean.

    ``counts`` has one row per date with a positive count. Each count is exploded to the dates whose
    window includes it, and a calendar adds the missing dates. A single aggregation then replaces a
    sliding window, which would need the whole series in one task.
    """
    # Referencing the count keeps this branch identical to the other, so the two share one scan.
    active_date = when(col(count_column) > 0, col(date_column))
    date_range = counts.agg(
        F.min(active_date).alias("first"), F.max(active_date).alias("last")
    )
    calendar = date_range.select(
        explode(sequence("first", "last")).alias(date_column), "first"
    )

    lag = explode(sequence(lit(0), lit(window_days - 1))).alias("lag")
    lagged = counts.select(date_column, count_column, lag).withColumn(
        date_column, date_add(date_column, "lag")
    )

    totals = (
        calendar.unionByName(lagged, allowMissingColumns=True)
        .groupBy(date_column)
        .agg(
            F.max("first").alias("first"),
            F.sum(when(col("lag") == 0, col(count_column))).alias(count_column),
            F.sum(count_column).alias("trailing"),
        )
        .filter(col("first").isNotNull())
    )
    days_covered = least(date_diff(date_column, "first") + 1, lit(window_days))
    mean = zero_if_null("trailing") / days_covered
    return totals.select(
        date_column, zero_if_null(count_column), mean.alias(mean_column)
    )
