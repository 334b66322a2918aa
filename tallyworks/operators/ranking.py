"""Global and per-group top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, dense_rank, desc


def top_n_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """Return the first ``n`` rows in order. Each task keeps only ``n``, avoiding a full sort."""
    return df.orderBy(*order).limit(n)


def order_by_frequency(
    counts_df: DataFrame, count_col: str, limit: int | None = None
) -> DataFrame:
    """Sort groups by count descending, breaking ties by key ascending with nulls last."""
    tiebreakers = [
        asc_nulls_last(name) for name in counts_df.columns if name != count_col
    ]
    sorted_df = counts_df.orderBy(desc(count_col), *tiebreakers)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_ranks_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    max_rank: int,
    rank_col: str,
) -> DataFrame:
    """Return the rows of each group with a dense rank of at most ``max_rank``, including ties.

    Spark also applies the rank limit in each task before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= max_rank)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, *order: Column
) -> DataFrame:
    """Return the first ``n`` rows of each group. Each task shuffles at most ``n`` per group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")
