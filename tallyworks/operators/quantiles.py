"""Exact quantiles per group, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, when

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.joins import join_null_safe

_BINS_PER_DOUBLING = 64


def _bin(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``.

    For 32-bit floats there are fewer than 36,000 bins, each with fewer than 200,000 values.
    """
    bin_index = floor((log2(F.abs(value)) + 1100) * _BINS_PER_DOUBLING)
    return when(value > 0, bin_index).when(value < 0, -bin_index).otherwise(0)


def exact_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at 1-based position ``ceil(q * n)`` for each group and quantile ``q``.

    ``histogram_df`` has one row per group and finite value, with its frequency in ``count``. It is
    read twice. Cumulative counts over coarse bins locate the bin containing each position, and only
    those bins are sorted. The result has a column for each name in ``quantiles``.
    """
    count = col("count")
    binned_df = histogram_df.withColumn("_bin", _bin(col(value_col)))
    bin_key = [*group_cols, "_bin"]

    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum(count).over(group_window)
    bin_offset = F.sum(count).over(group_window.orderBy("_bin")) - count
    # Each quantile's position relative to the start of the bin.
    positions = {
        f"_{name}": integer_divide(group_size * q.numerator - 1, lit(q.denominator))
        + 1
        - bin_offset
        for name, q in quantiles.items()
    }
    bins_df = (
        binned_df.groupBy(*bin_key)
        .agg(F.sum(count).alias("count"))
        .withColumns(positions)
    )
    contains_quantile = reduce(
        or_, (col(position).between(1, count) for position in positions)
    )
    target_bins_df = bins_df.filter(contains_quantile).drop("count")

    cumulative_count = F.sum(count).over(
        Window.partitionBy(*bin_key).orderBy(value_col)
    )
    ranked_df = join_null_safe(binned_df, target_bins_df, bin_key).withColumn(
        "_last", cumulative_count
    )
    first_pos = col("_last") - count + 1
    last_pos = col("_last")
    quantile_aggs = [
        F.max(when(col(f"_{name}").between(first_pos, last_pos), col(value_col))).alias(
            name
        )
        for name in quantiles
    ]
    return ranked_df.groupBy(*group_cols).agg(*quantile_aggs)
