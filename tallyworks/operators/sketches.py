"""Approximate aggregations using fixed-size sketches, built in each task before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

_MERGE_BUCKETS = 64


def distinct_estimate(value: Column, precision: int = 14) -> Column:
    """Return an aggregate that estimates the distinct non-null count using HyperLogLog.

    The standard error is 0.8% by default. Values are hashed first because the sketch would
    otherwise ignore empty strings.
    """
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, precision))


def frequent_values(
    df: DataFrame,
    value_col: str,
    min_share: float,
    relative_error: float,
    count_col: str,
) -> DataFrame:
    """Return the non-null values whose estimated share of non-null rows exceeds ``min_share``.

    Each estimate is within ``relative_error`` times the non-null row count. Each task emits one
    frequent-items sketch, and these are merged in two stages, so the cost does not grow with
    cardinality and no single task merges them all.
    """
    top_k = math.ceil(1 / min_share)
    # The sketch's error is at most 3.5 / max_items_tracked of its input row count.
    max_items_tracked = max(top_k, math.ceil(3.5 / relative_error))

    def merge_sketches(sketches_df: DataFrame, *keys: Column) -> DataFrame:
        sketch = call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        )
        return sketches_df.groupBy(*keys).agg(
            sketch.alias("sketch"), F.sum("rows").alias("rows")
        )

    sketch = call_function(
        "approx_top_k_accumulate", col(value_col), lit(max_items_tracked)
    )
    bucket_sketches_df = (
        df.filter(col(value_col).isNotNull())
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    # Group by a constant so that empty input returns no rows; a global merge would fail on it.
    merged_df = merge_sketches(bucket_sketches_df, lit(True))
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        merged_df.select(inline(top_items), "rows")
        .filter(col("count") > col("rows") * min_share)
        .select(col("item").alias(value_col), col("count").alias(count_col))
    )
