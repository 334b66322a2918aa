"""Single-pass approximate aggregations of raw rows that avoid the shuffle cost of exact results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from tallyworks.functions.numbers import is_finite
from tallyworks.operators.sketches import distinct_estimate, frequent_values


def estimate_distinct_counts(raw_calls: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct addresses and incidents per neighborhood."""
    return raw_calls.groupBy("neighborhood").agg(
        count("*").alias("dispatches"),
        distinct_estimate(col("address")).alias("addresses"),
        distinct_estimate(col("incident_number")).alias("incidents"),
    )


def estimate_delay_percentiles(raw_calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of each call type's n finite delays, within n / accuracy ranks."""
    percentiles = percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        raw_calls.filter(is_finite(col("delay")))
        .groupBy("call_type")
        .agg(
            count("*").alias("dispatches"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p90"),
            percentiles[2].alias("p99"),
        )
    )


def estimate_frequent_addresses(
    raw_calls: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Find addresses with more than ``min_share`` of the dispatches, to within ``max_error``."""
    return frequent_values(raw_calls, "address", min_share, max_error, "dispatches")
