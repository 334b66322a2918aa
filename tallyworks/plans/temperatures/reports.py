"""Per-series and cross-series statistics. Sensor fault codes count as readings unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    col,
    concat,
    count_if,
    exists,
    posexplode,
)

from tallyworks.functions import arrays
from tallyworks.functions.numbers import integer_divide
from tallyworks.sources.views import register_view

SERIES_VIEW = "temperature_series_view"
# Sentinel values that a failed sensor reports instead of a reading.
FAULT_CODES = (-9999, 2**31 - 1)


def series_stats(series: DataFrame, threshold: int = 38, offset: int = 32) -> DataFrame:
    """Compute per-series statistics with array functions, avoiding a shuffle.

    ``offset`` is the Fahrenheit offset for individual readings; the mean always uses 32. The input
    remains registered as a session temp view.
    """
    celsius = col("celsius")
    stats = register_view(series, SERIES_VIEW).select(
        "series_id",
        arrays.all_to_fahrenheit(celsius, offset).alias("fahrenheit"),
        arrays.filter_above(celsius, threshold).alias("high"),
        arrays.holds(celsius, threshold).alias(f"has_{threshold}"),
        arrays.total(celsius).alias("total"),
    )
    mean = integer_divide(col("total"), array_size("fahrenheit"))
    return stats.withColumns(
        {"avg_celsius": mean, "avg_fahrenheit": arrays.to_fahrenheit(mean)}
    )


def hot_runs(series: DataFrame, threshold: int = 38) -> DataFrame:
    """Return the peak and longest run above ``threshold`` for each series that exceeds it.

    Fault codes are not valid readings here: they never count as the peak and, like nulls, end a run.
    """

    def is_hot(reading: Column) -> Column:
        return (reading > threshold) & ~reading.isin(*FAULT_CODES)

    celsius = col("celsius")
    return series.filter(exists(celsius, is_hot)).select(
        "series_id",
        array_max(F.filter(celsius, is_hot)).alias("peak_celsius"),
        arrays.longest_run(celsius, is_hot).alias("longest_run"),
    )


def histogram(series: DataFrame) -> DataFrame:
    """Count the readings at each temperature and the series that contain it.

    Each series is exploded along with a deduplicated copy of itself, so both counts are simple sums
    and the series IDs are never shuffled.
    """
    exploded = series.select("celsius", array_distinct("celsius").alias("once")).select(
        array_size("once").alias("distinct_values"),
        posexplode(concat("once", "celsius")).alias("position", "degrees_c"),
    )
    in_distinct_copy = col("position") < col("distinct_values")
    return (
        exploded.filter(col("degrees_c").isNotNull())
        .groupBy("degrees_c")
        .agg(
            arrays.to_fahrenheit(col("degrees_c")).alias("degrees_f"),
            count_if(~in_distinct_copy).alias("readings"),
            count_if(in_distinct_copy).alias("series_count"),
        )
    )
