"""Reports over typed rows, deduplicated so that each dispatch or call is counted once."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    desc,
    lit,
    struct,
    when,
)

from tallyworks.functions.numbers import is_finite
from tallyworks.operators.aggregates import count_by, global_aggregate, share_within
from tallyworks.operators.grids import daily_with_trailing_mean
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.quantiles import exact_quantiles
from tallyworks.operators.ranking import top_ranks_per_group
from tallyworks.plans.fire.calls import (
    RESPONSE_TIME_COLUMN,
    SLOW_RESPONSE_MINUTES,
    incident_year,
    select_distinct_dispatches,
)
from tallyworks.sources.scratch import materialize


def call_rollup(calls: DataFrame) -> DataFrame:
    """Aggregate to one row per call, with the first unit to arrive and the latest available time."""
    response_time = col(RESPONSE_TIME_COLUMN)
    arrival = when(
        is_finite(response_time) & (response_time >= 0),
        struct(RESPONSE_TIME_COLUMN, "unit_id"),
    )
    dispatches = select_distinct_dispatches(
        calls, "incident_date", "num_alarms", RESPONSE_TIME_COLUMN, "available_dt_ts"
    )
    return dispatches.groupBy("call_number").agg(
        F.count("*").alias("units"),
        F.min("incident_date").cast("date").alias("call_day"),
        F.max("num_alarms").alias("alarms"),
        F.min(arrival)["unit_id"].alias("first_unit"),
        F.min(arrival)[RESPONSE_TIME_COLUMN].alias("first_delay"),
        F.max("available_dt_ts").alias("last_free"),
    )


def neighborhood_scorecard(calls: DataFrame) -> DataFrame:
    """Summarize response times by year and neighborhood, ranked within each year by exact p90.

    All metrics are derived from one response-time histogram, so the calls are scanned once.
    """
    group_keys = ["incident_year", "neighborhood"]
    response_time = col(RESPONSE_TIME_COLUMN)
    count = col("count")
    valid_calls = calls.filter(
        col("incident_date").isNotNull()
        & is_finite(response_time)
        & (response_time >= 0)
    )
    dispatches = select_distinct_dispatches(
        valid_calls, incident_year(), "neighborhood", RESPONSE_TIME_COLUMN
    )
    histogram = materialize(
        count_by(dispatches, "count", *group_keys, RESPONSE_TIME_COLUMN),
        "response-times",
    )

    group_stats = histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("dispatches"),
        (F.sum(response_time.cast("double") * count) / F.sum(count)).alias("avg_delay"),
        (
            F.sum(when(response_time > SLOW_RESPONSE_MINUTES, count).otherwise(0))
            / F.sum(count)
        ).alias("slow"),
    )
    percentiles = exact_quantiles(
        histogram,
        group_keys,
        RESPONSE_TIME_COLUMN,
        {"median_delay": Fraction(1, 2), "p90_delay": Fraction(9, 10)},
    )
    rank = dense_rank().over(
        Window.partitionBy("incident_year").orderBy(desc("p90_delay"))
    )
    return join_null_safe(percentiles, group_stats, group_keys).select(
        *group_keys,
        "dispatches",
        "avg_delay",
        "median_delay",
        "p90_delay",
        col("slow").alias("slow_share"),
        rank.alias("p90_rank"),
    )


def top_types_by_neighborhood(calls: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each neighborhood's top call types by distinct call count, including ties."""
    counts = (
        calls.filter(col("call_type").isNotNull())
        .groupBy("neighborhood", "call_type")
        .agg(count_distinct("call_number").alias("calls"))
    )
    return top_ranks_per_group(
        counts, ["neighborhood"], desc("calls"), max_rank, "type_rank"
    )


def type_year_trend(calls: DataFrame) -> DataFrame:
    """Compute each call type's yearly dispatch count, share of the year and year-over-year change.

    A type absent in the previous year is compared against 0. The earliest year's change is null.
    """
    valid_calls = calls.filter(
        col("incident_date").isNotNull() & col("call_type").isNotNull()
    )
    dispatches = select_distinct_dispatches(valid_calls, "call_type", incident_year())
    counts = count_by(dispatches, "dispatches", "call_type", "incident_year")

    year = col("incident_year")
    count = col("dispatches")
    # Referencing the count keeps this subquery identical to the main branch, so they share one scan.
    earliest_year = global_aggregate(counts, F.min(when(count > 0, year)))
    previous_year_window = (
        Window.partitionBy("call_type").orderBy(year).rangeBetween(-1, -1)
    )
    return (
        counts.withColumn("year_share", share_within("dispatches", "incident_year"))
        .withColumn("before", coalesce(F.sum(count).over(previous_year_window), lit(0)))
        .withColumn("yearly_change", when(year > earliest_year, count - col("before")))
        .drop("before")
    )


def daily_series(calls: DataFrame, window_days: int = 7) -> DataFrame:
    """Count distinct calls per day, including days with no calls, with a trailing moving average."""
    counts = (
        calls.filter(col("incident_date").isNotNull())
        .groupBy(col("incident_date").cast("date").alias("call_day"))
        .agg(count_distinct("call_number").alias("calls"))
    )
    series = daily_with_trailing_mean(
        counts, "call_day", "calls", window_days, f"avg_{window_days}_days"
    )
    return series.orderBy("call_day")
