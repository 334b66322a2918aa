"""Fire-call filters, counts and summary statistics. Inputs are typed rows unless named ``raw_calls``.

Rows are not deduplicated, so a call with three units counts three times. To report on a single
year, filter the input to that year first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    desc,
    weekofyear,
)

from tallyworks.functions.numbers import finite_or_null, is_finite
from tallyworks.operators.aggregates import count_by, global_aggregate
from tallyworks.operators.ranking import order_by_frequency, top_n_rows
from tallyworks.plans.fire.calls import (
    DISPATCH_KEY,
    RESPONSE_TIME_COLUMN,
    SLOW_RESPONSE_MINUTES,
    incident_year,
)


def exclude_call_type(raw_calls: DataFrame, call_type: str) -> DataFrame:
    """Return dispatches whose type is non-null and differs from ``call_type``."""
    filtered_calls = raw_calls.filter(col("call_type") != call_type)
    return filtered_calls.select("incident_number", "available_dt_tm", "call_type")


def slow_responses(
    calls: DataFrame, threshold_minutes: float = SLOW_RESPONSE_MINUTES
) -> DataFrame:
    """Return dispatches with a finite response time above ``threshold_minutes``."""
    response_time = col(RESPONSE_TIME_COLUMN)
    return calls.filter(
        is_finite(response_time) & (response_time > threshold_minutes)
    ).select(*DISPATCH_KEY, RESPONSE_TIME_COLUMN)


def call_types(calls: DataFrame, year: int) -> DataFrame:
    """Return each call type, whether it occurred in ``year``, and the total number of types."""
    in_year_column = f"in_{year}"
    types = (
        calls.filter(col("call_type").isNotNull())
        .groupBy("call_type")
        .agg(bool_or(incident_year().eqNullSafe(year)).alias(in_year_column))
    )
    return types.withColumn(
        "type_count", global_aggregate(types, count(in_year_column))
    )


def years_covered(calls: DataFrame) -> DataFrame:
    """Return distinct incident years in ascending order, with null first if any row has no date."""
    return calls.select(incident_year()).distinct().orderBy("incident_year")


def calls_by_type(calls: DataFrame, limit: int | None = None) -> DataFrame:
    """Count calls per non-null call type, most common first."""
    counts = count_by(calls.filter(col("call_type").isNotNull()), "calls", "call_type")
    return order_by_frequency(counts, "calls", limit)


def calls_by_type_and_zip(calls: DataFrame, limit: int | None = None) -> DataFrame:
    """Count calls per call type and ZIP code, most common first, excluding null call types."""
    counts = count_by(
        calls.filter(col("call_type").isNotNull()), "calls", "call_type", "zip_code"
    )
    return order_by_frequency(counts, "calls", limit)


def calls_by_month(calls: DataFrame) -> DataFrame:
    """Count calls per month, busiest first."""
    month = F.month("incident_date").alias("call_month")
    return order_by_frequency(count_by(calls, "calls", month), "calls")


def calls_by_week(calls: DataFrame) -> DataFrame:
    """Count calls per ISO week, busiest first. The last days of December may fall in week 1."""
    week = weekofyear("incident_date").alias("call_week")
    return order_by_frequency(count_by(calls, "calls", week), "calls")


def calls_by_neighborhood(calls: DataFrame, limit: int | None = None) -> DataFrame:
    """Count calls per neighborhood, busiest first. Null neighborhoods form their own group."""
    return order_by_frequency(count_by(calls, "calls", "neighborhood"), "calls", limit)


def neighborhoods_in_zip_codes(calls: DataFrame, zip_codes: Sequence[int]) -> DataFrame:
    """Return the distinct neighborhoods in each of the given ZIP codes."""
    filtered_calls = calls.filter(col("zip_code").isin(*zip_codes))
    return filtered_calls.select("neighborhood", "zip_code").distinct()


def response_stats(calls: DataFrame) -> DataFrame:
    """Return one row with total alarms and the mean, minimum and maximum finite response time."""
    response_time = finite_or_null(col(RESPONSE_TIME_COLUMN))
    return calls.agg(
        F.sum("num_alarms").alias("alarms_sum"),
        avg(response_time).alias("avg_delay"),
        F.min(response_time).alias("min_delay"),
        F.max(response_time).alias("max_delay"),
    )


def worst_response(calls: DataFrame) -> DataFrame:
    """Return the single longest finite response time and its neighborhood."""
    responses = calls.filter(is_finite(col(RESPONSE_TIME_COLUMN))).select(
        "neighborhood", RESPONSE_TIME_COLUMN
    )
    return top_n_rows(
        responses, 1, desc(RESPONSE_TIME_COLUMN), asc_nulls_last("neighborhood")
    )
