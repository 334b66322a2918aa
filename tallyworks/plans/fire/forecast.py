"""Forecast each battalion's daily call volume for a year from the preceding years.

A forecast is the battalion's recent volume, extrapolated at the citywide growth rate, times the
day's share of the year. Growth and seasonality are pooled because daily data per battalion is too
sparse. Only totals per year and per calendar day are collected to the driver.
"""

from collections import Counter
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    lit,
    month,
    posexplode,
    to_date,
    when,
)

from tallyworks.operators.aggregates import count_by, zero_if_null
from tallyworks.sources.scratch import materialize

_RECENT_YEARS = 5
# A larger year-over-year change is treated as a gap in the data.
_MAX_CHANGE_FACTOR = 2.0
_LEAP_DAY = (2, 29)


def _next_year_factor(yearly_totals: Mapping[int, int]) -> float:
    """Return the next year's expected volume as a multiple of the sum of the yearly totals."""
    stable_pairs = [
        (yearly_totals[year - 1], total)
        for year, total in yearly_totals.items()
        if total / _MAX_CHANGE_FACTOR
        <= yearly_totals.get(year - 1, 0)
        <= total * _MAX_CHANGE_FACTOR
    ]
    previous_sum, current_sum = map(sum, zip(*stable_pairs)) if stable_pairs else (1, 1)
    return 1 / sum(
        (current_sum / previous_sum) ** (year - max(yearly_totals) - 1)
        for year in yearly_totals
    )


def _day_shares(day_totals: Counter, year: int) -> list[float]:
    """Compute each day's share of the annual volume from totals keyed by ``(month, day)``.

    A day is weighted by its monthly mean unless it deviates significantly from that mean.
    """
    days = [date(year, 1, 1) + timedelta(offset) for offset in range(366)]
    days = [(day.month, day.day) for day in days if day.year == year]
    weights = []
    for day in days:
        month_mean = fmean(
            day_totals[other]
            for other in days
            if other[0] == day[0] and other != _LEAP_DAY
        )
        deviation = 0 if day == _LEAP_DAY else day_totals[day] - month_mean
        adjustment = (
            deviation - 4 * month_mean / deviation
            if deviation**2 > 4 * max(month_mean, 1)
            else 0
        )
        weights.append(month_mean + adjustment + 1 / len(days))
    return [weight / sum(weights) for weight in weights]


def forecast_calls(calls: DataFrame, year: int) -> DataFrame:
    """Return daily ``calls`` and ``predicted_calls`` for each battalion with earlier typed rows.

    Calls are counted by distinct call number. Rows from ``year`` onward never affect the forecast.
    """
    day = col("call_day")
    call_days = calls.select(
        "battalion", to_date("incident_date").alias("call_day"), "call_number"
    )
    daily_counts = count_by(call_days.distinct(), "calls", "battalion", "call_day")
    daily_counts = materialize(daily_counts, "daily-calls").dropna()
    history = daily_counts.filter(F.year(day) < year)

    recent_totals = dict(
        sorted(history.groupBy(F.year(day)).sum("calls").collect())[-_RECENT_YEARS:]
    )
    recent_totals = {
        y: total
        for y, total in recent_totals.items()
        if y > max(recent_totals) - _RECENT_YEARS
    }
    day_totals = history.groupBy(month(day), F.day(day)).sum("calls").collect()
    shares = _day_shares(
        Counter({tuple(month_day): total for *month_day, total in day_totals}), year
    )

    recent_volume = F.sum(
        when(F.year(day).isin(*recent_totals), col("calls")).otherwise(0)
    )
    expected_volume = recent_volume * (
        _next_year_factor(recent_totals) if recent_totals else 0.0
    )
    exploded_shares = posexplode(
        expr(f"array({', '.join(f'{share!r}D' for share in shares)})")
    )
    forecasts = (
        history.groupBy("battalion")
        .agg(expected_volume.alias("expected"))
        .select("*", exploded_shares)
    )
    forecasts = forecasts.withColumn("call_day", date_add(lit(date(year, 1, 1)), "pos"))
    predicted_calls = (col("expected") * col("col")).alias("predicted_calls")
    with_actuals = forecasts.join(
        daily_counts.filter(F.year(day) == year), ["battalion", "call_day"], "left"
    )
    return with_actuals.select(
        "battalion", "call_day", zero_if_null("calls"), predicted_calls
    )
