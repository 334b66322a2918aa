"""Arithmetic that behaves the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, nullif, try_divide, when

# Inclusive range of integers whose cube fits in 64 bits.
CUBE_RANGE = (-(2**21), 2**21 - 1)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Uses a range check to allow Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero; null when the divisor is 0."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def cubed(value: Column) -> Column:
    """Return the exact cube as a bigint, or null if it would overflow."""
    as_bigint = value.cast("bigint")
    return when(as_bigint.between(*CUBE_RANGE), as_bigint * as_bigint * as_bigint)


def decimal_mean(integers: Column, data_type: str) -> Column:
    """Aggregate to a decimal mean, rounding half away from zero; null if it overflows the type.

    Uses decimal division because a double can fall just below a half and round the wrong way.
    """
    total = F.sum(integers).cast("decimal(19,0)")
    return try_divide(total, count(integers).cast("decimal(19,0)")).try_cast(data_type)
