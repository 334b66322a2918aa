"""Row-level transform, filter, exists and aggregate expressions over integer arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exists,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from tallyworks.functions.numbers import integer_divide


def to_fahrenheit(celsius: Column, offset: int = 32) -> Column:
    """Convert to integer Fahrenheit, truncating toward zero. Uses bigint so outliers cannot overflow."""
    return integer_divide(celsius.cast("bigint") * 9, lit(5)) + offset


def all_to_fahrenheit(readings: Column, offset: int = 32) -> Column:
    """Convert each reading to Fahrenheit, preserving order and nulls."""
    return transform(readings, lambda reading: to_fahrenheit(reading, offset))


def filter_above(values: Column, threshold: int) -> Column:
    """Return the elements greater than ``threshold``, preserving order."""
    return F.filter(values, lambda value: value > threshold)


def holds(values: Column, target: int) -> Column:
    """Check whether the array contains ``target``; null if there is no match but an element is null."""
    return exists(values, lambda value: value == target)


def total(values: Column) -> Column:
    """Sum the array as a bigint: 0 for an empty array, null if any element is null."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)


def longest_run(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the length of the longest run matching the predicate. A null element ends a run."""

    def build_state(current: Column, longest: Column) -> Column:
        return struct(
            current.alias("current"), greatest(current, longest).alias("longest")
        )

    def update_state(acc: Column, value: Column) -> Column:
        return build_state(
            when(predicate(value), acc["current"] + 1).otherwise(0), acc["longest"]
        )

    return aggregate(
        values, build_state(lit(0), lit(0)), update_state, lambda acc: acc["longest"]
    )
