"""Column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    transform,
    when,
    xxhash64,
)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col_name, lit(""))


def document_key() -> Column:
    """Build a composite key that handles null or duplicate IDs. Duplicate rows share a key.

    Keys sort by ID, nulls last. They are structs, so joins on them match even when the ID is null.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if a lambda in the body reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def bigint_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return expr(f"array({', '.join(f'{int(value)}L' for value in values)})").cast(
        "array<bigint>"
    )


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the bounds less than ``value`` using binary search. Bounds must be in ascending order."""
    bounds_array = bigint_array(bounds)
    steps = bigint_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        candidate = (count + step).cast("int")
        return when(get(bounds_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def hex_digits(number: Column) -> Column:
    """Format the 64 bits of a bigint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(number)), 16, "0")
