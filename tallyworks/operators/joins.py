"""Join helpers for conditions that a plain equi-join cannot express."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(key_aliases)
    condition = reduce(
        and_, (left[key].eqNullSafe(right[alias]) for key, alias in key_aliases.items())
    )
    return left.join(right, condition, how).drop(*key_aliases.values())
