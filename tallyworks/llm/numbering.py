"""Consecutive row numbering within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_BINS = 4096


def add_shuffled_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    output_col: str,
    tier: Column | None = None,
) -> DataFrame:
    """Add a zero-based row number per group, in a deterministic pseudo-random order of the keys.

    Rows with a lower ``tier`` come first; ``tier`` must have low cardinality. To avoid sorting a
    whole group, rows are binned by key hash and sorted within each bin. Each bin's row numbers are
    then offset by the total size of the preceding bins.
    """
    key_hash = xxhash64(lit(output_col), *key_cols)
    first_bin = lit(0) if tier is None else tier * _BINS
    binned_df = df.withColumn("_bin", first_bin + pmod(key_hash, lit(_BINS)))
    bin_cols = [*group_cols, "_bin"]

    offset = F.sum("count").over(Window.partitionBy(*group_cols).orderBy("_bin")) - col(
        "count"
    )
    offsets_df = (
        binned_df.groupBy(*bin_cols).count().select(*bin_cols, offset.alias("_first"))
    )
    bin_row = (
        F.row_number().over(Window.partitionBy(*bin_cols).orderBy(key_hash, *key_cols))
        - 1
    )
    row_number = (col("_first") + bin_row).alias(output_col)
    return binned_df.join(offsets_df, bin_cols).select(*df.columns, row_number)
