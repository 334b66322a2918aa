"""Global sorts for tables with skewed sort keys. The order of ties is unspecified.

Plain range partitioning sends all rows with equal keys to one task. Both sorts here split hot keys
across partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from tallyworks.operators.aggregates import count_by
from tallyworks.session import estimate_task_count
from tallyworks.sources.scratch import materialize

_RUNS_PER_TASK = 100
_RUNS_PER_ARRAY = 2**18


def sort_rows(rows: DataFrame, *order: Column) -> DataFrame:
    """Sort with the input partition ID as a tiebreaker, which is stable across task retries."""
    return (
        rows.withColumn("_lane", spark_partition_id())
        .orderBy(*order, "_lane")
        .drop("_lane")
    )


def sort_repeated_rows(rows: DataFrame, *order: Column) -> DataFrame:
    """Sort a heavily duplicated table without shuffling the duplicates.

    Rows are run-length encoded, sorted and expanded again, so the table is scanned once and only
    its distinct rows are shuffled. Large counts are split into runs no longer than the average,
    which limits each task to about twice its even share of rows.
    """
    counts_df = materialize(count_by(rows, "_copies", *rows.columns), "counted-rows")
    total_count, distinct_count = counts_df.agg(F.sum("_copies"), count("*")).first()
    num_partitions = estimate_task_count(
        rows.sparkSession, total_count or 0, least=100_000, most=10_000_000
    )
    max_run_length = lit(
        (total_count or 0) // (distinct_count + num_partitions * _RUNS_PER_TASK) + 1
    ).cast("bigint")

    # Explode each row's runs in two steps so that array sizes do not grow with the table.
    stride = max_run_length * _RUNS_PER_ARRAY
    remaining_counts = sequence(
        "_top", greatest(col("_top") - stride + 1, lit(1)), -max_run_length
    )
    runs_df = counts_df.withColumn(
        "_top", explode(sequence("_copies", lit(1), -stride))
    )
    runs_df = runs_df.withColumn("_left", explode(remaining_counts))
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *order, *rows.columns, "_left"
    )
    copy_index = explode(sequence(lit(1), least("_left", max_run_length)))
    return (
        partitioned_df.sortWithinPartitions(*order)
        .withColumn("_copy", copy_index)
        .select(*rows.columns)
    )
