"""Sessionization: grouping each key's events into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    window,
)


def build_partial_sessions(
    events_df: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one partial session per key and tumbling window of length ``gap``.

    Returns the key, ``first_time``, ``last_time`` and ``events``. Events in one window cannot be
    more than ``gap`` apart, so a plain aggregation with a map-side combine is enough. Even a hot
    key produces at most one row per window.
    """
    time_window = window(time_col, f"{int(gap.total_seconds())} seconds")
    return (
        events_df.groupBy(key_col, time_window)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            count("*").alias("events"),
        )
        .drop("window")
    )


def compute_session_changes(
    stored_df: DataFrame, partials_df: DataFrame, key_col: str, gap: timedelta
) -> DataFrame:
    """Return the changes from merging partial sessions into stored sessions.

    Sessions merge if they overlap or are at most ``gap`` apart. The result has upserts for sessions
    that are new or have more ``events``, and tombstones (null ``events``) for stored sessions
    superseded by a longer one. Late-arriving data can extend and bridge sessions.
    """
    first_time = col("first_time")
    last_time = col("last_time")
    is_new = col("is_new")
    ordered_window = Window.partitionBy(key_col).orderBy(
        "first_time", "is_new", "last_time"
    )
    previous_end = F.max(last_time).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(key_col, "number")
    merged_session = struct(
        F.min(first_time).over(session_window).alias("first_time"),
        F.max(last_time).over(session_window).alias("last_time"),
        F.sum("events").over(session_window).alias("events"),
    )
    affected_df = (
        stored_df.withColumn("is_new", lit(False))
        .unionByName(partials_df.withColumn("is_new", lit(True)))
        .withColumn("opens", coalesce(first_time > previous_end + gap, lit(True)))
        .withColumn("number", count_if("opens").over(ordered_window))
        .withColumns(
            {"whole": merged_session, "touched": bool_or(is_new).over(session_window)}
        )
        .filter("touched")
    )
    is_superseded = ~is_new & (
        (first_time > col("whole.first_time")) | (last_time < col("whole.last_time"))
    )
    tombstone = struct(first_time, last_time, lit(None).cast("bigint").alias("events"))
    changes = array(when(col("opens"), col("whole")), when(is_superseded, tombstone))
    return affected_df.select(key_col, inline(array_compact(changes)))
