"""Streaming jobs for raw fire-call records and their updates."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    transform,
    unix_date,
    window,
)

from tallyworks.functions.numbers import is_finite
from tallyworks.operators.spells import build_partial_sessions, compute_session_changes
from tallyworks.plans.fire.calls import (
    DISPATCH_KEY,
    RESPONSE_TIME_COLUMN,
    SLOW_RESPONSE_MINUTES,
    typed,
)
from tallyworks.sources.changes import DELETED_COLUMN, ChangeTable
from tallyworks.sources.scratch import cached
from tallyworks.streaming.runner import (
    Pace,
    append_to_table,
    deduplicate_stream,
    run_stream,
)

VERSION_VALUES = ("call_type", "call_final_disposition", "neighborhood", "delay")
SESSION_GAP = timedelta(minutes=60)
_SESSION_COLUMNS = {
    "address": "string",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "dispatches": "bigint",
}
_SESSION_KEY = ["first_time", "last_time", "address"]
_RANGES_PER_SCAN = 16


def _upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], folder: str, pace: Pace
) -> DataFrame:
    """Run a streaming aggregation, upserting only the rows changed by each micro-batch."""
    spark = aggregates.sparkSession
    table = ChangeTable(spark, folder, dict(aggregates.dtypes), keys)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.apply)
    run_stream(spark, writer, folder, pace)
    return table.read()


def publish_once(raw: DataFrame, folder: str, pace: Pace = Pace()) -> DataFrame:
    """Parse dates, deduplicate redelivered dispatches and append each to a table exactly once."""
    dispatches = typed(raw).select(
        *DISPATCH_KEY,
        "call_type",
        "neighborhood",
        "incident_date",
        "available_dt_ts",
        RESPONSE_TIME_COLUMN,
    )
    return append_to_table(deduplicate_stream(dispatches, DISPATCH_KEY), folder, pace)


def track_battalion_load(raw: DataFrame, folder: str, pace: Pace = Pace()) -> DataFrame:
    """Count dispatches and slow responses per battalion in 24-hour windows sliding every 6 hours.

    The event time is when the unit became available again. The state holds one row per window and
    battalion, so it grows with the time range covered rather than with input volume.
    """
    response_time = col(RESPONSE_TIME_COLUMN)
    totals = (
        typed(raw)
        .groupBy(window("available_dt_ts", "24 hours", "6 hours"), "battalion")
        .agg(
            count("*").alias("dispatches"),
            count_if(
                is_finite(response_time) & (response_time > SLOW_RESPONSE_MINUTES)
            ).alias("slow"),
        )
        .select(
            col("window.start").alias("window_start"), "battalion", "dispatches", "slow"
        )
    )
    return _upsert_aggregates(totals, ["window_start", "battalion"], folder, pace)


def track_latest_versions(
    updates: DataFrame, folder: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest version and the version count of each updated dispatch."""
    version = struct("changed_at", "update_id", *VERSION_VALUES).alias("version")
    latest = (
        deduplicate_stream(
            updates.select(*DISPATCH_KEY, "update_id", version), ["update_id"]
        )
        .groupBy(*DISPATCH_KEY)
        .agg(F.max("version").alias("version"), count("*").alias("versions"))
        .select(*DISPATCH_KEY, "version.*", "versions")
        .select(*DISPATCH_KEY, "update_id", "changed_at", *VERSION_VALUES, "versions")
    )
    return _upsert_aggregates(latest, DISPATCH_KEY, folder, pace)


def _build_session_date_filter(partial_sessions: DataFrame) -> Column:
    """Build a pushdown filter covering all sessions within ``SESSION_GAP`` of a partial session.

    The distinct affected dates are few enough to collect to the driver. They are split at the
    largest gaps into at most ``_RANGES_PER_SCAN`` date ranges.
    """
    bounds = array(col("first_time") - SESSION_GAP, col("last_time") + SESSION_GAP)
    epoch_day = explode(transform(bounds, lambda ts: unix_date(ts.cast("date"))))
    days = sorted(
        day for day, in partial_sessions.select(epoch_day).distinct().collect()
    )
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    splits = sorted({0, *gap_indices[: _RANGES_PER_SCAN - 1], len(days)})

    def start_of_day(day: int) -> Column:
        return expr(f"CAST(date_from_unix_date({day}) AS timestamp_ntz)")

    ranges = [
        (start_of_day(days[lo]), start_of_day(days[hi - 1] + 1))
        for lo, hi in zip(splits, splits[1:])
    ]
    overlaps = (
        (col("last_time") >= start) & (col("first_time") < end) for start, end in ranges
    )
    return reduce(or_, overlaps, lit(False))


def _merge_sessions(table: ChangeTable, events: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the stored sessions, unless an interrupted run already applied it.

    Only stored sessions matching the batch's addresses and dates are sorted, and only changed
    sessions are written.
    """
    if table.holds(batch_id):
        return
    with cached(
        build_partial_sessions(events, "address", "time", SESSION_GAP)
    ) as partials:
        candidates = (
            table.read()
            .filter(_build_session_date_filter(partials))
            .join(partials, "address", "left_semi")
        )
        changes = compute_session_changes(
            candidates.withColumnRenamed("dispatches", "events"),
            partials,
            "address",
            SESSION_GAP,
        )
        changes = changes.withColumn(DELETED_COLUMN, isnull("events"))
        table.apply(changes.withColumnRenamed("events", "dispatches"), batch_id)


def track_address_spells(raw: DataFrame, folder: str, pace: Pace = Pace()) -> DataFrame:
    """Sessionize dispatches by address, allowing gaps of up to one hour within a session.

    Spark's session windows require a watermark and would drop late data. This job uses the output
    table as its state instead, so a late event can merge two existing sessions.
    """
    spark = raw.sparkSession
    table = ChangeTable(spark, folder, _SESSION_COLUMNS, _SESSION_KEY)
    events = typed(raw).select("address", col("available_dt_ts").alias("time")).dropna()
    writer = events.writeStream.foreachBatch(
        lambda df, batch_id: _merge_sessions(table, df, batch_id)
    )
    run_stream(spark, writer, folder, pace)
    return table.read()
