"""Dispatch version history with validity intervals (SCD Type 2), for point-in-time reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lead,
    lit,
    row_number,
    timestamp_diff,
)

from tallyworks.operators.ranking import top_n_per_group
from tallyworks.plans.fire.calls import DISPATCH_KEY
from tallyworks.sources import schemas
from tallyworks.sources.scratch import materialize
from tallyworks.sources.warehouse import Warehouse

HISTORY_TABLE = "dispatch_history"
COLUMNS = {
    **schemas.FIRE_CALL,
    "version_no": "int",
    "update_id": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}
_KEY = list(DISPATCH_KEY)


def _with_version_columns(changes: DataFrame, raw_calls: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to``.

    Changes are partitioned by dispatch and hour to avoid skew from heavily corrected dispatches.
    An hourly summary provides each bucket's version offset and the next bucket's first timestamp.
    """
    hourly_key = [*_KEY, "hour"]
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    changes = changes.withColumn(
        "hour", timestamp_diff("HOUR", epoch, col("valid_from"))
    )
    existing_keys = raw_calls.select(*_KEY).join(changes, _KEY, "left_semi").distinct()

    dispatch_window = Window.partitionBy(*_KEY).orderBy("hour")
    version_offset = (
        F.sum("changes").over(dispatch_window)
        - col("changes")
        + coalesce("stored", lit(0))
    )
    hourly_summary = (
        changes.groupBy(*hourly_key)
        .agg(count("*").alias("changes"), F.min("valid_from").alias("opens"))
        .join(existing_keys.withColumn("stored", lit(1)), _KEY, "left")
        .select(
            *hourly_key,
            version_offset.alias("earlier"),
            lead("opens").over(dispatch_window).alias("closes")
        )
    )
    hour_window = Window.partitionBy(*hourly_key).orderBy("valid_from")
    return changes.join(hourly_summary, hourly_key).withColumns(
        {
            "version_no": (col("earlier") + row_number().over(hour_window)).cast("int"),
            "valid_to": coalesce(lead("valid_from").over(hour_window), "closes"),
        }
    )


def dispatch_history(raw_calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each dispatch's history: its raw row, with no start time, then its updates in order.

    For updates with the same ``changed_at``, only the highest ``update_id`` is kept. Intervals
    include ``valid_from`` and exclude ``valid_to``; null means unbounded at that end.
    """
    changes = top_n_per_group(updates, [*_KEY, "changed_at"], 1, desc("update_id"))
    changes = materialize(
        changes.withColumnRenamed("changed_at", "valid_from"), "versions"
    )
    first_change = changes.groupBy(*_KEY).agg(F.min("valid_from").alias("valid_to"))
    originals = top_n_per_group(raw_calls, _KEY, 1, col("row_id")).join(
        first_change, _KEY, "left"
    )
    versions = _with_version_columns(changes, raw_calls).select(*COLUMNS)
    return versions.unionByName(originals.withColumn("version_no", lit(1)), True)


def save_history(
    raw_calls: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the history table and return a DataFrame that reads from it."""
    return warehouse.save_table(
        HISTORY_TABLE, dispatch_history(raw_calls, updates), overwrite=True
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the raw columns of the dispatch versions valid at the given wall-clock time."""
    as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return history.filter(has_started & not_expired).select(*schemas.FIRE_CALL)
