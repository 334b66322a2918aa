"""Year-partitioned storage for fire calls, with upserts for corrected dispatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, year

from tallyworks.functions.parsing import us_date
from tallyworks.operators.aggregates import count_by
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.plans.fire.calls import (
    DISPATCH_KEY,
    order_columns_for_shuffle,
    deduplicate_calls,
)
from tallyworks.session import temporary_settings
from tallyworks.sources import schemas
from tallyworks.sources.partitioned import Partition, PartitionedTable
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import literal_table

_YEAR_COLUMN = "incident_year"
# Each load task writes one file per year, so small shuffle partitions would produce tiny files.
# These sizes are compressed: deduplicating and sorting by year takes many times more memory.
_LARGE_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "80m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "6m",
}


def _with_year(raw_calls: DataFrame) -> DataFrame:
    return raw_calls.withColumn(_YEAR_COLUMN, year(us_date(col("call_date"))))


def _version_sort_key() -> Column:
    """Return the sort key for dispatch versions. Uncorrected rows have nulls and sort first."""
    return struct("changed_at", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return each dispatch's latest version by ``changed_at``, then by ``update_id``."""
    return top_n_per_group(
        updates, DISPATCH_KEY, 1, desc("changed_at"), desc("update_id")
    )


class CallStore:
    """A table with one row per dispatch, partitioned by call year, with undated rows separate.

    Corrected rows store their ``changed_at`` and ``update_id``, so merges are idempotent and
    correction batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(
            spark, folder, schemas.FIRE_CALL_UPDATE, _YEAR_COLUMN
        )

    def load(self, raw_calls: DataFrame) -> None:
        """Overwrite the table with the distinct raw rows. Deduplicates and writes in one stage."""
        null_version_columns = {
            name: lit(None).cast(schemas.FIRE_CALL_UPDATE[name])
            for name in ("update_id", "changed_at")
        }
        rows = _with_year(deduplicate_calls(raw_calls)).withColumns(
            null_version_columns
        )
        with temporary_settings(self.table.spark, _LARGE_PARTITION_SETTINGS):
            self.table.replace(self.table.partitions(), rows)

    def rows(self) -> DataFrame:
        """Return the raw columns plus ``update_id``, which is null for uncorrected rows."""
        return self.table.read().select(*schemas.FIRE_CALL, "update_id")

    def rows_per_year(self) -> dict[Partition, int]:
        """Count the rows in each year partition without reading any data columns."""
        return dict(count_by(self.table.read(), "rows", _YEAR_COLUMN).collect())

    def merge(self, updates: DataFrame) -> set[Partition]:
        """Upsert the latest version of each dispatch and return the rewritten year partitions.

        A correction can move a row to another year, so a column-pruned scan first locates the
        existing rows. Only partitions that lose or gain a row are then read in full. They are
        rewritten without a shuffle if Spark considers the updated keys small enough to broadcast.
        """
        join_keys = list(DISPATCH_KEY)
        latest_updates = get_latest_versions(
            updates.select(order_columns_for_shuffle(updates))
        )
        source = materialize(_with_year(latest_updates), "corrections")
        target = self.table.read()
        target_versions = target.select(
            *join_keys, _YEAR_COLUMN, _version_sort_key().alias("old")
        )
        matches = target_versions.join(
            source.select(*join_keys, _version_sort_key().alias("new")), join_keys
        )
        matches = materialize(
            matches.selectExpr(*join_keys, _YEAR_COLUMN, "new < old AS stale"),
            "matches",
        )
        # Otherwise Spark uses the size estimate of all matches and shuffles full rows even if no key is stale.
        stale_keys = materialize(
            matches.filter("stale").select(*join_keys), "stale-keys"
        )
        upserts = source.join(stale_keys, join_keys, "left_anti")
        replaced = matches.filter("NOT stale")
        if years := self.table.partitions_of(
            upserts.select(_YEAR_COLUMN).union(replaced.select(_YEAR_COLUMN))
        ):
            unchanged = self.table.read(years, order_columns_for_shuffle(target)).join(
                replaced, join_keys, "left_anti"
            )
            self.table.replace(
                years, unchanged.unionByName(self.table.gathered(upserts))
            )
        return years


def refresh_years(store: CallStore, updates: DataFrame) -> DataFrame:
    """Merge the updates; report each year's old and new row counts and whether it was rewritten."""
    counts_before = store.rows_per_year()
    rewritten = store.merge(updates)
    counts_after = store.rows_per_year()
    return literal_table(
        store.table.spark,
        [
            (y, counts_before.get(y, 0), counts_after.get(y, 0), y in rewritten)
            for y in {*counts_before, *counts_after}
        ],
        {
            _YEAR_COLUMN: "int",
            "rows_before": "bigint",
            "rows_after": "bigint",
            "rewritten": "boolean",
        },
    )
