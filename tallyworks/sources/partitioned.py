"""A partitioned Parquet table with crash-safe partition overwrites.

Spark's dynamic partition overwrite deletes a partition before moving the new files in, so a crash
between the two steps loses data. This module stages the new partitions in full next to the table,
records the commit in ``last_change.json``, and only then swaps them in by renaming directories.
An interrupted swap is completed the next time the table is accessed.

Only one job may use a table at a time, and the file system must support atomic directory renames.
External readers can read ``<folder>/data`` as a regular Parquet directory.
"""

from collections.abc import Collection, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import schemas
from tallyworks.sources.files import Folder
from tallyworks.sources.formats import write_files
from tallyworks.sources.tables import literal_table

Partition = int | None

_LAST_CHANGE_FILE = "last_change.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Object stores that implement a directory rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = (
    "cos",
    "cosn",
    "gs",
    "obs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)


class UnsafeStoreError(ValueError):
    """Raised when the file system does not support atomic directory renames."""


def _require_atomic_renames(path: str) -> None:
    if urlsplit(path).scheme in _NON_ATOMIC_RENAME_SCHEMES:
        raise UnsafeStoreError(
            f"{path} is on a store without atomic folder renames, where a stop could lose rows"
        )


class PartitionedTable:
    """A Parquet table under ``<folder>/data``, partitioned by an integer column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: schemas.Columns,
        partition_column: str,
    ):
        """Initialize the table. ``columns`` is the schema excluding the partition column."""
        self.spark = spark
        self.partition_column = partition_column
        self.columns = {**columns, partition_column: "int"}
        _require_atomic_renames(folder)
        self._folder = Folder(spark, folder)
        _require_atomic_renames(self._folder.path)
        self._own_partitions: set[Partition] = set()
        self._swap_may_be_open = True

    def partitions(self) -> set[Partition]:
        """Return the values of the table's non-empty partitions."""
        self._finish_swap()
        return self._partitions_in("data")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition_column).distinct().collect()}

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        column_order: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table, or only the given partitions. Files in pruned partitions are not listed.

        ``column_order`` sets the column order of the scan, although Spark puts the partition
        column last. A join shuffles rows in the scan's column order, not the projection's.
        """
        columns = {name: self.columns[name] for name in column_order or self.columns}
        selected = [
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        if not selected:
            return literal_table(self.spark, [], columns)
        data_path = f"{self._folder.path}/data"
        reader = self.spark.read.schema(schemas.to_ddl(columns)).option(
            "basePath", data_path
        )
        return reader.parquet(
            *(f"{data_path}/{self._name(partition)}" for partition in selected)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for writing: one task for a small partition, many for a large one."""
        return df.hint("rebalance", self.partition_column)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(self.partitions(), self.gathered(df))

    def replace(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite ``partitions``, and any other partition present in ``df``, with its rows.

        ``df`` may be derived from this table. All other partitions are left untouched. Superseded
        files are deleted only if this instance wrote them, which keeps a streaming job from
        filling the disk. Use ``list_superseded_folders`` to find those from earlier runs.
        """
        existing = self.partitions()
        change_dir = self._folder.new_workspace("changes")
        df = df.select(*self.columns)
        staging_path = f"{self._folder.path}/{change_dir}/new"
        write_files(df, staging_path, "parquet", partition_by=self.partition_column)
        staged = self._partitions_in(f"{change_dir}/new")
        emptied = set(partitions) - staged

        self._swap_may_be_open = True
        self._folder.write_note(
            _LAST_CHANGE_FILE, {"change": change_dir, "emptied": list(emptied)}
        )
        self._finish_swap()

        if existing & (staged | emptied) <= self._own_partitions:
            self._folder.discard_workspace(change_dir)
        self._own_partitions |= staged

    def _finish_swap(self) -> None:
        """Complete any pending partition swap. Idempotent and safe to interrupt at any point."""
        if self._swap_may_be_open and (
            commit := self._folder.read_note(_LAST_CHANGE_FILE)
        ):
            staging_dir = f"{commit['change']}/new"
            superseded_dir = f"{commit['change']}/old"
            staged = self._partitions_in(staging_dir)
            existing = self._partitions_in("data")
            self._folder.make("data")
            for partition in staged | set(commit["emptied"]):
                name = self._name(partition)
                if partition in existing:
                    self._folder.make(superseded_dir)
                    self._folder.move(f"data/{name}", f"{superseded_dir}/{name}")
                if partition in staged:
                    self._folder.move(f"{staging_dir}/{name}", f"data/{name}")
        self._swap_may_be_open = False

    def _name(self, partition: Partition) -> str:
        return f"{self.partition_column}={_NULL_PARTITION if partition is None else partition}"

    def _partitions_in(self, folder: str) -> set[Partition]:
        prefix = f"{self.partition_column}="
        names = [name for name in self._folder.names(folder) if name.startswith(prefix)]
        values = (name.removeprefix(prefix) for name in names)
        return {None if value == _NULL_PARTITION else int(value) for value in values}


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories holding a table's superseded partitions.

    Staged data is never included, so they are safe to delete at any time, even during a swap.
    """
    folder = Folder(spark, path)
    names = (f"changes/{change_id}/old" for change_id in folder.names("changes"))
    return [f"{folder.path}/{name}" for name in names if folder.exists(name)]
