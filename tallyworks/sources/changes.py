"""A keyed merge-on-read table that a stream updates by writing only each batch's changed rows.

Each batch is written to a Parquet folder under ``data``. It is committed by writing a metadata
file, which also lists the older folders still in use. Readers take the latest row for each key.
Whenever a tier reaches eight folders, they are compacted into one folder in the next tier, so a
row is rewritten once each time the stream grows eightfold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources import schemas
from tallyworks.sources.files import Folder
from tallyworks.sources.formats import write_files
from tallyworks.sources.tables import literal_table

DELETED_COLUMN = "_deleted"
FOLDERS_PER_MERGE = 8
_BATCH_COLUMN = "_batch"
_METADATA_FILE = "_table.json"


class ChangeTable:
    """A keyed table maintained by the stream checkpointed at ``<folder>/checkpoint``.

    Null keys compare equal. Files are sorted by key, so a filter on the first key skips most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: schemas.Columns,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.columns = dict(columns)
        self.keys = list(keys)
        self._folder = Folder(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ChangeTable":
        """Open the existing table in ``folder``, loading its schema and keys from metadata."""
        metadata = _read_latest_metadata(Folder(spark, folder))
        if not metadata:
            raise FileNotFoundError(f"no stream has stored a batch in {folder}")
        return cls(spark, folder, metadata["columns"], metadata["keys"])

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters and semi-joins on keys are pushed down to the scan."""
        parts = _read_latest_metadata(self._folder).get("parts", [])
        return self._newest(parts).filter(~col(DELETED_COLUMN)).select(*self.columns)

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch is already committed. Raise on a checkpoint mismatch."""
        metadata = _read_latest_metadata(self._folder)
        if metadata and (
            metadata["stream"] != self._stream() or metadata["batch_id"] > batch_id
        ):
            raise RuntimeError(
                f"The table in {self._folder.path} does not belong to this checkpoint, or is ahead "
                "of it; rows would be lost or counted twice."
            )
        return metadata.get("batch_id") == batch_id

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` (one row per key), deleting keys where ``DELETED_COLUMN`` is true."""
        if self.holds(batch_id):
            # Spark commits a batch's state only if all of its rows are read.
            changes.write.format("noop").mode("overwrite").save()
            return
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        batch_df = changes.withColumns(
            {_BATCH_COLUMN: lit(batch_id).cast("bigint"), DELETED_COLUMN: is_deleted}
        )
        parts = [
            *_read_latest_metadata(self._folder).get("parts", []),
            self._write(batch_df, batch_id, 0),
        ]
        obsolete_parts = []
        while [part["tier"] for part in parts].count(
            parts[-1]["tier"]
        ) >= FOLDERS_PER_MERGE:
            parts, parts_to_compact = (
                parts[:-FOLDERS_PER_MERGE],
                parts[-FOLDERS_PER_MERGE:],
            )
            # Retain tombstones while an older folder may still contain the deleted keys.
            compacted_df = self._newest(parts_to_compact).filter(
                lit(bool(parts)) | ~col(DELETED_COLUMN)
            )
            parts.append(
                self._write(compacted_df, batch_id, parts_to_compact[0]["tier"] + 1)
            )
            obsolete_parts += parts_to_compact

        commit_info = {"stream": self._stream(), "batch_id": batch_id, "parts": parts}
        schema_info = {"columns": self.columns, "keys": self.keys}
        self._folder.write_note(
            f"{parts[-1]['name']}/{_METADATA_FILE}", {**commit_info, **schema_info}
        )
        for part in obsolete_parts:
            if self._folder.is_workspace(part["name"]):
                self._folder.discard_workspace(part["name"])

    def _stream(self) -> str | None:
        return (self._folder.read_note("checkpoint/metadata") or {}).get("id")

    def _write(self, df: DataFrame, batch_id: int, tier: int) -> dict:
        name = self._folder.new_workspace("data", _batch_prefix(batch_id))
        sorted_df = df.sortWithinPartitions(*self.keys)
        write_files(sorted_df, f"{self._folder.path}/{name}", "parquet", overwrite=True)
        return {"name": name, "tier": tier}

    def _newest(self, parts: Sequence[dict]) -> DataFrame:
        columns = {**self.columns, _BATCH_COLUMN: "bigint", DELETED_COLUMN: "boolean"}
        if not parts:
            return literal_table(self.spark, [], columns).limit(0)
        paths = (f"{self._folder.path}/{part['name']}" for part in parts)
        df = self.spark.read.schema(schemas.to_ddl(columns)).parquet(*paths)
        return (
            df
            if len(parts) == 1
            else top_n_per_group(df, self.keys, 1, desc(_BATCH_COLUMN))
        )


def list_merged_folders(spark: SparkSession, path: str) -> list[str]:
    """List unreferenced folders from committed batches. These are safe to delete."""
    folder = Folder(spark, path)
    metadata = _read_latest_metadata(folder)
    if not metadata:
        return []
    next_prefix = _batch_prefix(metadata["batch_id"] + 1)
    active_names = {part["name"] for part in metadata["parts"]}
    candidate_names = (
        f"data/{name}" for name in folder.names("data") if name < next_prefix
    )
    return [
        f"{folder.path}/{name}" for name in candidate_names if name not in active_names
    ]


def _batch_prefix(batch_id: int) -> str:
    return f"{batch_id:012}-"


def _read_latest_metadata(folder: Folder) -> dict:
    """Return the latest fully written metadata, or an empty dict if there is none."""
    names = sorted(folder.names("data"), reverse=True)
    return next(
        filter(
            None, (folder.read_note(f"data/{name}/{_METADATA_FILE}") for name in names)
        ),
        {},
    )
