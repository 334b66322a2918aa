"""Shared storage helpers for materializing intermediate tables and accessing files from tasks."""

import os
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import temporary_settings
from tallyworks.sources.files import Folder
from tallyworks.sources.scratch import materialize, new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage and let Spark clean up its shuffle files.

    Otherwise each shuffled copy of the corpus stays on disk until the next garbage collection.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def create_shared_folder(spark: SparkSession, label: str) -> str:
    """Create a directory in shared storage for task output and return its full path."""
    folder = Folder(spark, new_scratch_path(spark, label))
    folder.make("")
    return folder.path


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path)
    if not remote_match:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    scheme, authority, uri_path = remote_match.groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path


def write_arrow(table: pa.Table, path: str, compression: str | None = None) -> None:
    """Write a table to an Arrow IPC file as a single record batch."""
    filesystem, target = resolve_filesystem(path)
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with filesystem.open_output_stream(target) as sink:
        with pa.ipc.new_file(sink, table.schema, options=options) as writer:
            writer.write_table(table.combine_chunks())


def read_arrow(path: str) -> pa.RecordBatch:
    """Read the record batch written by ``write_arrow``."""
    filesystem, source = resolve_filesystem(path)
    with filesystem.open_input_file(source) as file:
        return pa.ipc.open_file(file).get_batch(0)
