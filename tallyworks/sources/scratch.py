"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Lazily evaluated DataFrames reference these files, so this module never deletes them. Use a
retention policy on the shared directory to expire old data.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.formats import write_files


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike a checkpoint, it also
    gives the planner accurate size statistics for choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    write_files(rows, path, "parquet")
    return spark.read.schema(rows.schema).parquet(path)


def reopen(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a DataFrame returned by ``materialize`` in another session."""
    folders = {file.rpartition("/")[0] for file in materialized_df.inputFiles()}
    return spark.read.schema(materialized_df.schema).parquet(*map(unquote, folders))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
