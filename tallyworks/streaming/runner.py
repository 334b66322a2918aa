"""Shared configuration and helpers for running streaming queries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.session import temporary_settings
from tallyworks.sources import schemas

# RocksDB keeps state on executor disks, not the heap. Changelog checkpoints upload only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Pace:
    """Trigger and state partition settings for a streaming job.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes the available input and exits. ``state_partitions`` is fixed by the job's first run
    and defaults to the session's shuffle partition count.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: schemas.Columns,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files arriving under ``folder``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schemas.to_ddl(columns)).parquet(folder)


def drop_local_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop nearby rows with duplicate keys within each partition, without a shuffle.

    This is best-effort: a key is tracked only while it recurs in every Arrow batch, as hot keys do.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys, offset = [], 0
        for batch in batches:
            row_indices = np.arange(offset, offset + len(batch))
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [row_indices]
            )
            groups = pa.concat_tables([*hot_keys, indexed_keys]).group_by(
                keys, use_threads=False
            )
            key_stats = groups.aggregate([("_row", "min"), ([], "count_all")])
            first_indices = key_stats["_row_min"].to_numpy() - offset
            yield batch.take(first_indices[first_indices >= 0])
            repeated_keys = key_stats.filter(
                key_stats["count_all"].to_numpy() > 1
            ).select([*keys, "_row_min"])
            hot_keys = [pa.table(repeated_keys.columns, schema=indexed_keys.schema)]
            offset += len(batch)

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. The state holds only the keys.

    Streaming ``dropDuplicates`` has no map-side step before its shuffle. Deduplicating locally
    first prevents a row redelivered millions of times from overloading a single task.
    """
    return drop_local_duplicates(stream, keys).dropDuplicates(list(keys))


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, config: Pace
) -> None:
    """Run a streaming query checkpointed in ``folder``, leaving the session settings unchanged."""
    settings = dict(_STATE_SETTINGS)
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    with temporary_settings(spark, settings):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(stream: DataFrame, folder: str, config: Pace) -> DataFrame:
    """Append a stream to ``<folder>/data`` and return the table as a DataFrame.

    Spark's file sink logs the files of each committed micro-batch and readers see only those, so
    retrying an interrupted batch does not create duplicates.
    """
    spark = stream.sparkSession
    data_path = f"{folder}/data"
    run_stream(
        spark,
        stream.writeStream.format("parquet").option("path", data_path),
        folder,
        config,
    )
    return spark.read.schema(stream.schema).parquet(data_path)
