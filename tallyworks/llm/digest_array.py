"""A read-only multimap from strings to integers, backed by memory-mapped arrays of sorted digests.

Spark builds it in segments, each an Arrow file sorted by the XXH64 of its keys, and distributes one
copy to each executor. Tasks on an executor share its pages and load only those a lookup accesses.
"""

import uuid
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyworks.llm.arrays import concat_ranges
from tallyworks.llm.storage import create_shared_folder, write_arrow

# Must match the seed of Spark's xxhash64, which hashes the stored keys.
_SEED = 42


def write_segments(entries_df: DataFrame, segments: int) -> list[str | None]:
    """Write ``key``/``value`` rows as segments and return each file name, or None if empty."""
    spark = entries_df.sparkSession
    folder = create_shared_folder(spark, "digests")

    def write_segment(segment: pa.Table) -> pa.Table:
        name = f"digests-{uuid.uuid4().hex}.arrow"
        write_arrow(
            segment.drop_columns("segment").sort_by("digest"), f"{folder}/{name}"
        )
        return pa.table({"segment": segment["segment"][:1], "name": [name]})

    hashed_df = entries_df.select("key", "value", xxhash64("key").alias("digest"))
    by_segment = hashed_df.withColumn("segment", pmod("digest", lit(segments))).groupBy(
        "segment"
    )
    file_names = dict(
        by_segment.applyInArrow(write_segment, "segment bigint, name string").collect()
    )
    for name in file_names.values():
        spark.sparkContext.addFile(f"{folder}/{name}")
    return [file_names.get(segment_id) for segment_id in range(segments)]


def compute_digests(keys: Sequence[str]) -> np.ndarray:
    """Compute key digests that match Spark's ``xxhash64``."""
    unsigned = map(xxhash.xxh64_intdigest, keys, repeat(_SEED))
    return np.fromiter(unsigned, np.uint64, len(keys)).view(np.int64)


class DigestArray:
    """A lookup index over segments with columns ``digest`` (ascending), ``key`` and ``value``."""

    def __init__(self, segments: Sequence[pa.RecordBatch | None]):
        self._segments = segments

    @classmethod
    def open(cls, file_names: Sequence[str | None]) -> "DigestArray":
        """Memory-map this executor's local copies of the segment files."""
        files = (name and pa.memory_map(SparkFiles.get(name)) for name in file_names)
        return cls([file and pa.ipc.open_file(file).get_batch(0) for file in files])

    def find(self, keys: Sequence[str]) -> list[tuple[int, int]]:
        """Return an ``(index in keys, stored value)`` pair for every matching entry.

        Digest matches are verified against the stored key to rule out hash collisions.
        """
        digests = compute_digests(keys)
        lookup_keys = pa.array(keys, pa.large_string())
        matches = []
        segment_ids = digests % len(self._segments)
        for segment_id, segment in enumerate(self._segments):
            if segment is None:
                continue
            key_indices = np.flatnonzero(segment_ids == segment_id)
            sorted_digests = segment["digest"].to_numpy()
            starts = np.searchsorted(sorted_digests, digests[key_indices], "left")
            counts = (
                np.searchsorted(sorted_digests, digests[key_indices], "right") - starts
            )
            key_indices = np.repeat(key_indices, counts)
            row_indices = concat_ranges(starts, counts)
            is_match = np.asarray(
                pc.equal(
                    segment["key"].take(row_indices), lookup_keys.take(key_indices)
                )
            )
            matches += zip(
                key_indices[is_match].tolist(),
                segment["value"].take(row_indices[is_match]).to_pylist(),
            )
        return matches
