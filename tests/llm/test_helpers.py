"""Test the helpers shared by the corpus operators."""

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from tallyworks.llm.arrays import flatten_bytes, slice_by_budget, rebatch_by_key
from tallyworks.llm.columns import count_below
from tallyworks.llm.numbering import add_shuffled_row_number
from tallyworks.llm.shingles import shingle_hashes
from tallyworks.llm.storage import resolve_filesystem
from tests.llm.corpus import generate_text
from tests.support import collect_tuples


def test_slice_by_budget_respects_budget_and_isolates_oversized_items():
    chunks = slice_by_budget(np.array([2, 2, 9, 0, 1, 4]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 2), (2, 3), (3, 6)]


def test_flatten_bytes_handles_slices_and_nulls():
    data, offsets = flatten_bytes(pa.array(["skip", "é", None, "xy"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éxy".encode(), [0, 2, 2, 4])


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4, 5])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 2)
    ]
    assert rebatched_keys == [[1, 1], [2, 2, 2, 2], [3, 4], [5]]


@pytest.mark.parametrize("bounds", [[], [3], [1, 1, 4], [0, 2, 4, 6, 7]])
def test_count_below_matches_bisect_left(spark, bounds):
    counts = collect_tuples(spark.range(9).select(count_below(bounds, col("id"))))
    assert counts == [(bisect_left(bounds, value),) for value in range(9)]


def test_row_numbers_are_contiguous_per_group_and_ordered_by_tier(spark):
    df = spark.range(9000).selectExpr("id", "int(id % 3 = 0) AS part", "id % 2 AS tier")
    rows_by_group = defaultdict(list)
    row_numbers = add_shuffled_row_number(df, ["part"], ["id"], "turn", col("tier"))
    for _, group_key, tier, row_number in collect_tuples(row_numbers):
        rows_by_group[group_key].append((row_number, tier))
    for group_rows in rows_by_group.values():
        row_numbers, tiers = zip(*sorted(group_rows))
        assert row_numbers == tuple(range(len(group_rows))) and list(tiers) == sorted(
            tiers
        )


@pytest.mark.parametrize("size", [1, 3])
def test_shingles_are_not_dropped_or_duplicated_at_chunk_boundaries(size):
    words = generate_text(1, 250_000).split()
    chunks = list(shingle_hashes("\n ".join(words).encode(), size))
    shingles = (" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    assert len(chunks) > 1
    assert np.concatenate(chunks).tolist() == [
        xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles
    ]


@pytest.mark.parametrize("path", ["/data/a b", "file:/data/a b", "file:///data/a b"])
def test_resolve_filesystem_accepts_local_paths_and_file_uris(path):
    assert resolve_filesystem(path)[1] == "/data/a b"
