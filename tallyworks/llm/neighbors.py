"""Nearest-neighbor search by cosine similarity, using one vantage-point tree per shard.

Index shards and query blocks are hash-partitioned by id, so clustered vectors do not cause skew.
Each block is searched against each shard once, and each search emits only a few rows per query.

Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping
the vector that sorts first.
"""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from tallyworks.llm.arrays import mark_group_starts
from tallyworks.llm.columns import bigint_array
from tallyworks.llm.storage import stored
from tallyworks.llm.vantage_tree import VantageTree

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class PartitionedVectors:
    """Rows of ``dims``, ``part`` and serialized ``arrays``, with partition counts by dimension."""

    rows: DataFrame
    counts: dict[int, int]


def _partition_count_for_dims(counts: dict[int, int]) -> Column:
    lookup = map_from_arrays(
        bigint_array(list(counts)), bigint_array(list(counts.values()))
    )
    return try_element_at(lookup, col("dims").cast("bigint"))


def _unpack(packed: pa.BinaryScalar) -> Arrays:
    return dict(np.load(io.BytesIO(packed.as_py())))


def _partition_vectors(
    vectors: DataFrame,
    part_bytes: int,
    build_arrays: Callable[[np.ndarray, np.ndarray], Arrays],
) -> PartitionedVectors:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = vectors.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    valid_df = valid_df.select("vec_id", "embedding", size("embedding").alias("dims"))
    row_counts = valid_df.groupBy("dims").count().collect()
    counts = {
        dims: math.ceil(n_rows * dims * 8 / part_bytes) for dims, n_rows in row_counts
    }

    def pack_partition(part: pa.Table) -> pa.Table:
        ids = part["vec_id"].to_numpy().astype(np.int64)
        flat = part["embedding"].combine_chunks().flatten().to_numpy()
        matrix = flat.astype(np.float64).reshape(len(ids), -1)
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[mark_group_starts(ids[order])]
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(matrix[order]).max(axis=1, keepdims=True))
        buffer = io.BytesIO()
        np.savez(
            buffer, **build_arrays(ids[order], np.ldexp(matrix[order], -exponents))
        )
        return part.select(["dims", "part"])[:1].append_column(
            "arrays", [[buffer.getvalue()]]
        )

    keyed_df = valid_df.withColumn(
        "part", pmod(xxhash64("vec_id"), _partition_count_for_dims(counts))
    )
    schema = "dims int, part bigint, arrays binary"
    return PartitionedVectors(
        keyed_df.groupBy("dims", "part").applyInArrow(pack_partition, schema), counts
    )


def build_index(
    vectors: DataFrame, shard_bytes: int = 8 * 2**20, leaf_points: int = 256
) -> PartitionedVectors:
    """Index all valid ``vec_id`` and ``embedding`` rows, and materialize the trees for reuse."""
    if leaf_points < 2:
        raise ValueError("a leaf must have room for two points")
    shards = _partition_vectors(
        vectors,
        shard_bytes,
        lambda ids, matrix: vars(VantageTree.build(ids, matrix, leaf_points)),
    )
    return PartitionedVectors(stored(shards.rows, "vantage-trees"), shards.counts)


def find_nearest_neighbors(
    index: PartitionedVectors,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the top ``k`` neighbors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the cosine similarity in double precision; ties go to the smaller id. Self-matches
    are excluded, and all candidates are returned if there are fewer than ``k``. A ``relaxation`` of
    1 gives an exact search. Larger values prune more, and return neighbors at most that many times
    as distant as the exact ones.
    """
    if relaxation < 1:
        raise ValueError("the relaxation must be at least 1")
    blocks = _partition_vectors(
        queries, block_bytes, lambda ids, matrix: {"ids": ids, "vectors": matrix}
    )

    def explode_part_ids(parts: PartitionedVectors) -> Column:
        return explode(
            sequence(lit(0).cast("bigint"), _partition_count_for_dims(parts.counts) - 1)
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays, block in zip(
                map(_unpack, batch["tree"]), map(_unpack, batch["queries"])
            ):
                tree = VantageTree(**arrays)
                query_indices, ids, scores = tree.search(
                    block["vectors"], k + 1, relaxation
                )
                matches = {
                    "query_id": block["ids"][query_indices],
                    "vec_id": ids,
                    "score": scores,
                }
                yield pa.record_batch(matches)

    join_keys = ["dims", "shard", "block"]
    trees_df = index.rows.select(
        "dims", "part", explode_part_ids(blocks), "arrays"
    ).toDF(*join_keys, "tree")
    blocks_df = blocks.rows.select(
        "dims", explode_part_ids(index), "part", "arrays"
    ).toDF(*join_keys, "queries")
    pairs_df = trees_df.join(blocks_df.hint("merge"), join_keys).select(
        "tree", "queries"
    )
    matches_df = pairs_df.mapInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    neighbors_df = matches_df.filter(col("query_id") != col("vec_id"))
    ranked_df = neighbors_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbors that were retrieved, or 1 if there are none."""
    hits_df = retrieved_df.select("query_id", "vec_id", lit(True).alias("hit"))
    joined_df = exact_df.select("query_id", "vec_id").join(
        hits_df, ["query_id", "vec_id"], "left"
    )
    n_hits, n_expected = joined_df.agg(count("hit"), count("*")).first()
    return n_hits / n_expected if n_expected else 1.0
