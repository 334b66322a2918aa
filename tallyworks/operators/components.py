"""Connected components of a graph with integer node ids.

Every join here reads materialized tables or the output of another join. Spark then broadcasts a side
only if its measured size allows, and otherwise applies skew join optimization, which it could not
do if one side were an aggregation on the join key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tallyworks.sources.scratch import materialize

# Number of edges a task holds in memory at once (about 200 MB).
EDGES_PER_CHUNK = 2_000_000


def build_star_edges(members: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ``node`` values sharing a ``hub``.

    Each node links to the smallest node in its hub, so n nodes need only n - 1 edges to connect.
    """
    hub_bounds = members.groupBy("hub").agg(
        F.min("node").alias("b"), F.max("node").alias("largest")
    )
    shared_hubs = materialize(
        hub_bounds.filter(col("b") < col("largest")).drop("largest"), "hubs"
    )
    return members.join(shared_hubs, "hub").select(col("node").alias("a"), "b")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialize the result."""
    oriented = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(oriented.filter(col("a") != col("b")).distinct(), "edges")


def _choose_labels(edges: DataFrame, step: int, edges_per_chunk: int) -> DataFrame:
    """Label each node with a representative it is connected to, so that many nodes share a label.

    Edges are range-partitioned by id and split into chunks. Each chunk proposes the node with the
    lowest hash in each of its local components, and every node takes its lowest-hash candidate.
    The hash is reseeded at each step, so no ordering of node ids can stall the contraction.
    """

    # Both functions are nested so they are pickled by value and executors don't need this package.
    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_indices]
        order = np.argsort(hashes)
        nodes = nodes[order]
        hashes = hashes[order]
        endpoints = np.argsort(order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            [nodes, nodes[parent], hashes[parent]], ["node", "label", "lot"]
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                num_edges += chunk[-1].num_rows
                if num_edges >= edges_per_chunk:
                    yield label_chunk(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield label_chunk(chunk)

    hashes = (
        xxhash64(lit(step), endpoint).alias(f"lot_{endpoint}") for endpoint in "ab"
    )
    candidates = (
        edges.repartitionByRange("a", "b")
        .select("a", "b", *hashes)
        .mapInArrow(label_partition, "node bigint, label bigint, lot bigint")
    )
    labels = candidates.groupBy("node").agg(min_by("label", "lot").alias("label"))
    return materialize(labels, "labels")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value in ``column`` with its label, leaving unlabelled values unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabelled.select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (smallest node id) and its ``size``.

    ``edges`` has the bigint columns ``a`` and ``b``. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020). Each step merges nodes with the same label, removing a constant fraction
    of the nodes, so the number of steps is logarithmic in the size of the largest component,
    regardless of its diameter.
    """
    edges = _simplify_edges(edges)
    label_stack: list[DataFrame] = []
    while not (label_stack and edges.isEmpty()):
        label_stack.append(_choose_labels(edges, len(label_stack), edges_per_chunk))
        edges = _simplify_edges(
            _relabel(_relabel(edges, "a", label_stack[-1]), "b", label_stack[-1])
        )

    labels = label_stack.pop()
    while label_stack:
        labels = materialize(_relabel(label_stack.pop(), "label", labels), "labels")
    aggregates = F.min("node").alias("component"), count("*").alias("size")
    components = materialize(labels.groupBy("label").agg(*aggregates), "components")
    return labels.join(components, "label").drop("label")
