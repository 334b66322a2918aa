"""Shortest paths by hop count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyworks.operators.lanes import LanedGraph
from tallyworks.sources.scratch import materialize, reopen

_HOPS_PER_CHECKPOINT = 6


def _expand_frontier(visited_df: DataFrame, graph: LanedGraph) -> DataFrame:
    """Advance the search by several hops, traversing edges only from ``frontier`` nodes."""
    is_edge = col("lane") > 0
    target_keys = (
        "start",
        col("target").alias("node"),
        col("target_lanes").alias("lanes"),
    )
    path = struct(
        (col("hops") + is_edge.cast("int")).alias("hops"),
        when(is_edge, col("node")).otherwise(col("via")).alias("via"),
        is_edge.alias("frontier"),
    )
    shortest_path_aggs = [
        F.min(path)[name].alias(name) for name in ("hops", "via", "frontier")
    ]
    for _ in range(_HOPS_PER_CHECKPOINT):
        visited_df = (
            graph.follow(visited_df, moving="frontier")
            .groupBy(*target_keys)
            .agg(*shortest_path_aggs)
        )
    return materialize(visited_df, "reached")


def shortest_path_lengths(graph: LanedGraph, start_nodes: Sequence[str]) -> DataFrame:
    """Run a breadth-first search over the directed edges from all start nodes at once.

    Returns one row per ``start`` and other ``node`` reachable from it, with the minimum ``hops``
    and ``via``, the node's smallest predecessor on any shortest path.
    """
    iteration_graph = graph.for_looping()
    visited_df = iteration_graph.nodes.filter(
        col("node").isin(*start_nodes)
    ).selectExpr(
        "node AS start", "node", "lanes", "0 AS hops", "node AS via", "true AS frontier"
    )
    visited_df = _expand_frontier(visited_df, iteration_graph)
    while not visited_df.filter("frontier").isEmpty():
        visited_df = _expand_frontier(visited_df, iteration_graph)
    visited_df = reopen(visited_df, graph.nodes.sparkSession)
    return visited_df.filter(col("hops") > 0).select("start", "node", "hops", "via")
