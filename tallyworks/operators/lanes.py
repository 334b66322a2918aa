"""A salted directed graph for iterative algorithms that repeatedly join against its edges.

Spark cannot split a skewed join key when one side comes directly from an aggregation, as it does in
such loops. The edges of high-degree nodes are therefore spread across salt buckets ("lanes") up
front, and the lane is added to the join key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tallyworks.session import clone_session, estimate_task_count
from tallyworks.sources.scratch import materialize, reopen

LINKS_PER_LANE = 500_000
BROADCAST_BYTES = 8 * 2**20
_BYTES_PER_LINK = 64


@dataclass(frozen=True)
class LanedGraph:
    """Materialized node and edge tables, with the estimated in-memory size of the edges.

    ``nodes`` has each ``node`` and its number of salt buckets, ``lanes``. ``links`` has each edge's
    source ``node``, its 1-based ``lane``, its ``target`` and ``target_lanes``, and its ``share`` of
    the source's outgoing weight. Lane 0 holds a self-loop for every node, so a single join can both
    retain a node's row and propagate it to its neighbors.
    """

    nodes: DataFrame
    links: DataFrame
    link_bytes: int

    def follow(self, df: DataFrame, moving: str = "true") -> DataFrame:
        """Join each row to its self-loop, and to all outgoing edges where ``moving`` is true.

        ``df`` needs ``node`` and ``lanes`` columns. The join strategy is chosen from the measured
        edge size, because Spark's size estimates are unreliable after many iterations.
        """
        salted = df.selectExpr(
            "*", f"explode(sequence(0, IF({moving}, lanes, 0))) AS lane"
        )
        strategy = "broadcast" if self.link_bytes <= BROADCAST_BYTES else "merge"
        return salted.join(self.links.hint(strategy), ["node", "lane"])

    def for_looping(self) -> "LanedGraph":
        """Reopen the graph in a cloned session with a fixed shuffle partition count based on edge size.

        AQE is disabled because it would do no better and would replan all later steps after each one.
        """
        spark = self.links.sparkSession
        num_partitions = estimate_task_count(
            spark, self.link_bytes, least=2**20, most=32 * 2**20
        )
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            # Identical steps then generate identical code, which is compiled only once.
            "spark.sql.codegen.useIdInClassName": "false",
        }
        session = clone_session(spark, settings)
        return LanedGraph(
            reopen(self.nodes, session), reopen(self.links, session), self.link_bytes
        )


def write_partitioned_graph(
    links: DataFrame, links_per_lane: int = LINKS_PER_LANE
) -> LanedGraph:
    """Salt the edges ``(source, target, weight)`` and write the graph to shared scratch storage."""
    links = materialize(
        links.select(col("source").alias("node"), "target", "weight"), "links"
    )
    endpoints = links.select("node", "weight").union(links.select("target", lit(None)))
    num_buckets = (count("weight") / links_per_lane).cast("int") + 1
    nodes = endpoints.groupBy("node").agg(
        num_buckets.alias("lanes"), F.sum("weight").alias("outflow")
    )
    nodes = materialize(nodes, "nodes")

    targets = nodes.select(
        col("node").alias("target"), col("lanes").alias("target_lanes")
    )
    salt = (pmod(xxhash64("target"), col("lanes")) + 1).cast("int").alias("lane")
    share = (col("weight") / col("outflow")).alias("share")
    out_edges = (
        links.join(nodes, "node")
        .join(targets, "target")
        .select("node", salt, "target", "target_lanes", share)
    )
    self_loops = nodes.select("node", lit(0), "node", "lanes", lit(1.0))
    salted = materialize(out_edges.union(self_loops), "laned-links")
    row_bytes = octet_length("node") + octet_length("target") + _BYTES_PER_LINK
    return LanedGraph(
        nodes.drop("outflow"), salted, salted.agg(F.sum(row_bytes)).first()[0] or 0
    )
