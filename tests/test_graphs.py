"""Test graph operators against brute-force references on graphs that stress iterative algorithms."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyworks.operators.components import connected_components, build_star_edges
from tallyworks.operators.lanes import BROADCAST_BYTES, write_partitioned_graph
from tallyworks.operators.pagerank import page_rank
from tallyworks.operators.paths import shortest_path_lengths
from tallyworks.plans.flights.queries import airport_importance_rank
from tallyworks.sources.scratch import materialize
from tests.support import assert_rows_equal, connect_duckdb, create_df, collect_tuples

LINK_COLUMNS = {"source": "string", "target": "string", "weight": "bigint"}
EDGE_COLUMNS = {"a": "bigint", "b": "bigint"}


def make_sample_links() -> list[tuple[str, str, int]]:
    """Build a hub, a random subgraph, a long chain to a dangling node, and two isolated cycles."""
    rng = random.Random(7)
    pairs = [("hub", f"web{n}") for n in range(40)]
    pairs += [(f"web{rng.randrange(50)}", f"web{rng.randrange(50)}") for _ in range(90)]
    pairs += [("web1", "hub"), ("web2", "chain0"), ("lonely", "hub")]
    pairs += [(f"chain{n}", f"chain{n + 1}") for n in range(14)]
    pairs += [("pair0", "pair1"), ("pair1", "pair0")]
    pairs += [(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)]
    return [(*pair, rng.choice([1, 2, 1000])) for pair in dict.fromkeys(pairs)]


def reference_page_rank(links: list[tuple], damping: float = 0.85) -> dict[str, float]:
    """Compute PageRank by solving its equations as a dense linear system."""
    nodes = sorted({node for link in links for node in link[:2]})
    if not nodes:
        return {}
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def reference_hop_counts(links: list[tuple], start: str) -> list[tuple]:
    results, visited, frontier, hops = [], {start}, {start}, 0
    while frontier:
        hops += 1
        predecessors = defaultdict(list)
        for source, target, _ in links:
            if source in frontier and target not in visited:
                predecessors[target].append(source)
        results += [
            (start, target, hops, min(sources))
            for target, sources in predecessors.items()
        ]
        frontier = set(predecessors)
        visited |= frontier
    return results


def reference_connected_components(edges: list[tuple[int, int]]) -> list[tuple]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    ]


@pytest.fixture(scope="module", params=["broadcast", "shuffle"])
def tangle(request, spark):
    """Return the sample graph with its actual size or a size above the broadcast threshold."""
    graph = write_partitioned_graph(
        create_df(spark, make_sample_links(), LINK_COLUMNS), links_per_lane=5
    )
    return (
        graph
        if request.param == "broadcast"
        else replace(graph, link_bytes=BROADCAST_BYTES + 1)
    )


def test_hub_edges_are_distributed_across_salt_buckets(tangle):
    edges_per_bucket = Counter(
        collect_tuples(tangle.links.filter("node = 'hub' AND lane > 0").select("lane"))
    )
    assert edges_per_bucket.total() == 40
    assert max(edges_per_bucket.values()) <= 10


def test_page_rank_matches_reference(tangle):
    assert dict(collect_tuples(page_rank(tangle))) == pytest.approx(
        reference_page_rank(make_sample_links()), 2e-8
    )


def test_page_rank_rejects_non_convergent_damping_factor(tangle):
    with pytest.raises(ValueError, match="damping"):
        page_rank(tangle, damping=1)


def test_airport_importance_matches_reference_page_rank(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        flights_query = "SELECT origin, destination, 1 FROM departure_delays WHERE origin <> destination"
        expected = reference_page_rank(conn.sql(flights_query).fetchall())
    scores_df = airport_importance_rank(spark, data_dir)
    assert scores_df.dtypes == [("airport", "string"), ("score", "double")]
    assert dict(collect_tuples(scores_df)) == pytest.approx(expected, rel=2e-8)


def test_shortest_path_lengths_match_reference_bfs(spark, tangle):
    start_nodes = ["hub", "ring0", "chain14", "absent"]
    expected = [
        row
        for start in start_nodes
        for row in reference_hop_counts(make_sample_links(), start)
    ]
    assert_rows_equal(shortest_path_lengths(tangle, [*start_nodes, "hub"]), expected)


def test_iteration_does_not_modify_caller_session_config(spark, tangle, monkeypatch):
    original_conf = spark.conf.getAll
    observed_confs = []

    def materialize_spy(df, purpose):
        observed_confs.append(
            (spark.conf.getAll, df.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        )
        return materialize(df, purpose)

    monkeypatch.setattr("tallyworks.operators.paths.materialize", materialize_spy)
    assert shortest_path_lengths(tangle, ["pair0"]).sparkSession is spark
    assert observed_confs == [(original_conf, "false")]


@pytest.mark.parametrize("edges_per_chunk", [2, 40, 100_000])
def test_connected_components_are_independent_of_chunk_size(spark, edges_per_chunk):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 2000), 120)
    edges = [(n, n + 1) for n in range(120)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(leaf, 3999) for leaf in range(3000, 3100)]
    edges += [(rng.randrange(5000, 5150), rng.randrange(5000, 5150)) for _ in range(80)]
    edges += [(-(2**63), 2**63 - 1), (7000, 7000), (1, 0)]
    components_df = connected_components(
        create_df(spark, edges, EDGE_COLUMNS), edges_per_chunk
    )
    assert_rows_equal(
        components_df.select("node", "component", "size"),
        reference_connected_components(edges),
    )


def test_build_star_edges_emits_one_edge_per_hub_member(spark, join_strategy):
    hub = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("hub")
    edges_df = build_star_edges(
        spark.range(30_000).select(col("id").alias("node"), hub)
    )
    assert edges_df.count() == 10_000
    assert_rows_equal(
        connected_components(edges_df).select("component", "size").distinct(),
        [(0, 10_000)],
    )
