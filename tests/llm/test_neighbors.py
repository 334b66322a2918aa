"""Test vantage-point tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.neighbors import build_index, find_nearest_neighbors, recall
from tallyworks.llm.tables import EMBEDDING_SCHEMA
from tallyworks.llm.vantage_tree import VantageTree
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, sample_data_dir, collect_tuples


def _cosine(a: list[float], b: list[float]) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def _brute_force_neighbors(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in query_rows:
        candidates = [
            (-_cosine(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            neighbors.append((query_id, rank, vec_id, -neg_score))
    return neighbors


def test_unrelaxed_search_is_exact_across_shards_blocks_and_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 4))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -50))
    index = build_index(
        create_df(spark, rows, EMBEDDING_SCHEMA), shard_bytes=8000, leaf_points=5
    )
    actual_df = find_nearest_neighbors(
        index, create_df(spark, rows[::10], EMBEDDING_SCHEMA), 5, block_bytes=1000
    )
    assert index.counts == {4: 4}
    assert_rows_equal(actual_df, _brute_force_neighbors(rows, rows[::10], 5))


def test_relaxed_search_scans_less_and_stays_within_error_bound(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(4000, 6))
    tree = VantageTree.build(np.arange(4000), vectors, 16)
    original_leaves = VantageTree.leaves
    scan_counts = []

    def count_leaf_scans(*args):
        for leaf in original_leaves(*args):
            scan_counts[-1] += len(leaf[2])
            yield leaf

    def get_kth_distances(relaxation: float) -> np.ndarray:
        scan_counts.append(0)
        return np.sqrt(2 - 2 * tree.search(vectors[:100], 5, relaxation)[2][4::5])

    monkeypatch.setattr(VantageTree, "leaves", count_leaf_scans)
    exact = get_kth_distances(1)
    relaxed = get_kth_distances(3)
    assert (relaxed >= exact).all() and (relaxed <= 3 * exact).all()
    assert 2 * scan_counts[1] < scan_counts[0] < 100 * (len(tree.radii) + 1) / 3


@pytest.mark.parametrize("dims", [3, 8, 24])
def test_configured_relaxation_maintains_recall_under_pruning(spark, dims):
    rows = list(
        enumerate(np.random.default_rng(dims).normal(size=(6000, dims)).tolist())
    )
    index = build_index(create_df(spark, rows, EMBEDDING_SCHEMA))
    query_df = create_df(spark, rows[::50], EMBEDDING_SCHEMA)
    relaxed_df = find_nearest_neighbors(index, query_df, 5, queries.RELAXATION)
    assert recall(relaxed_df, find_nearest_neighbors(index, query_df, 5)) >= 0.95


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-320, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        *valid_rows,
        valid_rows[0],
        (1, [5.0, 5.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, rows, EMBEDDING_SCHEMA), ["dims", "part", "score", "rank"]
    )
    cos_45 = math.sqrt(0.5)
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1.0),
        (2, 1, 1, cos_45),
        (2, 2, 3, -cos_45),
    ]
    expected += [(3, 1, 2, -cos_45), (3, 2, 1, -1.0)]
    assert_rows_equal(find_nearest_neighbors(build_index(df), df, 5), expected)


def test_empty_index_or_queries_return_no_rows(spark):
    df = create_df(spark, [(1, [1.0]), (2, [2.0])], EMBEDDING_SCHEMA)
    assert_rows_equal(find_nearest_neighbors(build_index(df.limit(0)), df, 5), [])
    assert_rows_equal(find_nearest_neighbors(build_index(df), df.limit(0), 5), [])


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark):
    rows = sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    expected = _brute_force_neighbors(
        rows, [row for row in rows if row[0] % 50 == 0], 5
    )
    actual = collect_tuples(queries.nearest_embeddings(spark, sample_data_dir("sf0.1")))
    vectors = dict(rows)
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            _cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
