"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbor search over one vector shard.

The metric is chord distance between unit vectors. It decreases as cosine similarity increases and,
unlike cosine distance, satisfies the triangle inequality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import mark_group_starts, sizes_to_offsets, concat_ranges

# Floating-point tolerances, so that neither pruning nor prefiltering drops a tie.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosines).clip(0))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in heap order, whose leaves are slices of ``points``.

    Points within a node's radius of its vantage point belong to its left subtree. Duplicate vectors
    share one point, whose ids are stored in ascending order in ``ids``, starting at that point's
    entry in ``id_offsets``.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Split each node at the median distance from a random vantage point, down to ``leaf_size``."""
        points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        unit_vectors = _normalize(points)
        order = np.arange(len(points))
        rng = np.random.default_rng(0)
        num_splits = 2 ** max(0, math.ceil(math.log2(len(points) / leaf_size))) - 1
        vantages = np.empty((num_splits, points.shape[1]))
        radii = np.empty(num_splits)
        spans = [(0, len(points))]
        for node in range(num_splits):
            start, stop = spans[node]
            middle = (start + stop) // 2
            members = order[start:stop]
            vantages[node] = unit_vectors[rng.choice(members)]
            distances = _chord_distances(unit_vectors[members] @ vantages[node])
            split_order = np.argpartition(distances, middle - start)
            order[start:stop], radii[node] = (
                members[split_order],
                distances[split_order[middle - start]],
            )
            spans += [(start, middle), (middle, stop)]
        point_indices = np.argsort(order)[point_indices]
        id_offsets = sizes_to_offsets(np.bincount(point_indices))
        return cls(
            points[order],
            ids[np.lexsort((ids, point_indices))],
            id_offsets,
            vantages,
            radii,
        )

    def leaves(
        self, unit_vectors: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield each leaf's index and point slice, with the queries whose radius may overlap it.

        ``search_radii`` is re-read at every node, so lowering it prunes the remaining traversal.
        """
        stack = [
            (
                0,
                0,
                len(self.points),
                np.arange(len(unit_vectors)),
                np.zeros(len(unit_vectors)),
            )
        ]
        while stack:
            node, start, stop, queries, lower_bounds = stack.pop()
            in_range = lower_bounds <= search_radii[queries] + _DISTANCE_TOLERANCE
            queries = queries[in_range]
            lower_bounds = lower_bounds[in_range]
            if not len(queries):
                continue
            if node >= len(self.radii):
                yield node - len(self.radii), slice(start, stop), queries
                continue
            middle = (start + stop) // 2
            margins = (
                _chord_distances(unit_vectors[queries] @ self.vantages[node])
                - self.radii[node]
            )
            stack.append(
                (
                    2 * node + 2,
                    middle,
                    stop,
                    queries,
                    np.maximum(lower_bounds, -margins),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    start,
                    middle,
                    queries,
                    np.maximum(lower_bounds, margins),
                )
            )

    def search(
        self, vectors: np.ndarray, count: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and cosines that include the top ``count`` found per query.

        Each query scans its own leaf first. After that, a branch is pruned if its distance lower
        bound times ``relaxation`` exceeds the distance to the query's current k-th neighbor.
        """
        top_k = _TopKNeighbors(self, vectors, count)
        unit_vectors = _normalize(vectors)
        search_radii = np.zeros(len(vectors))
        scanned = np.zeros((len(self.radii) + 1, len(vectors)), bool)
        for pass_radii in (np.zeros(len(vectors)), search_radii):
            for leaf, points, queries in self.leaves(unit_vectors, pass_radii):
                queries = queries[~scanned[leaf, queries]]
                scanned[leaf, queries] = True
                top_k.offer(
                    queries,
                    points.start,
                    unit_vectors[queries] @ _normalize(self.points[points]).T,
                )
                search_radii[queries] = (
                    _chord_distances(top_k.cosines[queries, -1]) / relaxation
                )

        queries, ranks = np.nonzero(np.isfinite(top_k.cosines))
        points = top_k.points[queries, ranks]
        id_counts = np.diff(self.id_offsets)[points].clip(max=count)
        ids = self.ids[concat_ranges(self.id_offsets[points], id_counts)]
        return (
            np.repeat(queries, id_counts),
            ids,
            np.repeat(top_k.cosines[queries, ranks], id_counts),
        )


class _TopKNeighbors:
    """The running top-k points for each query, ordered by descending cosine, then ascending id."""

    def __init__(self, tree: VantageTree, vectors: np.ndarray, count: int):
        self._tree = tree
        self._vectors = vectors
        self._count = count
        self.cosines = np.full((len(vectors), count), -np.inf)
        self.points = np.zeros((len(vectors), count), np.int64)

    def offer(
        self, queries: np.ndarray, leaf_start: int, approx_cosines: np.ndarray
    ) -> None:
        """Merge a leaf's points into the top k.

        Rounding in a matrix product depends on position, so ``approx_cosines`` is only a prefilter.
        """
        tree = self._tree
        count = self._count
        thresholds = self.cosines[queries, -1]
        if approx_cosines.shape[1] > count:
            unfilled = np.isinf(thresholds)
            thresholds[unfilled] = np.partition(
                approx_cosines[unfilled], -count, axis=1
            )[:, -count]
        rows, columns = np.nonzero(
            approx_cosines >= thresholds[:, None] - _COSINE_TOLERANCE
        )
        queries = queries[rows]
        points = leaf_start + columns
        left = self._vectors[queries]
        right = tree.points[points]
        cosines = (left * right).sum(axis=1) / (_norms(left) * _norms(right))

        updated_queries = np.unique(queries)
        queries = np.r_[queries, np.repeat(updated_queries, count)]
        points = np.r_[points, self.points[updated_queries].ravel()]
        cosines = np.r_[cosines, self.cosines[updated_queries].ravel()]
        order = np.lexsort((tree.ids[tree.id_offsets[points]], -cosines, queries))
        top_k = order[
            np.flatnonzero(mark_group_starts(queries[order]))[:, None]
            + np.arange(count)
        ]
        self.points[updated_queries], self.cosines[updated_queries] = (
            points[top_k],
            cosines[top_k],
        )
