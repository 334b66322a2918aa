"""Nearest-neighbor search in 2D, with no distance limit and no cross join.

Places are indexed in successively finer grids. For each point, a cell is pruned if its minimum
distance exceeds another cell's maximum. Exact distances are computed only within small leaf cells.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, hypot, least, lit

from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import materialize

PLACES_PER_LEAF = 128
# Each cell splits into 8 x 8 children. At the deepest level, both indexes still fit in one bigint.
_SPLIT, _LEVELS = 8, 10
_AXES = ("x", "y")


def _bounding_box() -> list[Column]:
    lower_bounds = [F.min(f"place_{axis}").alias(f"low_{axis}") for axis in _AXES]
    return lower_bounds + [
        F.max(f"place_{axis}").alias(f"high_{axis}") for axis in _AXES
    ]


def _grid_cell_id(bounds: Row, level: int) -> Column:
    """Return a place's cell ID in a square grid over the bounding box of all places."""
    side_length = max(bounds.high_x - bounds.low_x, bounds.high_y - bounds.low_y) or 1.0
    normalized_coords = (
        (col(f"place_{axis}") - bounds[f"low_{axis}"]) / side_length for axis in _AXES
    )
    grid_size = _SPLIT**level
    x_index, y_index = (
        least(floor(coord * grid_size), lit(grid_size - 1))
        for coord in normalized_coords
    )
    return x_index * grid_size + y_index


def _prune_by_distance(
    points_df: DataFrame,
    candidates_df: DataFrame,
    min_distance: Column,
    max_distance: Column,
    tolerance: float,
) -> DataFrame:
    """Join each point to the candidates in its cells that could be or contain its nearest place.

    ``min_distance`` and ``max_distance`` bound the distance of a pair. Each point has hundreds of
    pairs but keeps only a few, so the join runs twice to avoid shuffling them: first to tighten the
    search radius (``reach``), then to filter by it.
    """
    radius = F.min(least("reach", max_distance)).alias("reach")
    radii_df = points_df.join(candidates_df, "cell").groupBy(*_AXES).agg(radius)
    points_df = materialize(
        points_df.drop("reach").join(radii_df, list(_AXES)), "reaches"
    )
    return points_df.join(candidates_df, "cell").filter(
        min_distance <= col("reach") + 2 * tolerance
    )


def _expand_candidate_cells(
    points_df: DataFrame, cells_df: DataFrame, tolerance: float
) -> DataFrame:
    """Replace each point's cells with the child cells within its search radius (``reach``)."""
    min_distance = hypot(
        *(expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0)") for a in _AXES)
    )
    max_distance = hypot(
        *(expr(f"greatest({a} - low_{a}, high_{a} - {a})") for a in _AXES)
    )
    candidates_df = _prune_by_distance(
        points_df, cells_df, min_distance, max_distance, tolerance
    )
    return candidates_df.select(*_AXES, "reach", col("child").alias("cell"), "is_leaf")


def _find_candidate_places(
    points_df: DataFrame, places_df: DataFrame, tolerance: float
) -> DataFrame:
    """Return the nearest-place candidates in each point's cells, with their ``distance``."""
    distance = expr("hypot(x - place_x, y - place_y)")
    candidates_df = _prune_by_distance(
        points_df, places_df, distance, distance, tolerance
    )
    return candidates_df.select(*_AXES, "place", distance.alias("distance"))


def find_nearest_places(
    points_df: DataFrame,
    places_df: DataFrame,
    tolerance: float,
    places_per_leaf: int = PLACES_PER_LEAF,
) -> DataFrame:
    """Return the nearest ``place`` and its ``distance`` for each distinct point ``(x, y)``.

    ``places_df`` has ``place``, ``x`` and ``y``; coordinates must be finite. Places within
    ``tolerance`` of the minimum distance are tied, and the smallest ``place`` is chosen. The result
    is empty if there are no places.
    """
    unique_places = places_df.groupBy(
        *(col(axis).alias(f"place_{axis}") for axis in _AXES)
    )
    unique_places = materialize(
        unique_places.agg(F.min("place").alias("place")), "sites"
    )
    bounds = unique_places.agg(*_bounding_box()).fillna(0.0).first()
    points_df = points_df.selectExpr(
        *_AXES, "double('inf') AS reach", "0L AS cell"
    ).distinct()

    candidate_dfs = []
    for level in range(1, _LEVELS + 1):
        is_leaf = (count("*") <= places_per_leaf) | lit(level == _LEVELS)
        parent_id = _grid_cell_id(bounds, level - 1)
        child_id = _grid_cell_id(bounds, level)
        cells = unique_places.groupBy(parent_id.alias("cell"), child_id.alias("child"))
        cells = materialize(
            cells.agg(is_leaf.alias("is_leaf"), *_bounding_box()), "cells"
        )
        expanded_df = materialize(
            _expand_candidate_cells(points_df, cells, tolerance), "reached-cells"
        )
        leaves_df = expanded_df.filter("is_leaf")
        candidate_dfs.append(
            _find_candidate_places(
                leaves_df, unique_places.withColumn("cell", child_id), tolerance
            )
        )
        points_df = expanded_df.filter("NOT is_leaf").drop("is_leaf")
        if points_df.isEmpty():
            break

    distances_df = reduce(DataFrame.union, candidate_dfs)
    min_distance = F.min("distance").over(Window.partitionBy(*_AXES))
    tied_df = distances_df.withColumn(
        "ties", col("distance") <= min_distance + tolerance
    ).filter("ties")
    return top_n_per_group(tied_df.drop("ties"), _AXES, 1, col("place"))
