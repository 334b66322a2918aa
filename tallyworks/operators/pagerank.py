"""Weighted PageRank.

Let M distribute ``damping`` times a node's value over its outgoing edges by weight. With uniform
teleportation and dangling-node redistribution, PageRank is the solution of ``y = 1 + M y``
normalized to sum to 1, so no step needs a global aggregate. The solver tracks an estimate ``y`` and
its residual ``1 + M y - y``.

Fixed-point iteration adds the residual to the estimate and applies M to that residual. It needs
over 100 steps for eight digits if the graph has a disconnected component. Instead, each sweep
applies M several times, stores the intermediate residuals, and adds the linear combination of them
that minimizes the remaining residual (restarted GMRES; Saad and Schultz, 1986). On a route network
this takes about a third of the steps.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, array, array_append, col, element_at, when

from tallyworks.operators.aggregates import global_aggregate
from tallyworks.operators.lanes import LanedGraph
from tallyworks.sources.scratch import materialize, reopen

_STEPS_PER_SWEEP = 20


@dataclass(frozen=True)
class _Estimate:
    """Per-node ``lanes``, ``value`` and ``residual``, with the total and max absolute residual."""

    rows: DataFrame
    total_error: float
    worst_error: float


def _build_estimate(df: DataFrame) -> _Estimate:
    total_error, max_error = df.agg(
        F.sum(F.abs("residual")), F.max(F.abs("residual"))
    ).first()
    return _Estimate(df, total_error or 0.0, max_error or 0.0)


def _sweep(estimate_df: DataFrame, graph: LanedGraph, damping: float) -> DataFrame:
    """Compute each node's ``terms``: its value, then the Krylov sequence of its residual under M.

    In each step, lane 0 carries a node's terms forward and its edges propagate the last term.
    """
    is_self_lane = col("lane") == 0
    previous_terms = any_value(when(is_self_lane, col("terms")), ignoreNulls=True)
    inflow = F.sum(
        when(is_self_lane, 0).otherwise(col("share") * element_at("terms", -1))
    )
    terms = array_append(previous_terms, damping * inflow).alias("terms")
    target_keys = col("target").alias("node"), col("target_lanes").alias("lanes")

    terms_df = estimate_df.select(
        "node", "lanes", array("value", "residual").alias("terms")
    )
    for _ in range(_STEPS_PER_SWEEP):
        terms_df = graph.follow(terms_df).groupBy(*target_keys).agg(terms)
    return materialize(terms_df, "sweep")


def _solve_corrections(terms_df: DataFrame) -> np.ndarray:
    """Solve for the step weights that minimize the squared residual, as offsets from 1."""
    # The residual reduction of each step, followed by the final residual.
    deltas_df = terms_df.selectExpr(
        f"zip_with(slice(terms, 2, {_STEPS_PER_SWEEP + 1}), slice(terms, 3, {_STEPS_PER_SWEEP}), "
        "(before, after) -> before - coalesce(after, 0)) AS drops"
    )
    products_df = deltas_df.selectExpr(
        "posexplode(flatten(transform(drops, a -> transform(drops, b -> a * b))))"
    )
    sums = sorted(products_df.groupBy("pos").sum("col").collect())
    gram_matrix = np.array([total for _, total in sums]).reshape(
        _STEPS_PER_SWEEP + 1, _STEPS_PER_SWEEP + 1
    )[:_STEPS_PER_SWEEP]
    scale = np.sqrt(np.diag(gram_matrix))
    scale[scale == 0] = 1
    normal_matrix = gram_matrix[:, :_STEPS_PER_SWEEP] / np.outer(scale, scale)
    return (
        np.linalg.lstsq(
            normal_matrix, gram_matrix[:, _STEPS_PER_SWEEP] / scale, rcond=1e-14
        )[0]
        / scale
    )


def _update_estimate(terms_df: DataFrame, corrections: np.ndarray) -> _Estimate:
    """Return the estimate after a sweep. Zero corrections give plain fixed-point iteration."""
    value_expr = "terms[0]"
    residual_expr = f"terms[{_STEPS_PER_SWEEP + 1}]"
    for step, correction in enumerate(corrections.tolist(), 1):
        value_expr += f" + {1 + correction!r}D * terms[{step}]"
        residual_expr += f" - {correction!r}D * (terms[{step}] - terms[{step + 1}])"
    return _build_estimate(
        terms_df.selectExpr(
            "node", "lanes", f"{value_expr} value", f"{residual_expr} residual"
        )
    )


def page_rank(
    graph: LanedGraph, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalized to sum to 1.

    Weights must be positive. Iteration stops when no residual exceeds ``tolerance``, which bounds
    the relative error of every score by about twice that.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    iteration_graph = graph.for_looping()
    estimate = _build_estimate(
        iteration_graph.nodes.selectExpr("*", "0D AS value", "1D AS residual")
    )
    while estimate.worst_error > tolerance:
        terms_df = _sweep(estimate.rows, iteration_graph, damping)
        # Fixed-point iteration guarantees this bound, so fall back to it if GMRES does worse.
        error_bound = estimate.total_error * damping**_STEPS_PER_SWEEP
        estimate = _update_estimate(terms_df, _solve_corrections(terms_df))
        if not estimate.total_error <= error_bound:
            estimate = _update_estimate(terms_df, np.zeros(_STEPS_PER_SWEEP))
    ranks_df = materialize(estimate.rows.select("node", "value"), "ranks")
    ranks_df = reopen(ranks_df, graph.nodes.sparkSession)
    return ranks_df.select(
        "node",
        (col("value") / global_aggregate(ranks_df, F.sum("value"))).alias("score"),
    )
