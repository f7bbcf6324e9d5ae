"""Weighted PageRank, iterated until every node's score has converged.

Up to a constant factor, the scores solve ``x = 1 + A x``, where ``A`` is the damped, weighted
transition matrix. Dangling nodes need no special handling in this form, since the final
normalisation redistributes their lost mass uniformly.

The state is an estimate of ``x`` and its residual. Each sweep propagates the residual along the
edges several times in a single Spark plan. The first sweeps use power iteration to clear the
residual from chains. The remainder circulates in closed subgraphs and decays slowly but steadily,
so later sweeps cancel it with a linear combination of their iterates (reduced-rank extrapolation).
This takes a third as many iterations as power iteration alone.
"""

from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lexiloom.catalog import ENDPOINT_ID_COLUMNS
from lexiloom.execution.joins import LookupJoin, lookup, lookup_endpoints
from lexiloom.execution.snapshots import Snapshot, materialize, releasing_shuffles

DAMPING = 0.85
TOLERANCE = 1e-10

_PASSES_PER_SWEEP = 8
# Extrapolation can stall in theory, so fall back to power iteration, which always converges.
_EXTRAPOLATED_SWEEPS = range(3, 25)
_TERM_COLUMNS = ["residual", *(f"term_{i + 1}" for i in range(_PASSES_PER_SWEEP))]


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(node_id, score)`` for every node; the scores sum to 1.

    Weights must be positive. Each edge id counts once and parallel edge weights are summed.
    Self-loops and edges with an endpoint missing from ``nodes`` are ignored. ``tolerance`` bounds
    each node's residual relative to its score, so small scores are as accurate as large ones.
    """
    with releasing_shuffles(nodes.sparkSession):
        return _iterate_to_convergence(nodes, edges, damping, tolerance)


def _iterate_to_convergence(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    node_ids = nodes.select(col("node_id").alias("id"))
    arcs = materialize(_build_transitions(node_ids, edges, damping))
    convergence_metrics = {
        "error": expr("max(abs(residual) / greatest(x, 1))"),
        "mass": expr("sum(x + residual)"),
    }
    state = Snapshot(
        node_ids.selectExpr("id", "0D AS x", "1D AS residual"), **convergence_metrics
    )
    # Plan the join for the widest state; the initial state compresses too well to be representative.
    widest_state = nodes.sparkSession.range(state.rows).withColumns(
        dict.fromkeys(_TERM_COLUMNS, lit(0.0))
    )
    arc_join = LookupJoin(arcs, widest_state, "id")
    for sweep in count():
        if not state.rows or state.metrics["error"] <= tolerance:
            break
        if sweep in _EXTRAPOLATED_SWEEPS:
            terms = state.replace(
                _with_terms(arc_join, state.frame), **_inner_products()
            )
            state = terms.replace(
                _extrapolate(terms.frame, _extrapolation_weights(terms.metrics)),
                **convergence_metrics,
            )
        else:
            state = state.replace(
                _power_iteration_sweep(arc_join, state.frame), **convergence_metrics
            )
    score = expr("x + residual") / lit(state.metrics["mass"])
    return state.frame.select(col("id").alias("node_id"), score.alias("score"))


def _build_transitions(
    node_ids: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return arcs ``(id, target, share)``, plus a self-loop with a null share for each node.

    The self-loops carry each node's columns forward, so an iteration reads its input only once.
    """
    non_loop_edges = edges.filter("source_id != destination_id").select(
        "edge_id", *ENDPOINT_ID_COLUMNS, "weight"
    )
    valid_edges = lookup_endpoints(
        non_loop_edges, node_ids, "id", "left_semi"
    ).distinct()
    merged_edges = materialize(
        valid_edges.groupBy(*ENDPOINT_ID_COLUMNS).agg(F.sum("weight").alias("weight"))
    )
    out_weights = merged_edges.groupBy("source_id").agg(
        F.sum("weight").alias("leaving")
    )
    arcs = lookup(merged_edges, out_weights, "source_id").select(
        *ENDPOINT_ID_COLUMNS, col("weight") / col("leaving") * damping
    )
    return arcs.toDF("id", "target", "share").union(
        node_ids.selectExpr("id", "id", "NULL")
    )


def _propagate(
    arc_join: LookupJoin,
    state: DataFrame,
    input_col: str,
    output_col: str,
    passthrough: dict[str, str],
) -> DataFrame:
    """Propagate ``input_col`` along the edges, keeping each node's ``passthrough`` expressions."""
    passthrough_exprs = [
        f"max(if(share IS NULL, {value}, NULL)) AS {name}"
        for name, value in passthrough.items()
    ]
    inflow_expr = f"coalesce(sum(share * {input_col}), 0) AS {output_col}"
    by_target = arc_join.join(state).groupBy(col("target").alias("id"))
    return by_target.agg(*map(expr, [*passthrough_exprs, inflow_expr]))


def _power_iteration_sweep(arc_join: LookupJoin, state: DataFrame) -> DataFrame:
    for _ in range(_PASSES_PER_SWEEP):
        state = _propagate(
            arc_join, state, "residual", "residual", {"x": "x + residual"}
        )
    return state


def _with_terms(arc_join: LookupJoin, state: DataFrame) -> DataFrame:
    """Add a sweep's term columns, each computed by propagating the previous term one hop."""
    for previous_term, term in pairwise(_TERM_COLUMNS):
        passthrough = {column: column for column in state.columns if column != "id"}
        state = _propagate(arc_join, state, previous_term, term, passthrough)
    return state


def _inner_products() -> dict[str, Column]:
    """Return named aggregates for the pairwise inner products of the terms, scaled by node score."""
    scale = f"pow(greatest(x + {' + '.join(_TERM_COLUMNS)}, 1), 2)"
    return {
        f"{first}_{second}": expr(f"sum({first} * {second} / {scale})")
        for first, second in combinations_with_replacement(_TERM_COLUMNS, 2)
    }


def _extrapolation_weights(inner_products: dict[str, float]) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the norm of the terms' weighted sum."""
    gram = np.empty((len(_TERM_COLUMNS), len(_TERM_COLUMNS)))
    for (i, first), (j, second) in combinations_with_replacement(
        enumerate(_TERM_COLUMNS), 2
    ):
        gram[i, j] = gram[j, i] = inner_products[f"{first}_{second}"]
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(len(_TERM_COLUMNS))[-1]
    # Successive terms are nearly collinear; scaling and a small ridge term keep the system solvable.
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(_TERM_COLUMNS))
    weights = np.linalg.solve(cosines, norms[-1] / norms) * norms[-1] / norms
    return weights / weights.sum()


def _extrapolate(terms: DataFrame, weights: np.ndarray) -> DataFrame:
    """Update the estimate so that its residual is the weighted sum of the terms."""

    def weighted_sum(coefficients: np.ndarray) -> str:
        return " + ".join(
            f"{coefficient:.17e} * {term}"
            for coefficient, term in zip(coefficients, _TERM_COLUMNS)
        )

    update_weights = 1 - np.cumsum(weights)[:-1]
    return terms.selectExpr(
        "id",
        f"x + {weighted_sum(update_weights)} AS x",
        f"{weighted_sum(weights)} AS residual",
    )
