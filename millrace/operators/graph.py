"""Graph algorithms implemented as iterative joins.

``nodes`` has one row per ``node``. ``edges`` has one row per ``source`` and ``target`` node pair, with a positive
``weight``. Each node also gets a self-loop that carries its state forward, so an iteration reads its input once and
costs one shuffle. State is checkpointed every few iterations to keep plans short and executor loss cheap.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from millrace.sources.workspace import checkpoint

HOPS_PER_CHECKPOINT = 4
STEPS_PER_CHECKPOINT = 12

_LAST_ITERATE = np.eye(STEPS_PER_CHECKPOINT)[-1]


def shortest_paths(
    nodes: DataFrame, edges: DataFrame, start_nodes: DataFrame
) -> DataFrame:
    """Run a breadth-first search from ``start_nodes`` with no depth limit.

    Returns ``node, hops, via`` for all nodes, where ``via`` is the smallest predecessor on a shortest path. Both
    ``hops`` and ``via`` are null for unreachable nodes.
    """
    self_loops = nodes.selectExpr("node", "node AS target", "0 AS length")
    edges_with_loops = checkpoint(
        edges.selectExpr("source AS node", "target", "1 AS length").union(self_loops)
    )
    shortest_path = expr(
        "min(struct(hops + length AS hops, if(length = 0, via, node) AS via))"
    ).alias("path")
    no_predecessor = lit(None).cast(nodes.schema["node"].dataType)
    visited_df = start_nodes.select(
        "node", lit(0).alias("hops"), no_predecessor.alias("via")
    )
    for depth in count(HOPS_PER_CHECKPOINT, HOPS_PER_CHECKPOINT):
        for _ in range(HOPS_PER_CHECKPOINT):
            visited_df = (
                _send_messages(visited_df, edges_with_loops)
                .agg(shortest_path)
                .select("node", "path.*")
            )
        visited_df = checkpoint(visited_df)
        if visited_df.filter(col("hops") == depth).isEmpty():
            return nodes.join(visited_df, "node", "left")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank as ``node, score``. Scores sum to 1 and are converged to within ``tolerance``.

    Solves ``visits = 1 + damping * inflow(visits)`` and normalises at the end. This is equivalent to redistributing
    the mass of dangling nodes across all nodes at every iteration, but avoids a global sum per iteration.

    Each iteration is a shuffle, and plain iteration needs well over a hundred. Each batch of iterations therefore
    ends with reduced rank extrapolation (Sidi, 2008), which combines the iterates to minimise the residual.
    """
    transitions_df = _transition_probabilities(nodes, edges, damping)
    state_df = nodes.select("node", lit(1.0).alias("visits"))
    while True:
        history_df = checkpoint(_run_iterations(state_df, transitions_df))
        # Keep the last iterate as a candidate, so convergence is never slower than plain iteration.
        estimates = [
            _extrapolate(_extrapolation_weights(history_df)),
            _extrapolate(_LAST_ITERATE),
        ]
        stats = history_df.agg(
            *(_convergence_stats(visits, residual) for visits, residual in estimates)
        ).first()
        best_stats, (visits, _) = min(
            zip(stats, estimates), key=lambda pair: pair[0].total_change or 0
        )
        if (best_stats.relative_change or 0) <= tolerance:
            return history_df.select(
                "node", (visits / best_stats.total_visits).alias("score")
            )
        state_df = history_df.select("node", visits.alias("visits"))


def _send_messages(state_df: DataFrame, edges: DataFrame) -> GroupedData:
    """Join node state to outgoing edges and group by target. The next join reuses this partitioning."""
    return (
        state_df.hint("shuffle_hash")
        .join(edges, "node")
        .groupBy(col("target").alias("node"))
    )


def _transition_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges with their damped transition probability in ``chance``, plus self-loops where it is null."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    probability = (damping * col("weight") / col("out_weight")).alias("chance")
    transitions_df = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", probability
    )
    return checkpoint(
        transitions_df.unionByName(
            nodes.selectExpr("node", "node AS target"), allowMissingColumns=True
        )
    )


def _run_iterations(state_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Run a batch of iterations, returning ``visits`` as an array of the initial value followed by each iterate."""
    prev_visits = any_value(
        when(col("chance").isNull(), col("visits")), ignoreNulls=True
    )
    inflow = F.sum(element_at("visits", -1) * coalesce("chance", lit(0)))
    history_df = state_df.withColumn("visits", array("visits"))
    for _ in range(STEPS_PER_CHECKPOINT):
        history_df = _send_messages(history_df, transitions_df).agg(
            array_append(prev_visits, 1 + inflow).alias("visits")
        )
    return history_df


def _step_delta_sql(step: int) -> str:
    return f"(visits[{step + 1}] - visits[{step}])"


def _extrapolation_weights(history_df: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the squared norm of the combined step deltas."""
    row_idx, col_idx = np.triu_indices(STEPS_PER_CHECKPOINT)
    dot_exprs = [
        f"coalesce(sum({_step_delta_sql(i)} * {_step_delta_sql(j)}), 0)"
        for i, j in zip(row_idx, col_idx)
    ]
    gram_matrix = np.empty((STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT))
    gram_matrix[row_idx, col_idx] = gram_matrix[col_idx, row_idx] = (
        history_df.selectExpr(*dot_exprs).first()
    )
    norms = np.sqrt(gram_matrix.diagonal())
    if not norms.all():
        return _LAST_ITERATE
    # Later deltas are nearly collinear, so the system is scaled and slightly regularised.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(
        STEPS_PER_CHECKPOINT
    )
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _extrapolate(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the estimate and its residual, as weighted sums of the iterates and of their deltas."""
    weight_literals = [f"{weight!r}D" for weight in weights.tolist()]
    visits_sql = " + ".join(
        f"{literal} * visits[{step + 1}]"
        for step, literal in enumerate(weight_literals)
    )
    residual_sql = " + ".join(
        f"{literal} * {_step_delta_sql(step)}"
        for step, literal in enumerate(weight_literals)
    )
    return expr(visits_sql), expr(residual_sql)


def _convergence_stats(visits: Column, residual: Column) -> Column:
    """Build an aggregate of an estimate's total absolute residual, maximum relative residual and total visits."""
    return struct(
        F.sum(F.abs(residual)).alias("total_change"),
        F.max(F.abs(residual) / greatest(visits, lit(1))).alias("relative_change"),
        F.sum(visits).alias("total_visits"),
    )
