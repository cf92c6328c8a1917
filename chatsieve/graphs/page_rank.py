"""PageRank with a per-node relative error bound.

Up to a scale factor, the scores solve ``score = 1 + damping * inflow``; redistributing the scores
of dangling nodes uniformly changes only that factor. Any other vector solves the same equation
with a per-node source term in place of the 1, and scores are monotonic in those terms. So once
the terms agree within a relative tolerance, each score is within that tolerance of its exact value.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.graphs.algorithms import Adjacency
from chatsieve.plans.scratch import checkpoint_with_metrics

_STEPS_PER_CHECKPOINT = 7
_STEPS = range(_STEPS_PER_CHECKPOINT)
_SCORE_DELTAS = [f"(score_{step + 1} - score_{step})" for step in _STEPS]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each node's ``score`` and ``out_links`` from distinct ``node``-to-``other`` edges.

    Every few steps, iteration restarts from the combination of iterates with the smallest residual
    (reduced rank extrapolation), which roughly halves the passes over the edges. The extrapolation
    is used only if it improves on the last iterate, so it never slows convergence.
    """
    adjacency = Adjacency.of(edges)
    scores = nodes.join(adjacency.degrees.join_side, "node", "left").fillna(0)
    initial_score = F.lit(1 / (1 - damping))
    while True:
        scores = scores.select("node", "degree", initial_score.alias("score_0"))
        scores, weights = _run_power_iterations(scores, adjacency, damping)
        residual = _weighted_sum(weights, _SCORE_DELTAS)
        extrapolated_score = _weighted_sum(
            weights, [f"score_{step + 1}" for step in _STEPS]
        )
        min_source_term, max_source_term, total_score, improves_residual = scores.agg(
            F.min(1 - residual),
            F.max(1 - residual),
            F.sum(extrapolated_score),
            F.sum(F.abs(residual)) <= F.sum(F.abs(F.expr(_SCORE_DELTAS[-1]))),
        ).first()
        if total_score is None or max_source_term <= min_source_term * (1 + tolerance):
            return scores.select(
                "node", extrapolated_score / F.lit(total_score), "degree"
            ).toDF("node", "score", "out_links")
        initial_score = (
            extrapolated_score
            if improves_residual
            else F.col(f"score_{_STEPS_PER_CHECKPOINT}")
        )


def _run_power_iterations(
    scores: DataFrame, adjacency: Adjacency, damping: float
) -> tuple[DataFrame, np.ndarray]:
    """Add one score column per iteration and return the result with its extrapolation weights."""
    # Chunk 0 has no neighbours; its row preserves the node's own values through the aggregation.
    chunk = F.explode(F.sequence(F.lit(0), adjacency.chunk_count())).alias("chunk")
    for step in _STEPS:
        passthrough_exprs = [
            f"max(if(chunk = 0, {name}, NULL)) AS {name}" for name in scores.columns[1:]
        ]
        inflow = F.expr(f"sum(if(chunk = 0, 0, score_{step} / degree))")
        scores = (
            scores.select("*", chunk)
            .join(adjacency.chunks.join_side, ["node", "chunk"], "left")
            .selectExpr("*", "explode_outer(neighbours) AS neighbour")
            .groupBy(F.coalesce("neighbour", "node").alias("node"))
            .agg(
                *map(F.expr, passthrough_exprs),
                (1 + damping * inflow).alias(f"score_{step + 1}"),
            )
        )
    # Normalize by score so that a few hubs do not dominate the extrapolation weights.
    inner_products = {
        f"product_{i}_{j}": F.expr(
            f"sum({_SCORE_DELTAS[i]} * {_SCORE_DELTAS[j]} / greatest(score_1, 1))"
        )
        for i, j in combinations_with_replacement(_STEPS, 2)
    }
    scores, metrics = checkpoint_with_metrics(scores, **inner_products)
    gram = [
        [metrics[f"product_{min(i, j)}_{max(i, j)}"] or 0.0 for j in _STEPS]
        for i in _STEPS
    ]
    return scores, _solve_extrapolation_weights(np.array(gram))


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize a quadratic form, which may be singular or zero."""
    ridge = 1e-13 * (np.trace(gram) or 1.0) * np.eye(len(gram))
    weights = np.linalg.solve(gram + ridge, np.ones(len(gram)))
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: list[str]) -> Column:
    return sum(
        float(weight) * F.expr(term)
        for weight, term in zip(weights, terms, strict=True)
    )
