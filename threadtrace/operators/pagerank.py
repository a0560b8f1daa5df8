"""Weighted PageRank by power iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.settings import SLICE_ROWS
from threadtrace.sources.workspace import materialize, release, scratch

# Under-relaxation factor: applying only this fraction of each update stops scores from oscillating
# between two mutually linked nodes without changing the fixed point.
_STEP_SIZE = 0.9
_STEPS_PER_CHECK = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute each ``node``'s ``rank`` from edges (``source``, ``target``, ``weight``).

    Ranks sum to 1. Teleportation is uniform, and dangling nodes always teleport. They need no
    special handling: dropping their mass and normalizing at the end gives the same ranks. Iteration
    stops when every score is estimated to be within the relative ``tolerance`` of its limit.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    with scratch(edges.sparkSession) as workspace:
        transitions = workspace.keep(
            _build_transitions(nodes, materialize(edges), damping)
        )
    scores = transitions.filter("parts IS NOT NULL").selectExpr(
        "node", "1D AS score", "parts"
    )
    step_fn = _step if transitions.filter("parts > 1").isEmpty() else _step_with_salting
    # The error shrinks by at least this factor between convergence checks.
    decay = (1 - _STEP_SIZE * (1 - damping)) ** _STEPS_PER_CHECK
    exceeds_tolerance = (
        f"abs(score - previous) * {decay / (1 - decay)}D > score * {tolerance}D"
    )

    converged = False
    while not converged:
        checkpoint = scores
        # Iterations between checks share one query plan, so the edges are shuffled only once.
        for _ in range(_STEPS_PER_CHECK):
            scores = step_fn(scores, transitions, damping)
        scores = materialize(scores)
        previous_scores = checkpoint.selectExpr("node", "score AS previous")
        converged = (
            scores.join(previous_scores, "node").filter(exceeds_tolerance).isEmpty()
        )
        release(checkpoint)
    release(transitions)
    total_score = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("node", (F.col("score") / total_score).alias("rank"))


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of a node's score passed to itself and each target per iteration.

    The edges of a high-degree node are salted across several ``part`` values. The self-transition
    added for each node stores its number of salt buckets in ``parts``.
    """
    bucket_size = SLICE_ROWS.get(edges.sparkSession)
    outgoing_totals = materialize(
        edges.selectExpr("source AS node", "weight")
        .unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            F.expr(f"count(weight) div {bucket_size} + 1 AS parts"),
        )
    )
    edge_transitions = edges.join(outgoing_totals, F.expr("source = node")).selectExpr(
        "node",
        "pmod(xxhash64(target), parts) AS part",
        "target",
        f"{_STEP_SIZE * damping}D * weight / total AS share",
    )
    self_transitions = outgoing_totals.selectExpr(
        "node", "0L AS part", "node AS target", f"{1 - _STEP_SIZE}D AS share", "parts"
    )
    return self_transitions.unionByName(edge_transitions, allowMissingColumns=True)


def _next_score(damping: float) -> Column:
    return F.expr(f"{_STEP_SIZE * (1 - damping)}D + sum(share * score) AS score")


def _step(scores: DataFrame, moves: DataFrame, damping: float) -> DataFrame:
    return (
        moves.join(scores, "node")
        .groupBy(F.expr("target AS node"))
        .agg(_next_score(damping))
    )


def _step_with_salting(
    scores: DataFrame, moves: DataFrame, damping: float
) -> DataFrame:
    """Like ``_step``, but replicate each score per salt bucket, at the cost of an extra shuffle."""
    salted_scores = scores.selectExpr(
        "node", "score", "explode(sequence(0, parts - 1)) AS part"
    )
    return (
        moves.join(salted_scores, ["node", "part"])
        .groupBy(F.expr("target AS node"))
        .agg(_next_score(damping), F.expr("max(parts) AS parts"))
    )
