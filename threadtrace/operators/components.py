"""Connected components by iterative graph contraction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.arrow_batches import local_roots
from threadtrace.settings import EDGES_IN_MEMORY
from threadtrace.sources.workspace import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component``.

    In each pass, every task finds local roots for its chunk of the edges. A node with several roots
    links them, and those links form the contracted graph for the next pass. Roots are chosen by a
    hash reseeded on each pass, so even a path graph shrinks by a constant factor: the number of
    passes is logarithmic in a component's size, regardless of its diameter.
    The label is an arbitrary member of the component.
    """
    with scratch(edges.sparkSession) as workspace:
        labels_by_pass: list[DataFrame] = []
        edges = materialize(edges)
        while (edge_count := edges.count()) or not labels_by_pass:
            roots = materialize(_shrink(edges, edge_count, seed=len(labels_by_pass)))
            labels_by_pass.append(roots.selectExpr("node", "roots[0] AS component"))
            edges = roots.selectExpr("roots[0] AS a", "explode(roots) AS b").filter(
                "a != b"
            )

        labels = labels_by_pass.pop()
        for previous_labels in reversed(labels_by_pass):
            mapping = labels.selectExpr("node AS component", "component AS merged_into")
            labels = materialize(
                previous_labels.join(mapping, "component", "left").selectExpr(
                    "node", "coalesce(merged_into, component) AS component"
                )
            )
        return workspace.keep(labels)


def _shrink(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return each node with its local ``roots``, at most one per chunk of edges."""
    chunk_size = EDGES_IN_MEMORY.get(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        # Rebalancing co-locates a node's edges, but splits high-degree nodes across tasks.
        edges.hint("rebalance", "a")
        # Fuller chunks reduce the number of passes.
        .coalesce(edge_count // chunk_size + 1)
        # A total order ensures that a retried task produces the same chunks and roots.
        .sortWithinPartitions("a", "b")
        .selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS a_priority",
            f"xxhash64({seed}, b) AS b_priority",
        )
        .mapInArrow(
            partial(local_roots, max_edges=chunk_size),
            f"node {node_type}, root {node_type}",
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )
