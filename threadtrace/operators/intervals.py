"""Match points to overlapping ranges with a segment tree, without generating (point, range) pairs.

Positions are 1-based. A *node* (``level``, ``node``) covers the positions that equal ``node`` when
shifted right by ``level``. A range is the disjoint union of a logarithmic number of nodes, and a
position belongs to one node per level. They share exactly one node if the range contains the
position, and none otherwise. Aggregating per node and equi-joining on it therefore replaces a range
join, at a cost that does not depend on how much the ranges overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

NODE_KEY = ["level", "node"]


def _explode_levels_sql(position_col: str) -> str:
    return f"explode(sequence(0, length(bin({position_col})) - 1)) AS level"


def explode_ancestor_nodes(df: DataFrame, position_col: str) -> DataFrame:
    """Explode each row into one row per node that contains its position."""
    return df.selectExpr("*", _explode_levels_sql(position_col)).selectExpr(
        "*", f"shiftright({position_col}, level) AS node"
    )


def explode_covering_nodes(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row into the nodes covering its half-open range [``start_col``, ``end_col``)."""
    # A node is needed only if its sibling is outside the range, so only boundary nodes qualify.
    boundary_nodes = (
        "array(if(_low & 1 = 1, _low, NULL), if(_high & 1 = 1, _high - 1, NULL))"
    )
    return (
        df.selectExpr("*", _explode_levels_sql(end_col))
        .selectExpr(
            "*",
            f"shiftright({start_col} - 1, level) + 1 AS _low",
            f"shiftright({end_col}, level) AS _high",
        )
        .filter("_low < _high")
        .selectExpr(*df.columns, "level", f"explode({boundary_nodes}) AS node")
        .filter("node IS NOT NULL")
    )
