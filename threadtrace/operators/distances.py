"""Breadth-first search over the members of overlapping groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.sources.workspace import materialize


def nearest_origin(
    memberships: DataFrame, keys: Sequence[str], origins: DataFrame
) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable ``member``.

    Members of the same group (``keys``) are one hop apart; ties are broken by the smallest origin.
    The search alternates between members and groups, which avoids generating member pairs.
    ``memberships`` is read twice per hop and should be materialized.
    """
    frontier = materialize(
        origins.selectExpr("member", "0L AS hops", "member AS origin")
    )
    levels = [frontier]
    while not frontier.isEmpty():
        min_origin = F.min("origin").alias("origin")
        groups = memberships.join(frontier, "member").groupBy(*keys).agg(min_origin)
        # Any already visited neighbour of the frontier is in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        frontier = materialize(
            memberships.join(groups, list(keys))
            .groupBy("member")
            .agg(min_origin)
            .join(visited, "member", "left_anti")
            .selectExpr("member", f"{len(levels)}L AS hops", "origin")
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)
