"""Generate pairs of members within each group, for reports that output one row per pair.

The cost is quadratic in group size because the output is. Code that only needs connectivity should
use the (group, member) rows instead, as the graph operators do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.settings import TILE_MEMBERS


def generate_member_pairs(
    members: DataFrame, keys: Sequence[str], member_col: str, size: str
) -> DataFrame:
    """Return one row per group and member pair, with ``<member_col>_a`` < ``<member_col>_b``.

    ``members`` has one row per group and member, with the group's member count in column ``size``;
    its other columns are preserved. Large groups are split into tiles, and each pair of tiles has
    its own join key, so a task produces at most about ``TILE_MEMBERS`` squared pairs per key.
    """
    tile_size = TILE_MEMBERS.get(members.sparkSession)
    tiled = members.withColumn(
        "_tiles", F.expr(f"ceil({size} / {tile_size})")
    ).selectExpr(
        *members.columns,
        f"pmod(xxhash64({member_col}), _tiles) AS _own",
        "explode(sequence(0, _tiles - 1)) AS _other",
    )
    left = tiled.withColumnRenamed(member_col, f"{member_col}_a")
    right = tiled.selectExpr(
        *keys, f"{member_col} AS {member_col}_b", "_other AS _own", "_own AS _other"
    )
    return (
        # Use a sort-merge join: a broadcast join would generate all of a group's pairs in one task.
        left.join(right.hint("merge"), [*keys, "_own", "_other"])
        .filter(f"{member_col}_a < {member_col}_b")
        .drop("_own", "_other")
    )
