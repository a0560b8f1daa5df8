"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.operators.running import after, cumulative, with_running
from threadtrace.operators.slices import slice_by_range
from threadtrace.sources.workspace import materialize


def rank_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its ``frequency`` and ``last_rank``.

    Nulls keep their row and frequency but are not ranked. ``value_count`` is the number of non-null
    values in the group. Aggregate the result by ``keys`` with ``value_at_rank``.
    """
    histogram = rows.groupBy(*keys, value_col).agg(
        F.count("*").alias("frequency"), F.count(value_col).alias("_ranks")
    )
    histogram, slices = slice_by_range(materialize(histogram), keys, [value_col])
    return with_running(
        histogram,
        keys,
        [value_col],
        slices,
        last_rank=cumulative(F.sum, "_ranks"),
        _larger=after(F.sum, "_ranks"),
    ).selectExpr(
        *keys,
        value_col,
        "frequency",
        "last_rank",
        "last_rank + coalesce(_larger, 0) AS value_count",
    )


def value_at_rank(value_col: str, rank_expr: str) -> Column:
    """Aggregate ``rank_values`` output to the value at ``rank_expr``, a 1-based SQL expression."""
    return F.expr(f"min(if(last_rank >= {rank_expr}, {value_col}, NULL))")
