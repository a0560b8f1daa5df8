"""Window aggregates over groups of any size.

Small groups use a regular window. For skewed groups, each slice is reduced to a partial aggregate,
and a prefix scan over those few rows gives each slice its starting offset. The data rows are
shuffled once, by group and slice, with no joins or broadcasts.

Any running value can be expressed with ``sum``, ``min`` or ``max``: a row number is a sum of ones,
and the previous row is the ``max`` of a struct that starts with the sort columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.operators.slices import SLICE_COLUMN, SliceSpec, partition_keys
from threadtrace.settings import TASK_ROWS

_IS_DATA = "_is_data"

AggregateFunction = Callable[[Column | str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over preceding or following rows; null if there are none."""

    combine: AggregateFunction
    value: str
    backward: bool = False
    inclusive: bool = False


def before(combine: AggregateFunction, value: str) -> RunningAggregate:
    """Aggregate over the preceding rows in the group."""
    return RunningAggregate(combine, value)


def cumulative(combine: AggregateFunction, value: str) -> RunningAggregate:
    """Aggregate over the preceding rows in the group and the current row."""
    return RunningAggregate(combine, value, inclusive=True)


def after(combine: AggregateFunction, value: str) -> RunningAggregate:
    """Aggregate over the following rows in the group."""
    return RunningAggregate(combine, value, backward=True)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: SliceSpec | None,
    *,
    in_key_order: bool = False,
    row_count: int = 0,
    **totals: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate in ``totals``, grouped by ``keys`` and sorted by ``order``.

    Nulls sort last, and slice numbers must be non-decreasing in that order. The result is
    partitioned by ``partition_keys``, so downstream operations on those columns need no shuffle.
    With ``in_key_order`` it is range-partitioned, so sorting within partitions gives a global sort.

    Spark sizes tasks by compressed bytes, which can leave a task millions of narrow rows to sort.
    Pass the input's ``row_count`` to target about ``TASK_ROWS`` rows per task instead. This only
    applies if the resulting partition count exceeds the default parallelism.
    """
    spark = rows.sparkSession
    num_partitions = -(-row_count // TASK_ROWS.get(spark))
    partition_args = (
        [num_partitions]
        if num_partitions > spark.sparkContext.defaultParallelism
        else []
    )

    def apply_partitioning(df: DataFrame) -> DataFrame:
        if in_key_order:
            return df.repartitionByRange(
                *partition_args, *map(F.asc_nulls_last, partition_keys(keys, slices))
            )
        return (
            df.repartition(*partition_args, *partition_keys(keys, slices))
            if partition_args
            else df
        )

    agg_inputs = rows.withColumns(
        {name: F.expr(agg.value) for name, agg in totals.items()}
    )
    if slices is None:
        return apply_partitioning(agg_inputs).withColumns(
            _build_window_exprs(totals, keys, order)
        )

    agg_inputs = slices.assign(agg_inputs)
    offset_aggs = {
        name: RunningAggregate(agg.combine, name, agg.backward)
        for name, agg in totals.items()
    }
    slice_offsets = (
        agg_inputs.filter(slices.large)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(agg.combine(name).alias(name) for name, agg in totals.items()))
        .withColumns(_build_window_exprs(offset_aggs, keys, [SLICE_COLUMN]))
    )
    return (
        apply_partitioning(_union_slice_offsets(agg_inputs, slice_offsets))
        .withColumns(
            _build_window_exprs(totals, [*keys, SLICE_COLUMN], order, first=[_IS_DATA])
        )
        .filter(_IS_DATA)
        .drop(_IS_DATA)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    slices: SliceSpec | None,
    **totals: tuple[AggregateFunction, str],
) -> DataFrame:
    """Add group-level aggregates to every row, each given as ``(combine, SQL expression)``."""
    group_window = Window.partitionBy(*keys)
    agg_exprs = {
        name: combine(F.expr(value)) for name, (combine, value) in totals.items()
    }
    if slices is None:
        return rows.withColumns(
            {name: agg.over(group_window) for name, agg in agg_exprs.items()}
        )

    rows = slices.assign(rows)
    group_exprs = [
        combine(name).over(group_window).alias(name)
        for name, (combine, _) in totals.items()
    ]
    group_totals = (
        rows.filter(slices.large)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(agg.alias(name) for name, agg in agg_exprs.items()))
        .select(*keys, SLICE_COLUMN, F.struct(*group_exprs).alias("_whole"))
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    precomputed = F.max("_whole").over(slice_window)
    final_exprs = {
        name: F.coalesce(precomputed[name], agg_exprs[name].over(slice_window))
        for name in totals
    }
    return (
        _union_slice_offsets(rows, group_totals)
        .withColumns(final_exprs)
        .filter(_IS_DATA)
        .drop(_IS_DATA, SLICE_COLUMN, "_whole")
    )


def _union_slice_offsets(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    return rows.withColumn(_IS_DATA, F.lit(True)).unionByName(
        offsets.withColumn(_IS_DATA, F.lit(False)), allowMissingColumns=True
    )


def _build_window_exprs(
    totals: dict[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
) -> dict[str, Column]:
    """Build window expressions for ``totals``. The ``first`` columns always lead, ascending."""
    group_window = Window.partitionBy(*keys)
    window_exprs = {}
    for name, agg in totals.items():
        # Reverse the sort to look ahead: Spark takes quadratic time on UNBOUNDED FOLLOWING frames.
        direction = F.desc_nulls_first if agg.backward else F.asc_nulls_last
        frame = group_window.orderBy(*first, *map(direction, order)).rowsBetween(
            Window.unboundedPreceding, 0 if agg.inclusive else -1
        )
        window_exprs[name] = agg.combine(name).over(frame)
    return window_exprs
