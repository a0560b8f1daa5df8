"""Detect skewed groups and split them into slices small enough for one task.

``Window.partitionBy(key)`` sends a whole group to one task, and a single export, conversation or
sender may account for a third of all rows. These functions first count the rows per group, a short
job that reads only the key columns. They return ``None`` if there is no skew. Otherwise only the
skewed groups are split, so the overhead is proportional to the actual skew.

A group is skewed if it has more than ``LARGE_GROUP_ROWS`` rows and is among the ``MOST_GROUPS``
largest. A group beyond that cap holds less than ``1 / MOST_GROUPS`` of the table, which is
negligible. The list of skewed groups is therefore always short enough to inline in the query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.settings import LARGE_GROUP_ROWS, SLICE_ROWS
from threadtrace.sources.workspace import materialize

SLICE_COLUMN = "_slice"

MOST_GROUPS = 1 << 14
# Approximate cap on the slice count across all groups. Slices grow beyond ``SLICE_ROWS`` to fit it.
MOST_SLICES = 1 << 15

_SAMPLES_PER_SLICE = 16
_HASH_SLICES = 8192
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class SliceSpec:
    """How to split skewed groups: ``large`` matches their rows, and ``number`` is a row's slice.

    ``numbers`` is the array of all slices in a row's group, if it can be derived from the keys.
    """

    large: Column
    number: Column
    numbers: Column | None = None

    def assign(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            SLICE_COLUMN, F.when(self.large, self.number).otherwise(0)
        )


def partition_keys(keys: Sequence[str], slices: SliceSpec | None) -> list[str]:
    """Return the columns to partition by so that no task receives an entire skewed group."""
    return [*keys, SLICE_COLUMN] if slices else list(keys)


def join_sliced(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    slices: SliceSpec | None,
    how: str,
) -> DataFrame:
    """Join ``rows`` to a table with one row per group, replicating that row for each slice."""
    if slices is None:
        return rows.join(per_group, list(keys), how)
    rows = slices.assign(rows)
    if slices.numbers is None:
        per_slice = (
            rows.select(*keys, SLICE_COLUMN).distinct().join(per_group, list(keys))
        )
    else:
        slice_numbers = F.when(slices.large, slices.numbers).otherwise(F.lit([0]))
        per_slice = per_group.withColumn(SLICE_COLUMN, F.explode(slice_numbers))
    return rows.join(per_slice, [*keys, SLICE_COLUMN], how).drop(SLICE_COLUMN)


@dataclass(frozen=True)
class SkewedGroups:
    """Skewed groups: the predicate ``test`` matches their rows; ``size`` is their total size."""

    test: Column
    size: int

    @classmethod
    def among(
        cls, groups: DataFrame, keys: Sequence[str], size: str
    ) -> SkewedGroups | None:
        """Return the largest ``groups`` by the column ``size``, or ``None`` if there are none.

        The predicate lists the values of the first key so that it can be pushed down to the scan.
        """
        sorted_groups = groups.orderBy(F.desc(size)).select(
            keys[0], F.xxhash64(*keys), size
        )
        if not (top_groups := sorted_groups.take(MOST_GROUPS)):
            return None
        first_key_values, key_hashes, sizes = zip(*top_groups)
        first_key = F.col(keys[0])
        predicate = first_key.isNotNull() & first_key.isin(
            sorted(set(first_key_values) - {None})
        )
        if None in first_key_values:
            predicate |= first_key.isNull()
        if len(keys) > 1:
            predicate &= F.xxhash64(*keys).isin(*key_hashes)
        return cls(predicate, sum(sizes))

    @classmethod
    def counted_in(cls, rows: DataFrame, keys: Sequence[str]) -> SkewedGroups | None:
        threshold = LARGE_GROUP_ROWS.get(rows.sparkSession)
        return cls.among(
            rows.groupBy(*keys).count().filter(f"count > {threshold}"), keys, "count"
        )


def detect_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches skewed groups, or ``None`` if there are none.

    ``rows`` may be any table whose groups are at least as large as those to be processed. Pass the
    stored table instead of a derived one to avoid running the transformations twice.
    """
    skewed_groups = SkewedGroups.counted_in(rows, keys)
    return skewed_groups.test if skewed_groups else None


def slice_by_quantiles(
    rows: DataFrame, keys: Sequence[str], number: str
) -> SliceSpec | None:
    """Split skewed groups into roughly equal-sized slices by the integer column ``number``.

    Works for any distribution, with boundaries taken from a sample of bounded size. Rows with the
    same value share a slice, and nulls are treated as the maximum value.
    """
    if not (skewed_groups := SkewedGroups.counted_in(rows, keys)):
        return None
    rows_per_slice = max(
        SLICE_ROWS.get(rows.sparkSession), skewed_groups.size // MOST_SLICES
    )
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    key_hash = F.xxhash64(*keys)
    value = F.coalesce(F.col(number).cast("long"), F.lit(_HIGHEST))
    sample = (
        rows.filter(skewed_groups.test)
        .sample(stride / rows_per_slice, seed=0)
        .select(key_hash, value)
    )
    boundaries = _choose_boundaries(
        *(column.to_numpy() for column in sample.toArrow().columns), stride
    )
    first_slice, row_slice, last_slice = (
        _find_slice_index(boundaries, key_hash, target)
        for target in (F.lit(_LOWEST), value, F.lit(_HIGHEST))
    )
    return SliceSpec(skewed_groups.test, row_slice, F.sequence(first_slice, last_slice))


def _choose_boundaries(
    key_hashes: np.ndarray, values: np.ndarray, stride: int
) -> np.ndarray:
    """Select every ``stride``-th sorted (key hash, value) pair as the lower bound of a slice."""
    sorted_pairs = np.column_stack([key_hashes, values])[
        np.lexsort([values, key_hashes])
    ]
    return np.unique(
        np.vstack([[_LOWEST, _LOWEST], sorted_pairs[stride::stride]]), axis=0
    )


def _find_slice_index(
    boundaries: np.ndarray, key_hash: Column, value: Column
) -> Column:
    """Binary search for the index of the last boundary at or below ``(key_hash, value)``."""
    # Encode each array as one string, because Spark is slow with thousands of separate literals.
    boundary_hashes, boundary_values = (
        F.split(F.lit(",".join(map(str, column))), ",").cast("array<long>")
        for column in boundaries.T
    )

    def advance_index(index: Column, step: Column) -> Column:
        next_hash = F.get(boundary_hashes, index + step)
        next_value = F.get(boundary_values, index + step)
        can_advance = (next_hash < key_hash) | (
            (next_hash == key_hash) & (next_value <= value)
        )
        return F.when(can_advance, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance_index)


def slice_by_hash(
    rows: DataFrame, keys: Sequence[str], *salt_cols: str
) -> SliceSpec | None:
    """Salt skewed groups by hashing ``salt_cols``, for order-independent operations."""
    return salt_skewed_groups(detect_skewed_groups(rows, keys), *salt_cols)


def salt_skewed_groups(large: Column | None, *salt_cols: str) -> SliceSpec | None:
    """Like ``slice_by_hash``, but for groups already found by ``detect_skewed_groups``."""
    if large is None:
        return None
    return SliceSpec(large, F.pmod(F.xxhash64(*salt_cols), _HASH_SLICES))


def slice_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, SliceSpec | None]:
    """Range-partition skewed groups by any sort order, regardless of distribution or ties.

    Range boundaries come from a sample, so the partitioned rows are materialized to keep their
    slices stable. Callers must use the returned DataFrame in place of ``rows``. If given,
    ``sized_by`` is the table passed to ``detect_skewed_groups``.
    """
    is_skewed = detect_skewed_groups(rows if sized_by is None else sized_by, keys)
    if is_skewed is None:
        return rows, None
    range_partitioned = (
        rows.filter(is_skewed)
        # The source partition ID breaks ties, even between exact duplicates.
        .withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*map(F.asc_nulls_last, [*keys, *order, "_range"]))
        .withColumn("_range", F.spark_partition_id())
    )
    rows = materialize(range_partitioned).unionByName(
        rows.filter(~is_skewed), allowMissingColumns=True
    )
    return rows, SliceSpec(is_skewed, F.col("_range"))
