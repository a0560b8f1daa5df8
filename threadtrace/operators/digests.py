"""Compute SHA-256 digests of values that may be too large for one row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.arrow_batches import digest_fragments


def sha256_of_parts(
    parts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    is_whole: Column,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the totals of ``summed`` and the ``sha256`` of the concatenated ``part``s per key.

    Rows matching ``is_whole`` are hashed without a shuffle. SHA-256 digests cannot be merged, so
    the rest are sorted by ``order_by`` and streamed through one digest per key in constant memory.
    """
    single_part_digests = parts.filter(is_whole).select(
        *keys, *summed, F.sha2("part", 256).alias("sha256")
    )
    return single_part_digests.union(
        parts.filter(~is_whole)
        .repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .select(*keys, *summed, "part")
        .mapInArrow(
            partial(digest_fragments, key_count=len(keys)), single_part_digests.schema
        )
    )
