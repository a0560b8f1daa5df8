"""Assign global row numbers without moving all data to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.sources.workspace import materialize


def with_position(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``position``, a 1-based row number by ``order_by``. Tied rows get consecutive positions.

    Rows are range-partitioned and materialized, because partition boundaries are sampled and must
    not change afterwards. Only one summary row per partition is collected to the driver.
    """
    partitioned = materialize(
        # Salt with the source partition ID so that even many exact duplicates can be split.
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order_by, "_range")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    start_positions = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_id), start in zip(partition_stats, start_positions):
        offsets[partition_id] = start - first_id
    position = F.expr(
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.select(position.alias("position"), *df.columns)
