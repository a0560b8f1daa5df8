"""Replay a stored table through a streaming job, for a backfill or a test run on a closed case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.sources.folders import get_folder_size
from threadtrace.sources.workspace import scratch, create_temp_folder
from threadtrace.streaming.base import StreamJob

_MIN_PARTITION_BYTES = 2 << 20
_MAX_PARTITION_BYTES = 128 << 20


def replay(job: StreamJob, df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Feed all rows of ``df`` to the job, unchanged, in unordered batches and return its result.

    The job stops after each batch and resumes from its checkpoint, as a scheduled job would.
    """
    spark, partitions = job.spark, None
    batch_col = F.pmod(F.xxhash64(*df.columns), num_batches)
    with scratch(spark):
        landing_dir = create_temp_folder(spark, "landing")
        for batch_index in range(num_batches):
            df.filter(batch_col == batch_index).write.mode("append").parquet(
                landing_dir
            )
            partitions = partitions or _estimate_state_partitions(
                spark, num_batches * get_folder_size(spark, landing_dir)
            )
            job.catch_up(landing_dir, partitions)
    return job.result()


def _estimate_state_partitions(spark: SparkSession, total_bytes: int) -> int:
    """Estimate the state partition count the way AQE sizes a shuffle, as AQE cannot size state."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_PARTITION_BYTES
    )
    return max(2, parallelism, total_bytes // _MAX_PARTITION_BYTES)
