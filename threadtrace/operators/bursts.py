"""Detect message bursts using gap-based sessionization.

Messages are pre-aggregated into time buckets as wide as the gap threshold. Gaps within a bucket
never exceed the threshold, so only the gaps between buckets need checking. This also handles ties:
a million messages that share their block's timestamp collapse to one row before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.messages import HAS_TIME, count_deleted
from threadtrace.functions.times import seconds_between, time_bucket
from threadtrace.operators.running import before, cumulative, with_running
from threadtrace.operators.slices import SliceSpec, slice_by_quantiles

IS_BURST = "total_messages >= 2"


def validate_threshold(gap_seconds: int) -> None:
    if gap_seconds < 0 or gap_seconds != int(gap_seconds):
        raise ValueError(
            f"A burst threshold is a whole number of seconds from 0, not {gap_seconds}"
        )


def time_bucket_id(gap_seconds: int) -> Column:
    """Return the bucket ID of a message's timestamp for a threshold of ``gap_seconds``."""
    validate_threshold(gap_seconds)
    return time_bucket(F.col("conversation_datetime"), int(gap_seconds)).alias("bucket")


def aggregate_time_buckets(
    messages: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate timestamped messages to one row per key and bucket. Supports streaming input."""
    return (
        messages.filter(HAS_TIME)
        .groupBy(*keys, time_bucket_id(gap_seconds))
        .agg(*bucket_aggregates(), count_deleted().alias("deleted_count"))
    )


def bucket_aggregates() -> list[Column]:
    return [
        F.min("conversation_datetime").alias("first_time"),
        F.max("conversation_datetime").alias("last_time"),
        F.count("conversation_datetime").alias("timed_count"),
    ]


def plan_bucket_slices(
    messages: DataFrame, keys: Sequence[str], gap_seconds: int
) -> SliceSpec | None:
    """Plan quantile slices over the buckets of skewed keys; busier periods get shorter slices."""
    return slice_by_quantiles(
        messages.select(*keys, time_bucket_id(gap_seconds)), keys, "bucket"
    )


def with_leading_gap(
    buckets: DataFrame, keys: Sequence[str], slices: SliceSpec | None
) -> DataFrame:
    """Add ``leading_gap``: the seconds of inactivity before each bucket's first message."""
    ordered = with_running(
        buckets, keys, ["first_time"], slices, latest=before(F.max, "last_time")
    )
    return ordered.withColumn(
        "leading_gap", seconds_between(F.col("latest"), F.col("first_time"))
    )


def count_burst_messages(gap_seconds: int) -> Column:
    """Count messages within ``gap_seconds`` of the previous one, over ``with_leading_gap`` rows.

    ``gap_seconds`` must be at least the bucket width.
    """
    return F.expr(
        f"sum(greatest(timed_count - 1, 0) + if(leading_gap <= {gap_seconds}, 1, 0))"
    )


def sessionize_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    slices: SliceSpec | None,
    gap_seconds: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per session, including any ``extra_aggs``.

    Sessions with two or more messages satisfy ``IS_BURST``. ``buckets`` is the output of
    ``aggregate_time_buckets`` and may have a finer grain than ``keys``.
    """
    continues_session = F.expr(f"(leading_gap <= {gap_seconds}) IS TRUE")
    flagged = with_leading_gap(buckets, keys, slices).withColumn(
        "continues", continues_session
    )
    session_id = cumulative(F.sum, "int(NOT continues)")
    return (
        with_running(
            flagged, keys, ["first_time", "continues"], slices, burst=session_id
        )
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_time").alias("burst_start"),
            F.max("last_time").alias("burst_end"),
            F.sum("timed_count").alias("total_messages"),
            *extra_aggs,
            F.sum("deleted_count").alias("deleted_count"),
        )
        .drop("burst")
    )
