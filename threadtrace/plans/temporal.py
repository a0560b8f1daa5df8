"""Temporal features of conversations: gaps, durations and bursts.

Messages rebuilt from a standard export share their block's timestamp, so their gaps and durations
are 0 or null. The features are informative for platforms that timestamp every message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_TEXT,
    HAS_TIME,
    IN_CONVERSATION,
    burst_ratio,
    count_participants,
    count_with_text,
)
from threadtrace.functions.times import seconds_between
from threadtrace.operators import bursts
from threadtrace.operators.numbering import with_position
from threadtrace.operators.running import before, with_running
from threadtrace.operators.slices import slice_by_range
from threadtrace.plans.conversations import group_by_conversation
from threadtrace.plans.reports import volume_aggregates
from threadtrace.schemas import ANALYSIS_TABLES, CONVERSATION_KEY
from threadtrace.settings import BURST_THRESHOLD_SECONDS

# Sort order of messages within a conversation, with nulls last.
TIME_ORDER = ["conversation_datetime", "message_sequence", "row_num"]
SWEEP_THRESHOLDS = (10, 30, 60, 120, 300)

_GAP_TABLE = ANALYSIS_TABLES["message_time_gaps"].names
_GAP_COLUMNS = [name for name in _GAP_TABLE if name != "time_gap_seconds"]


def reading_order(messages: DataFrame) -> DataFrame:
    """Assign each message a global ``position`` for citation, ordered by conversation and time."""
    sort_columns = [*CONVERSATION_KEY, *TIME_ORDER]
    return with_position(
        messages.select(*sort_columns), *map(F.asc_nulls_last, sort_columns)
    )


def with_time_gaps(messages: DataFrame, in_key_order: bool = False) -> DataFrame:
    """Add ``prev_message_time`` and ``time_gap_seconds``; both are null outside a conversation."""
    rows, slices = slice_by_range(messages, CONVERSATION_KEY, TIME_ORDER)
    ordered = with_running(
        rows,
        CONVERSATION_KEY,
        TIME_ORDER,
        slices,
        in_key_order=in_key_order,
        latest=before(F.max, "conversation_datetime"),
        all_timed=before(F.min, HAS_TIME),
    )
    return ordered.selectExpr(
        *messages.columns,
        f"if({IN_CONVERSATION} AND all_timed, latest, NULL) AS prev_message_time",
    ).withColumn(
        "time_gap_seconds",
        seconds_between(F.col("prev_message_time"), F.col("conversation_datetime")),
    )


def message_time_gaps(messages: DataFrame) -> DataFrame:
    """Return each message with the seconds since the previous one in its conversation."""
    return with_time_gaps(messages.select(*_GAP_COLUMNS, "row_num")).select(*_GAP_TABLE)


def ordered_time_gaps(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``message_time_gaps`` plus ``extra_columns``, sorted by conversation and time.

    Among duplicate messages, the row with the gap sorts first.
    """
    sort_order = map(F.asc_nulls_last, [*CONVERSATION_KEY, *TIME_ORDER])
    return (
        with_time_gaps(
            messages.select(*_GAP_COLUMNS, "row_num", *extra_columns), in_key_order=True
        )
        .sortWithinPartitions(*sort_order, F.desc_nulls_first("time_gap_seconds"))
        .select(*_GAP_TABLE, *extra_columns)
    )


def flagged_gaps(messages: DataFrame) -> DataFrame:
    """Return ``ordered_time_gaps`` with the two flags needed to derive durations and bursts."""
    flagged = messages.withColumn("has_text", F.expr(HAS_TEXT))
    return ordered_time_gaps(flagged, "has_text", "has_deleted_in_conversation")


def with_burst_flag(
    gaps: DataFrame, threshold_seconds: int = BURST_THRESHOLD_SECONDS
) -> DataFrame:
    """Add ``is_burst_message`` based on ``time_gap_seconds``; a null gap yields false."""
    within_threshold = F.col("time_gap_seconds") <= threshold_seconds
    return gaps.withColumn(
        "is_burst_message", F.coalesce(within_threshold, F.lit(False))
    )


def conversation_duration(messages: DataFrame) -> DataFrame:
    """Compute each conversation's start, end, duration in seconds and volume metrics."""
    return _duration_table(messages, HAS_TEXT)


def durations_in_gaps(gaps: DataFrame) -> DataFrame:
    """Compute ``conversation_duration`` from the output of ``flagged_gaps``."""
    return _duration_table(gaps, "has_text")


def _duration_table(messages: DataFrame, has_text: str) -> DataFrame:
    duration = seconds_between(F.col("conversation_start"), F.col("conversation_end"))
    return (
        group_by_conversation(messages)
        .agg(
            F.expr("min(conversation_datetime) AS conversation_start"),
            F.expr("max(conversation_datetime) AS conversation_end"),
            *volume_aggregates(has_text),
        )
        .withColumn("conversation_duration_seconds", duration)
    )


def _gap_buckets(messages: DataFrame, seconds: int) -> DataFrame:
    """Bucket each conversation by time. Null timestamps share one bucket, which has no gaps."""
    buckets = group_by_conversation(messages, bursts.time_bucket_id(seconds)).agg(
        *bursts.bucket_aggregates(), count_with_text().alias("with_text")
    )
    slices = bursts.plan_bucket_slices(
        messages.filter(IN_CONVERSATION), CONVERSATION_KEY, seconds
    )
    return bursts.with_leading_gap(buckets, CONVERSATION_KEY, slices)


def burst_activity(
    messages: DataFrame, threshold_seconds: int = BURST_THRESHOLD_SECONDS
) -> DataFrame:
    """Compute the count and ratio of burst messages per conversation.

    A burst message is sent within the threshold of the previous message. Empty messages can be
    burst messages but are excluded from ``total_messages``, so the ratio may exceed 1.
    """
    conversations = _gap_buckets(messages, threshold_seconds).groupBy(*CONVERSATION_KEY)
    burst_count = bursts.count_burst_messages(threshold_seconds)
    return _burst_table(
        conversations, burst_count, F.sum("with_text"), threshold_seconds
    )


def bursts_in_gaps(
    gaps: DataFrame, threshold_seconds: int = BURST_THRESHOLD_SECONDS
) -> DataFrame:
    """Compute ``burst_activity`` from the output of ``flagged_gaps``."""
    conversations = group_by_conversation(with_burst_flag(gaps, threshold_seconds))
    burst_count = F.count_if("is_burst_message")
    return _burst_table(
        conversations, burst_count, count_with_text("has_text"), threshold_seconds
    )


def _burst_table(
    conversations: GroupedData,
    burst_count: Column,
    total_count: Column,
    threshold_seconds: int,
) -> DataFrame:
    counts = conversations.agg(
        burst_count.alias("burst_message_count"), total_count.alias("total_messages")
    )
    ratio = burst_ratio(F.col("burst_message_count"), F.col("total_messages"))
    threshold = F.lit(threshold_seconds).cast("long")
    return counts.withColumns(
        {"burst_ratio": ratio, "burst_threshold_seconds": threshold}
    )


def burst_threshold_sweep(
    messages: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute each export's burst metrics for multiple thresholds in a single pass."""
    thresholds = sorted(set(thresholds))
    per_conversation = (
        _gap_buckets(messages, thresholds[0])
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.expr("greatest(sum(timed_count) - 1, 0) AS gaps"),
            *(
                bursts.count_burst_messages(seconds).alias(f"within_{seconds}")
                for seconds in thresholds
            ),
        )
    )
    stack_args = ", ".join(f"{seconds}L, within_{seconds}" for seconds in thresholds)
    return (
        per_conversation.selectExpr(
            "export_id",
            "gaps",
            f"stack({len(thresholds)}, {stack_args}) AS (burst_threshold_seconds, close)",
        )
        .groupBy("export_id", "burst_threshold_seconds")
        .agg(
            F.expr("sum(gaps) AS gap_count"),
            F.expr("sum(close) AS burst_message_count"),
            F.expr("count_if(close > 0) AS burst_conversation_count"),
        )
    )


def burst_episodes(
    messages: DataFrame, threshold_seconds: int = BURST_THRESHOLD_SECONDS
) -> DataFrame:
    """Return the time range, participant count and deletions of each burst of 2+ messages."""
    timestamped = messages.filter(f"{IN_CONVERSATION} AND {HAS_TIME}")
    buckets = bursts.aggregate_time_buckets(
        timestamped, [*CONVERSATION_KEY, "sender_email"], threshold_seconds
    )
    sessions = bursts.sessionize_buckets(
        buckets,
        CONVERSATION_KEY,
        bursts.plan_bucket_slices(timestamped, CONVERSATION_KEY, threshold_seconds),
        threshold_seconds,
        count_participants().alias("participant_count"),
    )
    column_renames = {"burst_start": "episode_start", "burst_end": "episode_end"}
    return sessions.filter(bursts.IS_BURST).withColumnsRenamed(column_renames)
