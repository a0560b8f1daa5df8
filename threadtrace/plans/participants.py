"""Per-participant activity reports across conversations and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_SENDER,
    HAS_TIME,
    IN_CONVERSATION,
    IS_DELETED,
    count_deleted,
)
from threadtrace.functions.times import is_off_hours, is_weekend, seconds_between
from threadtrace.operators.quantiles import rank_values, value_at_rank
from threadtrace.operators.running import before, cumulative, with_running
from threadtrace.operators.slices import slice_by_range
from threadtrace.plans.conversations import (
    group_by_conversation,
    with_source_order_totals,
)
from threadtrace.schemas import MESSAGE_KEY

_HAS_SENDER_AND_TIME = f"{HAS_SENDER} AND {HAS_TIME}"


def participant_timeline(messages: DataFrame) -> DataFrame:
    """Number each sender's messages chronologically, with time gaps and conversation switches."""
    columns = [
        *MESSAGE_KEY,
        "sender_email",
        "conversation_uid",
        "conversation_datetime",
    ]
    order = ["conversation_datetime", *MESSAGE_KEY]
    eligible = messages.filter(f"{_HAS_SENDER_AND_TIME} AND {IN_CONVERSATION}").select(
        *columns
    )
    df, slices = slice_by_range(
        eligible.distinct(), ["sender_email"], order, sized_by=eligible
    )
    ordered = with_running(
        df,
        ["sender_email"],
        order,
        slices,
        position=cumulative(F.sum, "1"),
        previous=before(F.max, f"struct({', '.join(order)}, conversation_uid)"),
    )
    gap_seconds = seconds_between(
        F.col("previous.conversation_datetime"), F.col(order[0])
    )
    switched = "previous.export_id != export_id OR previous.conversation_uid != conversation_uid"
    return ordered.select(
        *columns,
        "position",
        gap_seconds.alias("silence_seconds"),
        F.expr(f"{switched} AS switched_conversation"),
    )


def replies(messages: DataFrame) -> DataFrame:
    """Return the ``responder``, ``addressee`` and ``delay`` of each reply.

    A reply is a message that directly follows one from a different sender.
    """
    ordered = with_source_order_totals(
        messages,
        ["sender_email", "conversation_datetime"],
        previous=before(F.max, "struct(row_num, sender_email, conversation_datetime)"),
    )
    delay = seconds_between(
        F.col("previous.conversation_datetime"), F.col("conversation_datetime")
    )
    return ordered.select(
        F.expr("sender_email AS responder"),
        F.expr("previous.sender_email AS addressee"),
        delay.alias("delay"),
    ).filter("responder != addressee")


def reply_latency(messages: DataFrame) -> DataFrame:
    """Compute the reply count and median and maximum latency per responder and addressee.

    Replies with a negative delay are counted but excluded from the latency statistics.
    """
    pair_key = ["responder", "addressee"]
    delays = replies(messages).withColumn(
        "delay", F.expr("if(delay >= 0, delay, NULL)")
    )
    lower_median = value_at_rank("delay", "(value_count + 1) div 2")
    upper_median = value_at_rank("delay", "value_count div 2 + 1")
    return (
        rank_values(delays, pair_key, "delay")
        .groupBy(*pair_key)
        .agg(
            F.sum("frequency").alias("reply_count"),
            F.max("value_count").alias("timed_count"),
            ((lower_median + upper_median) / 2).alias("median_seconds"),
            F.max("delay").alias("longest_seconds"),
        )
    )


def daily_activity(messages: DataFrame) -> DataFrame:
    """Aggregate by sender and active day, so per-sender windows are bounded by the date range."""
    timestamp = F.col("conversation_datetime")
    return (
        messages.filter(_HAS_SENDER_AND_TIME)
        .groupBy("sender_email", timestamp.cast("date").alias("day"))
        .agg(
            F.count("*").alias("message_count"),
            count_deleted().alias("deleted_count"),
            F.count_if(is_off_hours(timestamp)).alias("off_hours_count"),
        )
    )


def activity_spikes(
    messages: DataFrame, min_messages: int = 10, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days when a sender's message count exceeds ``factor`` times their trailing mean."""
    lookback_window = (
        Window.partitionBy("sender_email")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    count = F.col("message_count")
    return (
        daily_activity(messages)
        .withColumn(
            "prior_count", F.coalesce(F.sum(count).over(lookback_window), F.lit(0))
        )
        .filter(
            (count >= min_messages)
            & (prior_days * count > factor * F.col("prior_count"))
        )
        .select("sender_email", "day", "message_count", "prior_count", "deleted_count")
    )


def off_hours_activity(messages: DataFrame) -> DataFrame:
    """Count each sender's weekend and weeknight messages, and how many of them were deleted."""
    timestamp = F.col("conversation_datetime")
    return (
        messages.filter(_HAS_SENDER_AND_TIME)
        .withColumns(
            {"weekend": is_weekend(timestamp), "off_hours": is_off_hours(timestamp)}
        )
        .groupBy("sender_email")
        .agg(
            F.expr("count(*) AS timed_count"),
            F.expr("count_if(weekend) AS weekend_count"),
            F.expr("count_if(off_hours AND NOT weekend) AS night_count"),
            F.expr("count_if(off_hours) / count(*) AS off_hours_share"),
            F.expr(f"count_if(off_hours AND {IS_DELETED}) AS off_hours_deleted_count"),
        )
    )


def concurrent_conversations(messages: DataFrame) -> DataFrame:
    """Return each sender's peak number of concurrent conversations and when it first occurred.

    A sender is active from their first to their last message in a conversation. A sweep line over
    these start and end events finds the peak without comparing conversations pairwise.
    """
    eligible = messages.filter(_HAS_SENDER_AND_TIME)
    events = (
        group_by_conversation(eligible, "sender_email")
        .agg(
            F.min("conversation_datetime").alias("joined_at"),
            F.max("conversation_datetime").alias("left_at"),
        )
        .selectExpr(
            "sender_email",
            "stack(2, joined_at, true, left_at, false) AS (instant, joins)",
        )
        .groupBy("sender_email", "instant")
        .agg(
            F.expr("count_if(joins) AS joining"),
            F.expr("count_if(NOT joins) AS leaving"),
        )
    )
    events, slices = slice_by_range(
        events, ["sender_email"], ["instant"], sized_by=eligible
    )
    active_count = cumulative(F.sum, "joining - leaving")
    return (
        with_running(
            events, ["sender_email"], ["instant"], slices, remaining=active_count
        )
        .groupBy("sender_email")
        .agg(
            F.expr("sum(joining) AS conversation_count"),
            F.expr("max(remaining + leaving) AS peak_count"),
            F.expr(
                "min_by(instant, struct(-(remaining + leaving), instant)) AS peak_at"
            ),
        )
    )
