"""The four investigation reports. Each is partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_SENDER,
    HAS_TEXT,
    HAS_TIME,
    IS_DELETED,
    count_conversations,
    count_deleted,
    count_participants,
    count_with_text,
)
from threadtrace.functions.times import hour_start
from threadtrace.plans.conversations import group_by_conversation


def conversations_with_deleted_messages(messages: DataFrame) -> DataFrame:
    """Count the deleted messages in each conversation that has any.

    In this report ``total_messages`` also counts only deleted messages; see ``deletion_share`` for
    a comparison with the full conversation size.
    """
    return group_by_conversation(messages.filter(IS_DELETED)).agg(
        F.expr("count(*) AS deleted_message_count"),
        F.expr("count(*) AS total_messages"),
    )


def participant_aggregates() -> list[Column]:
    return [
        count_with_text().alias("message_count"),
        count_conversations().alias("conversations_involved"),
    ]


def participant_activity(messages: DataFrame) -> DataFrame:
    """Count each sender's non-empty messages and the conversations they sent any message in."""
    return (
        messages.filter(HAS_SENDER)
        .groupBy("sender_email")
        .agg(*participant_aggregates())
    )


def volume_aggregates(has_text: str = HAS_TEXT) -> list[Column]:
    return [
        count_with_text(has_text).alias("message_count"),
        count_participants().alias("participant_count"),
        F.expr("bool_or(has_deleted_in_conversation) AS has_deleted"),
    ]


def conversation_volume(messages: DataFrame) -> DataFrame:
    """Count non-empty messages and participants per conversation, and flag any deletions."""
    return group_by_conversation(messages).agg(*volume_aggregates())


def hourly_activity(messages: DataFrame) -> DataFrame:
    """Count total and deleted messages per clock hour, omitting hours with no messages.

    Also supports streaming DataFrames.
    """
    return (
        messages.filter(HAS_TIME)
        .groupBy(hour_start(F.col("conversation_datetime")).alias("hour"))
        .agg(
            F.expr("count(*) AS message_count"), count_deleted().alias("deleted_count")
        )
    )


def timeline_activity(messages: DataFrame) -> DataFrame:
    """Count messages per clock hour, including empty and deleted ones."""
    return hourly_activity(messages).drop("deleted_count")


class Report(NamedTuple):
    """A report and its sort order: ``measure`` descending, then ``keys`` as a unique tiebreaker."""

    build: Callable[[DataFrame], DataFrame]
    measure: str | None
    keys: tuple[str, ...]

    def order(self) -> list[Column]:
        key_order = [F.asc(key) for key in self.keys]
        return [F.desc(self.measure), *key_order] if self.measure else key_order

    def ranked(self, messages: DataFrame) -> DataFrame:
        return self.build(messages).orderBy(*self.order())


REPORTS = {
    "conversations_with_deleted_messages": Report(
        conversations_with_deleted_messages,
        "deleted_message_count",
        ("export_id", "conversation_uid"),
    ),
    "participant_activity": Report(
        participant_activity, "message_count", ("sender_email",)
    ),
    "conversation_volume": Report(
        conversation_volume, "message_count", ("export_id", "conversation_uid")
    ),
    "timeline_activity": Report(timeline_activity, None, ("hour",)),
}
