"""Deleted message analyses: rates by conversation and sender, context and text recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_SENDER,
    HAS_TEXT,
    IN_CONVERSATION,
    IS_DELETED,
    HAS_UNDELETED_TEXT,
    count_deleted,
    count_participants,
)
from threadtrace.operators.running import (
    after,
    before,
    cumulative,
    with_group_totals,
    with_running,
)
from threadtrace.operators.slices import (
    slice_by_hash,
    detect_skewed_groups,
    salt_skewed_groups,
)
from threadtrace.plans.conversations import (
    group_by_conversation,
    with_source_order_totals,
)
from threadtrace.schemas import CONVERSATION_KEY, MESSAGE_KEY
from threadtrace.sources.workspace import materialize

# Messages match across exports if all of these columns are equal and non-null.
_MESSAGE_MATCH_KEY = [
    "conversation_id",
    "sender_email",
    "message_sequence",
    "conversation_datetime",
]


def deletion_share(messages: DataFrame) -> DataFrame:
    """Compute the count and share of deleted messages for each conversation with deletions."""
    return (
        group_by_conversation(messages)
        .agg(
            count_deleted().alias("deleted_message_count"),
            F.count("*").alias("total_messages"),
        )
        .filter("deleted_message_count > 0")
        .withColumn("deleted_share", F.expr("deleted_message_count / total_messages"))
    )


def sender_deletion_profile(messages: DataFrame) -> DataFrame:
    """Summarize each sender's deletions and count their conversations with a deletion by anyone."""
    deleted_message_time = f"if({IS_DELETED}, conversation_datetime, NULL)"
    per_conversation = messages.groupBy(*CONVERSATION_KEY, "sender_email").agg(
        F.count("*").alias("sent"),
        count_deleted().alias("deleted"),
        F.expr(f"min({deleted_message_time}) AS first_deleted"),
        F.expr(f"max({deleted_message_time}) AS last_deleted"),
    )
    slices = slice_by_hash(messages, CONVERSATION_KEY, "sender_email")
    return (
        with_group_totals(
            per_conversation, CONVERSATION_KEY, slices, affected=(F.max, "deleted > 0")
        )
        .filter(HAS_SENDER)
        .groupBy("sender_email")
        .agg(
            F.expr("sum(sent) AS total_messages"),
            F.expr("sum(deleted) AS deleted_count"),
            F.expr("sum(deleted) / sum(sent) AS deleted_share"),
            F.expr("min(first_deleted) AS first_deleted"),
            F.expr("max(last_deleted) AS last_deleted"),
            F.expr(
                f"count_if(affected AND {IN_CONVERSATION}) AS affected_conversations"
            ),
        )
    )


def deleted_message_context(messages: DataFrame) -> DataFrame:
    """Return each deleted message with the nearest readable message before and after it."""
    readable_message = (
        "if(text IS NULL, NULL, struct(row_num, sender_email AS sender, text))"
    )
    with_context = with_source_order_totals(
        messages,
        [
            "sender_email",
            f"{IS_DELETED} AS deleted",
            f"if({HAS_UNDELETED_TEXT}, message_text, NULL) AS text",
        ],
        before=before(F.max, readable_message),
        after=after(F.min, readable_message),
    )
    context_exprs = [
        f"{direction}.{field} AS {direction}_{field}"
        for direction in ("before", "after")
        for field in ("row_num", "sender", "text")
    ]
    return with_context.filter("deleted").selectExpr(
        *MESSAGE_KEY, "conversation_uid", "sender_email", *context_exprs
    )


def deletion_runs(messages: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive deleted messages, indicating a deleted exchange."""
    with_run_ids = with_source_order_totals(
        messages,
        ["sender_email", f"{IS_DELETED} AS deleted"],
        # Gaps and islands: messages in a run have the same count of preceding non-deleted messages.
        run=cumulative(F.sum, "int(NOT deleted)"),
        only_deleted_follow=after(F.min, "deleted"),
    )
    return (
        with_run_ids.filter("deleted")
        .groupBy(*CONVERSATION_KEY, "run")
        .agg(
            F.min("row_num").alias("first_row_num"),
            F.max("row_num").alias("last_row_num"),
            F.count("*").alias("run_length"),
            count_participants().alias("sender_count"),
            F.expr("bool_and(only_deleted_follow IS NOT FALSE) AS ends_conversation"),
        )
        .filter("run_length >= 2")
        .drop("run")
    )


def deleted_text_in_other_copies(messages: DataFrame) -> DataFrame:
    """Find deleted messages whose text is recoverable from another export of the conversation.

    To avoid joining deleted messages to each of their copies, the copies are aggregated per export.
    Combining the preceding and following exports then gives the totals for all other exports.
    """
    matchable = messages.dropna(subset=_MESSAGE_MATCH_KEY)
    deleted_keys = materialize(
        matchable.filter(IS_DELETED).select(*_MESSAGE_MATCH_KEY).distinct()
    )
    candidates = (
        matchable.filter(f"{IS_DELETED} OR {HAS_TEXT}")
        .join(deleted_keys, _MESSAGE_MATCH_KEY, "left_semi")
        .selectExpr(
            *_MESSAGE_MATCH_KEY,
            *MESSAGE_KEY,
            f"if({IS_DELETED}, NULL, message_text) AS text",
        )
    )
    candidates = materialize(candidates.distinct())
    is_skewed = detect_skewed_groups(candidates, _MESSAGE_MATCH_KEY)
    with_text_stats = with_group_totals(
        candidates,
        [*_MESSAGE_MATCH_KEY, "text"],
        salt_skewed_groups(is_skewed, *MESSAGE_KEY),
        first_copy=(F.min, "struct(export_id, row_num)"),
        last_export=(F.max, "export_id"),
    )
    is_first_copy = "text IS NOT NULL AND first_copy = struct(export_id, row_num)"
    per_export = with_text_stats.groupBy(*_MESSAGE_MATCH_KEY, "export_id").agg(
        F.expr("count(text) AS copies"),
        F.expr(f"count_if({is_first_copy}) AS new_texts"),
        F.expr(
            f"count_if({is_first_copy} AND last_export != export_id) AS shared_texts"
        ),
        F.expr(
            "min(if(text IS NULL, NULL, struct(export_id, row_num, text))) AS source"
        ),
    )
    running_aggs = {
        f"{name}_{direction.__name__}": direction(combine, name)
        for name, combine in (
            ("copies", F.sum),
            ("new_texts", F.sum),
            ("source", F.min),
        )
        for direction in (before, after)
    }
    # Both directions are combined, so export order is irrelevant and ordering by salt is safe.
    slices = salt_skewed_groups(is_skewed, "export_id")
    other_export_totals = with_running(
        per_export, _MESSAGE_MATCH_KEY, ["export_id"], slices, **running_aggs
    )
    return (
        candidates.filter("text IS NULL")
        .join(other_export_totals, [*_MESSAGE_MATCH_KEY, "export_id"])
        .withColumn("source", F.least("source_before", "source_after"))
        .filter("source IS NOT NULL")
        .selectExpr(
            *MESSAGE_KEY,
            "conversation_id",
            "sender_email",
            "nvl(copies_before, 0) + nvl(copies_after, 0) AS copy_count",
            "nvl(new_texts_before, 0) + nvl(new_texts_after, 0) + shared_texts AS text_count",
            "source.export_id AS source_export_id",
            "source.row_num AS source_row_num",
            "source.text AS surviving_text",
        )
    )
