"""Shared helpers for grouping and windowing messages by conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from threadtrace.functions.messages import HAS_SENDER, IN_CONVERSATION
from threadtrace.operators.running import RunningAggregate, with_running
from threadtrace.operators.slices import slice_by_quantiles
from threadtrace.schemas import CONVERSATION_KEY


def group_by_conversation(messages: DataFrame, *extra_keys) -> GroupedData:
    return messages.filter(IN_CONVERSATION).groupBy(*CONVERSATION_KEY, *extra_keys)


def conversation_memberships(messages: DataFrame) -> DataFrame:
    """Return one row per conversation and ``sender_email``."""
    valid_messages = messages.filter(f"{IN_CONVERSATION} AND {HAS_SENDER}")
    return valid_messages.select(*CONVERSATION_KEY, "sender_email").distinct()


def with_source_order_totals(
    messages: DataFrame, columns: list[str], **totals: RunningAggregate
) -> DataFrame:
    """Deduplicate messages and add running ``totals`` per conversation, ordered by ``row_num``.

    ``columns`` are the SQL expressions to select in addition to the keys. Rows stored more than
    once are exact duplicates and are removed before the shuffle.
    """
    rows = messages.filter(IN_CONVERSATION)
    deduplicated = rows.selectExpr(*CONVERSATION_KEY, "row_num", *columns).distinct()
    slices = slice_by_quantiles(rows, CONVERSATION_KEY, "row_num")
    return with_running(deduplicated, CONVERSATION_KEY, ["row_num"], slices, **totals)
