"""Shared predicates and aggregates on the message table that keep all reports consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL predicates that never evaluate to null.
IS_DELETED = "(message_status <=> 'deleted')"
# Treat both null and '' as empty so results are unchanged by a CSV round trip.
HAS_TEXT = "(message_text IS NOT NULL AND message_text != '')"
HAS_UNDELETED_TEXT = f"(NOT {IS_DELETED} AND {HAS_TEXT})"
# Messages before an export's first marker do not belong to a conversation.
IN_CONVERSATION = "(conversation_uid IS NOT NULL)"
HAS_SENDER = "(sender_email IS NOT NULL)"
HAS_TIME = "(conversation_datetime IS NOT NULL)"


def count_deleted() -> Column:
    return F.expr(f"count_if({IS_DELETED})")


def count_with_text(text_predicate: str = HAS_TEXT) -> Column:
    return F.expr(f"count_if({text_predicate})")


def any_deleted() -> Column:
    return F.expr(f"bool_or({IS_DELETED})")


def count_participants() -> Column:
    return F.expr("count(DISTINCT sender_email)")


def count_conversations() -> Column:
    """Count distinct conversations, ignoring rows with a null ``conversation_uid``."""
    return F.expr("count(DISTINCT export_id, conversation_uid)")


def burst_ratio(burst_count: Column, total: Column) -> Column:
    """Return ``burst_count / total``, where n / 0 is infinity and 0 / 0 is null."""
    return F.when(total > 0, burst_count / total).when(burst_count > 0, float("inf"))
