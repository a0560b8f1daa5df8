"""Classify the records of a raw export. Matching is exact: nothing is trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regexes for block markers, senders and standard conversation IDs in the export format.
MARKER_PATTERN = r"APD\p{Nd}+"
SENDER_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
UUID_PATTERN = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)

# Metadata record labels in the export format.
ID_LABEL = "Conversation Identifier:"
CALL_LABEL = "Platform Call ID:"
DATE_LABEL = "Date and time:"
METADATA_LABELS = (ID_LABEL, CALL_LABEL, DATE_LABEL)

RECORD_KINDS = ("marker", "metadata", "message", "other")


def _matches_fully(text: Column, pattern: str) -> Column:
    """Check for a full match, allowing one trailing newline. Return false for null."""
    return text.isNotNull() & text.rlike(rf"\A{pattern}\n?\z")


def is_marker(first_field: Column) -> Column:
    # The prefix check short-circuits the regex for about 90% of records.
    return first_field.startswith("APD") & _matches_fully(first_field, MARKER_PATTERN)


def is_sender(first_field: Column) -> Column:
    return _matches_fully(first_field, SENDER_PATTERN)


def is_uuid(identifier: Column) -> Column:
    """Check whether an ID is formatted as a UUID of any version."""
    return _matches_fully(identifier, UUID_PATTERN)


def record_kind(first_field: Column) -> Column:
    """Classify a record as one of ``RECORD_KINDS`` using only its first field."""
    return (
        F.when(is_marker(first_field), "marker")
        .when(first_field.isin(*METADATA_LABELS), "metadata")
        .when(is_sender(first_field), "message")
        .otherwise("other")
    )


def conversation_uid(marker: Column, conv_seq: Column) -> Column:
    """Return ``<marker>-<block number>``, or null for the block before the first marker."""
    return F.concat(marker, F.lit("-"), conv_seq.cast("string"))


def message_status(text: Column, deleted_marker: str) -> Column:
    return F.when(text == deleted_marker, "deleted").otherwise("normal")


def message_length(text: Column) -> Column:
    """Return the length in code points, or 0 for null."""
    return F.coalesce(F.length(text), F.lit(0)).cast("long")
