"""Apply legal holds to messages.

A hold covers its custodian's messages in the half-open interval ``[starts_at, ends_at)``; a null
``ends_at`` means it is open-ended. A direct range join would fan out to messages x holds rows for a
high-volume custodian. Instead, the hold boundaries split each custodian's timeline into numbered
segments, and each message is assigned to exactly one segment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_TIME,
    IN_CONVERSATION,
    IS_DELETED,
    count_deleted,
)
from threadtrace.operators.intervals import (
    NODE_KEY,
    explode_ancestor_nodes,
    explode_covering_nodes,
)
from threadtrace.operators.running import before, cumulative, with_running
from threadtrace.operators.slices import slice_by_range
from threadtrace.schemas import CONVERSATION_KEY, MESSAGE_KEY
from threadtrace.sources.workspace import materialize

_CUSTODIAN_KEY = ["sender_email"]
_CUSTODIAN_NODE_KEY = [*_CUSTODIAN_KEY, *NODE_KEY]
_PERIOD_KEY = [*_CUSTODIAN_KEY, "period"]


@dataclass(frozen=True)
class HoldSegments:
    """One row per start or end of a distinct hold period, with the ``segment`` it begins."""

    boundaries: DataFrame

    @classmethod
    def of(cls, holds: DataFrame) -> HoldSegments:
        valid_holds = _with_period(holds).filter(
            "ends_at IS NULL OR ends_at > starts_at"
        )
        boundaries = (
            valid_holds.groupBy(*_PERIOD_KEY)
            .agg(F.count("*").alias("copies"), F.min("hold_id").alias("hold_id"))
            .selectExpr(
                *_PERIOD_KEY,
                "hold_id",
                "stack(2, period.starts_at, copies, period.ends_at, -copies) AS (instant, change)",
            )
        )
        # An open-ended hold has a null end, which sorts after every message.
        order = ["instant", "hold_id"]
        boundaries, slices = slice_by_range(
            boundaries, _CUSTODIAN_KEY, order, sized_by=valid_holds
        )
        numbered = with_running(
            boundaries,
            _CUSTODIAN_KEY,
            order,
            slices,
            segment=cumulative(F.sum, "1"),
            hold_count=cumulative(F.sum, "change"),
        )
        return cls(
            materialize(numbered.select(*_PERIOD_KEY, *order, "segment", "hold_count"))
        )

    def covered(self, messages: DataFrame) -> DataFrame:
        """Return the messages under a hold, with their ``segment`` and active ``hold_count``."""
        timestamped = messages.filter(HAS_TIME)
        events = self.boundaries.selectExpr(
            *_CUSTODIAN_KEY,
            "instant AS conversation_datetime",
            "struct(segment, hold_count) AS opened",
        )
        merged = timestamped.join(events, _CUSTODIAN_KEY, "left_semi").unionByName(
            events, allowMissingColumns=True
        )
        # Messages have a null ``opened``, so they sort after boundaries with the same timestamp.
        order = ["conversation_datetime", "opened"]
        sizing_keys = timestamped.select(*_CUSTODIAN_KEY).union(
            events.select(*_CUSTODIAN_KEY)
        )
        merged, slices = slice_by_range(
            merged, _CUSTODIAN_KEY, order, sized_by=sizing_keys
        )
        return (
            with_running(
                merged, _CUSTODIAN_KEY, order, slices, place=before(F.max, "opened")
            )
            .filter("opened IS NULL AND place.hold_count > 0")
            .select(*messages.columns, "place.*")
        )

    def period_nodes(self) -> DataFrame:
        """Return one row per period and covering tree node, with the period's min ``hold_id``."""
        segment_ranges = self.boundaries.groupBy(*_PERIOD_KEY, "hold_id").agg(
            F.min("segment").alias("first_segment"),
            F.max("segment").alias("end_segment"),
        )
        return explode_covering_nodes(segment_ranges, "first_segment", "end_segment")

    def first_holds(self) -> DataFrame:
        """Return the minimum active hold ID for each sender and covered ``segment``."""
        min_id = F.min("hold_id").alias("hold_id")
        return (
            explode_ancestor_nodes(
                self.boundaries.select(*_CUSTODIAN_KEY, "segment"), "segment"
            )
            .join(
                self.period_nodes().groupBy(*_CUSTODIAN_NODE_KEY).agg(min_id),
                _CUSTODIAN_NODE_KEY,
            )
            .groupBy(*_CUSTODIAN_KEY, "segment")
            .agg(F.min("hold_id").alias("first_hold_id"))
        )


def _with_period(holds: DataFrame) -> DataFrame:
    return holds.selectExpr(
        "*", "custodian_email AS sender_email", "struct(starts_at, ends_at) AS period"
    )


def hold_scope(messages: DataFrame, holds: DataFrame) -> DataFrame:
    """Count the messages, deletions and distinct conversations covered by each hold.

    A conversation is counted once per hold, in the first of the hold's segments where it appears.
    That is the row whose ``previous`` segment for the conversation precedes the start of the hold.
    """
    segments = HoldSegments.of(holds)
    projected = messages.select(
        *CONVERSATION_KEY, "sender_email", "conversation_datetime", "message_status"
    )
    agg_exprs = [
        F.expr("sum(total_messages) AS total_messages"),
        F.expr("sum(deleted_count) AS deleted_count"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
    ]
    # Each window partition has at most one row per segment of the custodian.
    segment_window = Window.partitionBy(*_CUSTODIAN_KEY, *CONVERSATION_KEY).orderBy(
        "segment"
    )
    per_conversation_segment = (
        segments.covered(projected)
        .groupBy(*_CUSTODIAN_KEY, *CONVERSATION_KEY, "segment")
        .agg(
            F.count("*").alias("total_messages"),
            count_deleted().alias("deleted_count"),
            F.min("conversation_datetime").alias("first_time"),
            F.max("conversation_datetime").alias("last_time"),
        )
        .withColumn("previous", F.lag("segment", 1, 0).over(segment_window))
    )
    node_stats = materialize(
        explode_ancestor_nodes(per_conversation_segment, "segment")
        .groupBy(*_CUSTODIAN_NODE_KEY, "previous")
        .agg(*agg_exprs, F.count("conversation_uid").alias("conversations"))
    )

    # Interleave periods with each node's stats rows by first segment; periods sort first on ties.
    period_queries = segments.period_nodes().selectExpr(
        *_CUSTODIAN_NODE_KEY, "period", "first_segment AS previous"
    )
    order = ["previous", "period"]
    merged = node_stats.unionByName(period_queries, allowMissingColumns=True)
    merged, slices = slice_by_range(merged, _CUSTODIAN_NODE_KEY, order)
    first_occurrences = before(F.sum, "conversations")
    per_period = (
        with_running(
            merged, _CUSTODIAN_NODE_KEY, order, slices, first_visits=first_occurrences
        )
        .filter("period IS NOT NULL")
        .select(*_CUSTODIAN_NODE_KEY, "period", "first_visits")
        .join(
            node_stats.groupBy(*_CUSTODIAN_NODE_KEY).agg(*agg_exprs),
            _CUSTODIAN_NODE_KEY,
        )
        .groupBy(*_PERIOD_KEY)
        .agg(*agg_exprs, F.sum("first_visits").alias("conversation_count"))
    )
    count_cols = ["total_messages", "deleted_count", "conversation_count"]
    return (
        _with_period(holds)
        .join(per_period, _PERIOD_KEY, "left")
        .select("hold_id", *count_cols, "first_time", "last_time")
        .fillna(0, count_cols)
    )


def scoped_review_set(
    messages: DataFrame, holds: DataFrame, register: DataFrame
) -> DataFrame:
    """Return all messages of conversations with a held message, unaltered, with their matter."""
    key_cols = [*CONVERSATION_KEY, "row_num"]
    detail_cols = [
        "conversation_datetime",
        "sender_email",
        "message_text",
        "message_status",
    ]
    projected = messages.filter(IN_CONVERSATION).select(*key_cols, *detail_cols[:2])
    covered = materialize(
        HoldSegments.of(holds).covered(projected).select(*key_cols).distinct()
    )
    in_scope_conversations = materialize(
        covered.select(*CONVERSATION_KEY)
        .distinct()
        .join(register.select("export_id", "matter_id"), "export_id", "left")
    )
    columns = [*MESSAGE_KEY, "matter_id", "conversation_uid", *detail_cols]
    return (
        messages.join(in_scope_conversations, CONVERSATION_KEY)
        .select(*columns)
        .dropDuplicates(MESSAGE_KEY)
        .join(
            covered.selectExpr(*MESSAGE_KEY, "true AS is_covered"), MESSAGE_KEY, "left"
        )
        .fillna(False, ["is_covered"])
    )


def deletion_alerts(
    messages: DataFrame, segments: HoldSegments, first_holds: DataFrame
) -> DataFrame:
    """Return deleted messages under a hold. ``first_holds`` must be ``segments.first_holds()``."""
    columns = [
        *MESSAGE_KEY,
        "conversation_uid",
        "sender_email",
        "conversation_datetime",
    ]
    return (
        segments.covered(messages.filter(IS_DELETED).select(*columns))
        .join(first_holds, [*_CUSTODIAN_KEY, "segment"])
        .select(*columns, "hold_count", "first_hold_id")
    )
