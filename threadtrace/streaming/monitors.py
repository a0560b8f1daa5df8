"""Update aggregates and alerts incrementally as messages arrive.

Each job keeps a small, fixed-size state per key, so a high-volume sender or conversation does not
grow any one key's state. After each batch, the changed rows are upserted into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.functions.arrow_batches import distinct_within_batches
from threadtrace.functions.messages import (
    HAS_SENDER,
    HAS_TIME,
    IN_CONVERSATION,
    IS_DELETED,
)
from threadtrace.functions.times import time_bucket
from threadtrace.operators import bursts
from threadtrace.operators.slices import slice_by_quantiles
from threadtrace.plans.holds import HoldSegments, deletion_alerts
from threadtrace.plans.reports import hourly_activity
from threadtrace.schemas import CONVERSATION_KEY, LONG, MESSAGE_KEY, TEXT, TIME, schema
from threadtrace.settings import BURST_THRESHOLD_SECONDS, SLICE_ROWS
from threadtrace.sources.batch_store import StoredTable
from threadtrace.sources.workspace import materialize
from threadtrace.streaming.base import StreamJob


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``MESSAGE_KEY``.

    In a stream, Spark shuffles every duplicate to the task that holds the message's state, so each
    Arrow batch is deduplicated map-side first.
    """
    return messages.mapInArrow(distinct_within_batches, messages.schema).dropDuplicates(
        MESSAGE_KEY
    )


class TimelineMonitor(StreamJob):
    """All and deleted messages per clock hour."""

    reads = "stored_messages"
    table = StoredTable(
        "timeline",
        schema(hour=TIME, message_count=LONG, deleted_count=LONG),
        keys=["hour"],
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return hourly_activity(stream_df)


class ConversationMonitor(StreamJob):
    """Tracks each conversation's time span and its message, participant and deletion counts.

    Redelivered rows are counted once.
    """

    reads = "stored_messages"
    table = StoredTable(
        "conversations",
        schema(
            export_id=LONG,
            conversation_uid=TEXT,
            total_messages=LONG,
            deleted_count=LONG,
            participant_count=LONG,
            conversation_start=TIME,
            conversation_end=TIME,
        ),
        keys=CONVERSATION_KEY,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages = stream_df.filter(IN_CONVERSATION)
        columns = [
            *CONVERSATION_KEY,
            "row_num",
            "conversation_datetime",
            f"{IS_DELETED} AS deleted",
        ]
        new_messages = _deduplicate_messages(messages.selectExpr(*columns))
        # Deduplicating participants turns an exact distinct count into a plain count. Two stages
        # avoid skew, so a bot's messages in a huge conversation are not all shuffled to one task.
        participant_key = [*CONVERSATION_KEY, "sender_email"]
        new_participants = (
            messages.selectExpr(
                *participant_key, f"row_num div {SLICE_ROWS.get(self.spark)} AS slice"
            )
            .dropDuplicates([*participant_key, "slice"])
            .dropDuplicates(participant_key)
        )
        return (
            new_messages.unionByName(new_participants, allowMissingColumns=True)
            .groupBy(*CONVERSATION_KEY)
            .agg(
                F.count("row_num").alias("total_messages"),
                F.count_if("deleted").alias("deleted_count"),
                F.count("sender_email").alias("participant_count"),
                F.min("conversation_datetime").alias("conversation_start"),
                F.max("conversation_datetime").alias("conversation_end"),
            )
        )


class DeletionAlerts(StreamJob):
    """Emits one alert per deleted message under a legal hold. The holds are indexed once."""

    reads = "stored_messages"
    table = StoredTable(
        "alerts",
        schema(
            export_id=LONG,
            row_num=LONG,
            conversation_uid=TEXT,
            sender_email=TEXT,
            conversation_datetime=TIME,
            hold_count=LONG,
            first_hold_id=LONG,
        ),
    )

    def __init__(self, spark: SparkSession, folder: str, holds: DataFrame) -> None:
        super().__init__(spark, folder)
        self._segments = HoldSegments.of(holds)
        self._first_holds = materialize(self._segments.first_holds())

    def transform(self, stream_df: DataFrame) -> DataFrame:
        candidates = stream_df.filter(f"{IS_DELETED} AND {HAS_SENDER} AND {HAS_TIME}")
        columns = [
            "conversation_uid",
            "sender_email",
            "conversation_datetime",
            "message_status",
        ]
        return _deduplicate_messages(candidates.select(*MESSAGE_KEY, *columns))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch first, so the stateful operator runs exactly once and the downstream joins
        # can use AQE, which Spark disables in stateful streaming queries.
        deletions = self.store.stage("deletions", batch_id, batch_df)
        super().write_batch(
            deletion_alerts(deletions, self._segments, self._first_holds), batch_id
        )


class SenderBursts(StreamJob):
    """Detects each sender's message bursts across all conversations.

    Every session is stored, including single-message sessions. Each batch is sessionized together
    with only the stored sessions for the same senders and time range. A session that is merged into
    an earlier one is upserted with zero counts as a tombstone.
    """

    reads = "stored_messages"
    table = StoredTable(
        "bursts",
        schema(
            sender_email=TEXT,
            burst_start=TIME,
            burst_end=TIME,
            total_messages=LONG,
            deleted_count=LONG,
        ),
        keys=["sender_email", "burst_start"],
        order=["burst_start"],
    )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["sender_email"]
        gap_seconds = BURST_THRESHOLD_SECONDS
        new_buckets = materialize(
            bursts.aggregate_time_buckets(
                batch_df.filter(HAS_SENDER), keys, gap_seconds
            )
        )
        affected_sessions = materialize(self.runs_near(new_buckets))
        stored_buckets = affected_sessions.select(
            *keys,
            time_bucket(F.col("burst_start"), gap_seconds),
            *self.table.schema.names[1:],
        )
        buckets = new_buckets.union(stored_buckets)
        sessions = bursts.sessionize_buckets(
            buckets, keys, slice_by_quantiles(buckets, keys, "bucket"), gap_seconds
        )
        old_sessions = affected_sessions.selectExpr(
            *self.table.keys, "burst_end AS old_end", "total_messages AS old_total"
        )
        changed_sessions = (
            sessions.join(old_sessions, list(self.table.keys), "full")
            .filter("total_messages IS DISTINCT FROM old_total")
            .withColumn("burst_end", F.coalesce("burst_end", "old_end"))
            .select(*self.table.schema.names)
        )
        super().write_batch(changed_sessions.fillna(0), batch_id)

    def runs_near(self, buckets: DataFrame) -> DataFrame:
        """Return stored sessions that could merge with ``buckets``, pruning the scan by time."""
        max_gap = f"INTERVAL {BURST_THRESHOLD_SECONDS} SECONDS"
        bounds = [
            f"min(first_time) - {max_gap} AS since",
            f"max(last_time) + {max_gap} AS until",
        ]
        # Use strings, because a Python datetime would be interpreted in Spark's session time zone.
        time_range = (
            buckets.selectExpr(*bounds)
            .selectExpr("string(since)", "string(until)")
            .first()
        )
        since, until = (F.lit(timestamp).cast(TIME) for timestamp in time_range)
        # burst_end never decreases, so if any version of a session matches, the latest does too.
        in_range = (F.col("burst_end") >= since) & (F.col("burst_start") <= until)
        # Rebalance so that AQE can split a skewed sender's partition in the join.
        sender_ranges = (
            buckets.groupBy("sender_email").agg(*map(F.expr, bounds)).hint("rebalance")
        )
        return (
            self.store.read(self.table, where=in_range)
            .join(sender_ranges, "sender_email")
            .filter(
                "total_messages > 0 AND burst_end >= since AND burst_start <= until"
            )
            .select(*self.table.schema.names)
        )

    def result(self) -> DataFrame:
        return super().result().filter(bursts.IS_BURST)
