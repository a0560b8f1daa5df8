"""Update the participant report incrementally, without reprocessing earlier messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.functions.messages import HAS_SENDER
from threadtrace.plans.reports import participant_aggregates
from threadtrace.schemas import LONG, TEXT, TIME, schema
from threadtrace.sources.batch_store import BatchStore, StoredTable
from threadtrace.sources.workspace import materialize

_INCLUDED_EXPORTS_TABLE = StoredTable("included_exports", schema(export_id=LONG))
_REPORT_TABLE = StoredTable(
    "participant_report",
    schema(
        sender_email=TEXT,
        message_count=LONG,
        conversations_involved=LONG,
        export_count=LONG,
        first_seen=TIME,
        last_seen=TIME,
    ),
    keys=["sender_email"],
)


class ParticipantReport:
    """A persisted report that merges each complete export at most once.

    Conversations never span exports, so distinct conversation counts are additive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = BatchStore(spark, folder)

    def merge(self, messages: DataFrame) -> bool:
        """Merge new exports from ``messages`` into the report; return whether there were any."""
        incoming_ids = messages.select("export_id").distinct()
        new_exports = materialize(
            incoming_ids.join(self.included_exports(), "export_id", "left_anti")
        )
        if new_exports.isEmpty():
            return False
        new_aggregates = (
            messages.filter(HAS_SENDER)
            .groupBy("sender_email", "export_id")
            .agg(
                *participant_aggregates(),
                F.expr("1L AS export_count"),
                F.min("conversation_datetime").alias("first_seen"),
                F.max("conversation_datetime").alias("last_seen"),
            )
            .join(new_exports, "export_id")
        )
        upserts = (
            new_aggregates.unionByName(self.report(), allowMissingColumns=True)
            .groupBy("sender_email")
            .agg(
                F.sum("message_count").alias("message_count"),
                F.sum("conversations_involved").alias("conversations_involved"),
                F.sum("export_count").alias("export_count"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.count("export_id").alias("added"),
            )
            .filter("added > 0")
            .drop("added")
        )
        batch = self._store.next_batch()
        self._store.write(
            batch,
            {_REPORT_TABLE.name: upserts, _INCLUDED_EXPORTS_TABLE.name: new_exports},
        )
        self._store.snapshot_if_due(_REPORT_TABLE)
        return True

    def included_exports(self) -> DataFrame:
        return self._store.read(_INCLUDED_EXPORTS_TABLE)

    def report(self) -> DataFrame:
        return self._store.read(_REPORT_TABLE)
