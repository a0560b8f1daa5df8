"""Maintain the latest version of each export as exports are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.jobs.export import MESSAGES_TABLE, SUMMARY_TABLE
from threadtrace.plans.delivery_audit import get_latest_per_export
from threadtrace.plans.reconstruction import (
    RawExports,
    rebuild_messages,
    summarize_messages,
)
from threadtrace.plans.validation import assert_valid
from threadtrace.schemas import LONG, TIME, message_schema, schema, summary_schema
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from threadtrace.sources.batch_store import BatchStore, StoredTable
from threadtrace.sources.csv_tables import write_messages, write_summary
from threadtrace.sources.deliveries import file_verdicts
from threadtrace.sources.folders import child
from threadtrace.sources.workspace import materialize, scratch

_VERSIONS_TABLE = StoredTable(
    "versions",
    schema(
        export_id=LONG, received_at=TIME, file_id=LONG, stored_in=LONG, size_bytes=LONG
    ),
    keys=["export_id"],
)
_BATCH_SIZES_TABLE = StoredTable("batch_sizes", schema(batch_bytes=LONG))
_SOURCE_COLUMNS = {"export_id": LONG, "file_id": LONG}
_MESSAGE_HISTORY_TABLE = StoredTable(
    "message_history", message_schema(**_SOURCE_COLUMNS)
)
_SUMMARY_HISTORY_TABLE = StoredTable(
    "summary_history", summary_schema(**_SOURCE_COLUMNS)
)


class CurrentExports:
    """Message and summary tables for the latest well-formed delivery of each export.

    Each batch writes the rows of the exports it updates; the ``versions`` table maps each export to
    its source file and batch. Superseded rows disappear from both tables as soon as a batch
    commits, but their files remain on disk as history. Once more than half of a batch is
    superseded, the rest is compacted into the new batch and the old one is never read again. Read
    amplification is therefore at most 2x, regardless of the length of the history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = BatchStore(spark, folder)

    def upsert(
        self, chunks: DataFrame, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
    ) -> bool:
        """Upsert a batch of deliveries and return whether anything changed.

        Malformed files and files that are not newer than the current version are ignored, so the
        upsert is idempotent and batches may arrive in any order.
        """
        with scratch(self._store.spark):
            current_versions = materialize(self.versions())
            updates = materialize(
                _select_newer_files(
                    current_versions, file_verdicts(chunks).filter("well_formed")
                )
            )
            if updates.isEmpty():
                return False
            flagged_chunks = chunks.withColumn("well_formed", F.lit(True))
            contents = flagged_chunks.join(updates, "file_id", "left_semi")
            exports = RawExports.from_deliveries(
                contents, settings.missing_tokens, list(_SOURCE_COLUMNS), updates
            )
            unchanged = current_versions.join(updates, "export_id", "left_anti")
            self._write_batch(
                updates, rebuild_messages(exports, settings), self._stranded(unchanged)
            )
        return True

    def _write_batch(
        self, updates: DataFrame, messages: DataFrame, to_compact: DataFrame
    ) -> None:
        batch = self._store.next_batch()
        rows = messages.union(self._rows_of(_MESSAGE_HISTORY_TABLE, to_compact))
        staged = assert_valid(
            self._store.stage(_MESSAGE_HISTORY_TABLE.name, batch, rows)
        )
        versions = updates.unionByName(to_compact.drop("stored_in"))
        self._store.write(
            batch,
            {
                _SUMMARY_HISTORY_TABLE.name: summarize_messages(
                    staged, list(_SOURCE_COLUMNS)
                ),
                _VERSIONS_TABLE.name: versions.withColumn(
                    "stored_in", F.lit(batch).cast("long")
                ),
                _BATCH_SIZES_TABLE.name: versions.agg(
                    F.sum("size_bytes").alias("batch_bytes")
                ),
            },
        )
        self._store.snapshot_if_due(_VERSIONS_TABLE)

    def _stranded(self, unchanged: DataFrame) -> DataFrame:
        """Return the versions to compact: those in batches where under half the bytes are live."""
        live_bytes = dict(unchanged.groupBy("stored_in").sum("size_bytes").collect())
        batch_sizes = (
            self._store.batches(_BATCH_SIZES_TABLE, live_bytes)
            .select("batch", "batch_bytes")
            .collect()
        )
        sparse_batches = [
            batch for batch, size in batch_sizes if 2 * live_bytes[batch] < size
        ]
        return unchanged.filter(F.col("stored_in").isin(sparse_batches))

    def versions(self) -> DataFrame:
        """Return the current source file of each export."""
        return self._store.read(_VERSIONS_TABLE)

    def messages(self) -> DataFrame:
        return self._rows_of(_MESSAGE_HISTORY_TABLE, self.versions())

    def summary(self) -> DataFrame:
        return self._rows_of(_SUMMARY_HISTORY_TABLE, self.versions())

    def publish(self, output_dir: str) -> None:
        """Write both current tables as CSV for the analysis jobs and other downstream consumers."""
        write_messages(
            self.messages().drop("file_id"), child(output_dir, MESSAGES_TABLE)
        )
        write_summary(self.summary().drop("file_id"), child(output_dir, SUMMARY_TABLE))

    def _rows_of(self, table: StoredTable, versions: DataFrame) -> DataFrame:
        export_batches = versions.selectExpr("export_id", "stored_in AS batch")
        batches = [
            batch for (batch,) in export_batches.select("batch").distinct().collect()
        ]
        rows = self._store.batches(table, batches).join(
            export_batches, ["export_id", "batch"], "left_semi"
        )
        return rows.select(*table.schema.names)


def _select_newer_files(current_versions: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest file for each export, unless its current version is at least as new."""
    versions = current_versions.selectExpr(
        "export_id", "struct(received_at, file_id) AS held"
    )
    return (
        get_latest_per_export(files, "size_bytes")
        .join(versions, "export_id", "left")
        .filter("held IS NULL OR struct(received_at, file_id) > held")
        .drop("held")
    )
