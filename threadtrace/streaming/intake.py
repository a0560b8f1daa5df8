"""Ingest export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.jobs.export import (
    FILES_TABLE,
    MESSAGES_TABLE,
    QUARANTINE_TABLE,
    SUMMARY_TABLE,
    build_ordered_messages,
)
from threadtrace.plans.reconstruction import summarize_messages
from threadtrace.plans.validation import assert_valid
from threadtrace.schemas import LONG, TIME, message_schema, schema, summary_schema
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from threadtrace.sources.batch_store import StoredTable
from threadtrace.sources.csv_files import assign_file_ids
from threadtrace.sources.deliveries import (
    ValidatedDeliveries,
    validate_files,
    filter_new_files,
    read_listed,
)
from threadtrace.sources.raw_files import list_files, poll_folder
from threadtrace.sources.workspace import cached
from threadtrace.streaming.base import StreamJob

_SOURCE_COLUMN_TYPES = {"file_id": LONG, "export_id": LONG, "received_at": TIME}
_INGESTED_FILES = StoredTable(FILES_TABLE, schema(file_id=LONG, received_at=TIME))


class ExportIntake(StreamJob):
    """Appends each file's messages and summary exactly once and quarantines malformed files."""

    reads = "export_files"
    table = StoredTable(SUMMARY_TABLE, summary_schema(**_SOURCE_COLUMN_TYPES))

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def watch_csv(self, landing_dir: str) -> DataFrame:
        """Like ``watch``, but poll ``landing_dir`` for CSV files of any size or name.

        On each trigger, tasks list the folder and read the files that are not yet in the ``files``
        table, so a file should be moved into the folder only after it is fully written.
        """
        return poll_folder(self.spark, landing_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if "content" in batch_df.columns:
            chunks = validate_files(batch_df)
        else:
            listing = list_files(
                batch_df.sparkSession, *(row.folder for row in batch_df.collect())
            )
            new_files = filter_new_files(
                assign_file_ids(listing), self.store.read(_INGESTED_FILES)
            )
            if new_files.isEmpty():
                return
            # Idle triggers consume no batch ID. On replay, already ingested files are filtered out.
            chunks = read_listed(new_files)
            batch_id = self.store.next_batch()
        deliveries = ValidatedDeliveries.of(chunks)
        with cached(
            build_ordered_messages(
                deliveries, self.settings, list(_SOURCE_COLUMN_TYPES)
            )
        ) as messages:
            tables = {
                MESSAGES_TABLE: assert_valid(messages),
                SUMMARY_TABLE: summarize_messages(messages, list(_SOURCE_COLUMN_TYPES)),
                FILES_TABLE: deliveries.files,
                QUARANTINE_TABLE: deliveries.quarantine,
            }
            self.store.write(batch_id, tables)

    def messages(self) -> DataFrame:
        return self.store.read(
            StoredTable(MESSAGES_TABLE, message_schema(**_SOURCE_COLUMN_TYPES))
        )
