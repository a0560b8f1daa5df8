"""Queries on exports that are already parsed into records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from threadtrace.plans import platforms, reconstruction, record_audit
from threadtrace.queries import inputs
from threadtrace.schemas import LONG
from threadtrace.sources import csv_tables
from threadtrace.sources.folders import child
from threadtrace.sources.message_files import load_messages
from threadtrace.sources.tables import read_table, write_table
from threadtrace.sources.workspace import output_path

log = logging.getLogger(__name__)


def record_ledger(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return every raw record with its row number, record type and block."""
    return reconstruction.record_ledger(inputs.read_raw_exports(spark, case_dir))


def block_metadata(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the identifiers and timestamp of every block, including those without messages."""
    return reconstruction.block_metadata(inputs.read_raw_exports(spark, case_dir))


def transform_export(spark: SparkSession, case_dir: str) -> DataFrame:
    """Rebuild the message table from the raw records."""
    return reconstruction.rebuild_messages(inputs.read_raw_exports(spark, case_dir))


def conversation_summary(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize the message count, participants and deletions of each rebuilt conversation."""
    return reconstruction.conversation_summary(inputs.read_raw_exports(spark, case_dir))


def run_totals(spark: SparkSession, case_dir: str) -> DataFrame:
    """Count the conversations and messages in the raw records."""
    return reconstruction.run_totals(conversation_summary(spark, case_dir))


def configured_transform(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the summary using per-export settings and report unsupported date formats."""
    register = inputs.register(spark, case_dir)
    report_path = output_path(spark, output_dir, "unsupported_date_formats")
    if n_skipped := write_table(
        platforms.unsupported_date_formats(register), report_path
    ).count():
        log.warning(
            "%d exports have an unsupported date format; see %s", n_skipped, report_path
        )
    summary = platforms.configured_summary(
        inputs.read_raw_exports(spark, case_dir), register
    )
    if output_dir:
        return write_table(summary, child(output_dir, "conversation_summary"))
    return summary


def date_format_audit(spark: SparkSession, case_dir: str) -> DataFrame:
    """Count the dates each candidate format parses per export, alongside the registered format."""
    records = read_table(spark, case_dir, "export_records")
    return platforms.date_format_audit(records, inputs.register(spark, case_dir))


def write_summary(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the conversation summary as CSV and read it back."""
    path = output_path(spark, output_dir, "conversation_summary")
    csv_tables.write_summary(conversation_summary(spark, case_dir), path)
    return csv_tables.read_csv(
        spark, path, csv_tables.summary_csv_schema(export_id=LONG)
    )


def write_messages(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rebuilt message table as CSV in source order and read it back."""
    path = output_path(spark, output_dir, "clean_messages")
    csv_tables.write_messages(transform_export(spark, case_dir), path)
    return load_messages(spark, path)


def parse_export_dates(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return every raw date string with its parsed timestamp."""
    return record_audit.parsed_dates(read_table(spark, case_dir, "export_records"))


def record_reconciliation(spark: SparkSession, case_dir: str) -> DataFrame:
    """Count each export's records by type, and the resulting conversations."""
    return record_audit.record_reconciliation(inputs.read_raw_exports(spark, case_dir))


def unrecognized_records(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records excluded from all outputs to a table for manual review and return it."""
    unrecognized = record_audit.unrecognized_records(
        inputs.read_raw_exports(spark, case_dir)
    )
    return write_table(
        unrecognized, output_path(spark, output_dir, "unrecognized_records")
    )


def metadata_conflicts(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find blocks with conflicting values for the same metadata label."""
    return record_audit.metadata_conflicts(inputs.read_raw_exports(spark, case_dir))


def metadata_quality(spark: SparkSession, case_dir: str) -> DataFrame:
    """Report conversations with irregular or missing identifiers and dates, per export."""
    return record_audit.metadata_quality(block_metadata(spark, case_dir))


def extraction_group_profile(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize the exports, blocks and time range of each extraction group (marker text)."""
    return record_audit.extraction_group_profile(block_metadata(spark, case_dir))


def message_provenance(spark: SparkSession, case_dir: str) -> DataFrame:
    """Trace each message and its inherited values back to their raw records."""
    return record_audit.message_provenance(inputs.read_raw_exports(spark, case_dir))


def block_fingerprints(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute the SHA-256 hash of every raw block."""
    return record_audit.block_fingerprints(inputs.read_raw_exports(spark, case_dir))
