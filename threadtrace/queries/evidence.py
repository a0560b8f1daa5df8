"""Queries on data integrity and deletions in the stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.plans import deletions, integrity, validation
from threadtrace.queries import inputs
from threadtrace.sources.tables import read_table


def validate_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Run the output checks on each export and report the results and first failure."""
    return validation.validation_report(
        inputs.read_unvalidated_messages(spark, case_dir)
    )


def message_table_audit(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find messages that are duplicated or have incorrect derived columns."""
    return integrity.message_table_audit(inputs.messages(spark, case_dir))


def missing_sequence_ranges(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find gaps in each conversation's message sequence numbers."""
    return integrity.missing_sequence_ranges(inputs.messages(spark, case_dir))


def out_of_order_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find messages with an earlier timestamp than a preceding message."""
    return integrity.out_of_order_messages(inputs.messages(spark, case_dir))


def reused_conversation_ids(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find platform IDs that occur in multiple conversations."""
    return integrity.reused_conversation_ids(inputs.messages(spark, case_dir))


def sender_spelling_variants(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find sender addresses that differ only in letter case."""
    return integrity.sender_spelling_variants(inputs.messages(spark, case_dir))


def message_length_outliers(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find messages that are empty or unusually long for their export."""
    return integrity.message_length_outliers(inputs.messages(spark, case_dir))


def export_coverage(spark: SparkSession, case_dir: str) -> DataFrame:
    """Reconcile the export register with the stored files, records and messages."""
    table_names = (
        "export_register",
        "export_files",
        "export_records",
        "stored_messages",
    )
    return integrity.export_coverage(
        *(read_table(spark, case_dir, name) for name in table_names)
    )


def deletion_share(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute deletions as a share of each conversation's total message count."""
    return deletions.deletion_share(inputs.messages(spark, case_dir))


def sender_deletion_profile(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize the frequency and timing of deleted messages per sender."""
    return deletions.sender_deletion_profile(inputs.messages(spark, case_dir))


def deleted_message_context(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each deleted message with the nearest readable messages before and after it."""
    return deletions.deleted_message_context(inputs.messages(spark, case_dir))


def deletion_runs(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find runs of consecutive deleted messages."""
    return deletions.deletion_runs(inputs.messages(spark, case_dir))


def deleted_text_in_other_copies(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find deleted messages whose text can be recovered from another export."""
    return deletions.deleted_text_in_other_copies(inputs.messages(spark, case_dir))
