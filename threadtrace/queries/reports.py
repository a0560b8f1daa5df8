"""Standard reports and temporal features computed from the stored message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.jobs import analyses
from threadtrace.jobs.participant_report import ParticipantReport
from threadtrace.plans import reports, temporal
from threadtrace.queries import inputs
from threadtrace.sources import csv_tables
from threadtrace.sources.message_files import load_messages
from threadtrace.sources.tables import table_path
from threadtrace.sources.workspace import new_work_folder, output_path


def conversations_with_deleted_messages(
    spark: SparkSession, case_dir: str
) -> DataFrame:
    """Return the conversations that contain deleted messages, with their deletion counts."""
    return reports.conversations_with_deleted_messages(inputs.messages(spark, case_dir))


def participant_activity(spark: SparkSession, case_dir: str) -> DataFrame:
    """Count messages and conversations per sender."""
    return reports.participant_activity(inputs.messages(spark, case_dir))


def conversation_volume(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each conversation's message count, participant count and deletion flag."""
    return reports.conversation_volume(inputs.messages(spark, case_dir))


def timeline_activity(spark: SparkSession, case_dir: str) -> DataFrame:
    """Messages per clock hour."""
    return reports.timeline_activity(inputs.messages(spark, case_dir))


def message_time_gaps(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return every message with the seconds since the previous one in its conversation."""
    return temporal.message_time_gaps(inputs.messages(spark, case_dir))


def conversation_duration(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each conversation's start time, end time and duration."""
    return temporal.conversation_duration(inputs.messages(spark, case_dir))


def burst_activity(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each conversation's share of messages sent within a minute of the previous one."""
    return temporal.burst_activity(inputs.messages(spark, case_dir))


def burst_threshold_sweep(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each export's burst metrics at five thresholds."""
    return temporal.burst_threshold_sweep(inputs.messages(spark, case_dir))


def burst_episodes(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find the individual message bursts within each conversation."""
    return temporal.burst_episodes(inputs.messages(spark, case_dir))


def sort_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Number all messages in a deterministic global reading order."""
    return temporal.reading_order(inputs.messages(spark, case_dir))


def reload_messages(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the message table as CSV and read it back."""
    path = output_path(spark, output_dir, "messages")
    csv_tables.write_csv(inputs.messages(spark, case_dir), path)
    return load_messages(spark, path)


def investigation_job(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the investigation job and return its four reports, each row with its rank."""
    output_dir = output_dir or new_work_folder(spark, "investigation")
    analyses.run_investigation_job(
        spark, table_path(case_dir, "stored_messages"), output_dir
    )
    return analyses.read_reports(spark, output_dir)


def features_job(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the features job and return its three tables as one row per conversation."""
    output_dir = output_dir or new_work_folder(spark, "features")
    analyses.run_features_job(
        spark, table_path(case_dir, "stored_messages"), output_dir
    )
    return analyses.read_features(spark, output_dir)


def refresh_participant_report(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge two batches of complete exports into the stored participant report and return it."""
    store = ParticipantReport(
        spark, output_dir or new_work_folder(spark, "participant_report")
    )
    for batch in inputs.split_at_median(inputs.messages(spark, case_dir), "export_id"):
        store.merge(batch)
    return store.report()
