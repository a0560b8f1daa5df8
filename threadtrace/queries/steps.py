"""Queries that return the individual steps of the standard jobs alongside their inputs.

When a figure is challenged, these queries let an examiner check one rule at a time over the whole
case. They expose the code that the jobs run and add no logic of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.functions import records as rules
from threadtrace.functions.messages import IS_DELETED
from threadtrace.functions.times import hour_start
from threadtrace.jobs import analyses, full_case
from threadtrace.operators.numbering import with_position
from threadtrace.plans import temporal, validation
from threadtrace.plans.reports import REPORTS
from threadtrace.queries import inputs, records, reports
from threadtrace.schemas import CONVERSATION_KEY, MESSAGE_KEY
from threadtrace.sources import csv_tables, message_files
from threadtrace.sources.folders import child
from threadtrace.sources.tables import read_table, table_path
from threadtrace.sources.workspace import (
    materialize,
    new_work_folder,
    create_temp_folder,
)


def _message_columns(spark: SparkSession, case_dir: str, *columns: str) -> DataFrame:
    return records.transform_export(spark, case_dir).select(*MESSAGE_KEY, *columns)


def _summary_columns(spark: SparkSession, case_dir: str, *columns: str) -> DataFrame:
    return records.conversation_summary(spark, case_dir).select(
        "export_id", "conv_seq", *columns
    )


def raw_as_strings(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the raw records used for reconstruction, with both fields as strings."""
    return inputs.read_raw_exports(spark, case_dir).records


def block_start_flag(spark: SparkSession, case_dir: str) -> DataFrame:
    """Flag whether each record is a block start marker."""
    is_block_start = rules.is_marker(F.col("col1")).alias("is_conv_start")
    raw_records = read_table(spark, case_dir, "export_records")
    return raw_records.select("export_id", "file_offset", "col1", is_block_start)


def message_filter(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the records classified as messages."""
    return read_table(spark, case_dir, "export_records").filter(
        rules.is_sender(F.col("col1"))
    )


def row_lineage(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each record's row number within its export."""
    return records.record_ledger(spark, case_dir).select(
        "export_id", "file_offset", "row_num"
    )


def block_sequence(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the sequence number of each record's block."""
    return records.record_ledger(spark, case_dir).select(
        "export_id", "file_offset", "conv_seq"
    )


def extraction_group(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each record's extraction group ID, inherited from its block's marker."""
    return records.record_ledger(spark, case_dir).select(
        *MESSAGE_KEY, "extraction_group_id"
    )


def parse_datetime(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each block's effective date string and its parsed timestamp."""
    blocks = records.block_metadata(spark, case_dir)
    return blocks.select(
        "export_id", "conv_seq", "datetime_raw", "conversation_datetime"
    )


def message_fields(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's sender and text."""
    return _message_columns(spark, case_dir, "sender_email", "message_text")


def message_status(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's text and the deletion status derived from it."""
    return _message_columns(spark, case_dir, "message_text", "message_status")


def message_length(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's length in code points."""
    return _message_columns(spark, case_dir, "message_text", "message_len")


def message_sequence(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's sequence number within its block."""
    return _message_columns(spark, case_dir, "conv_seq", "message_sequence")


def conversation_block_id(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the internal ID of each message's block."""
    return _message_columns(spark, case_dir, "conv_seq", "conversation_block_id")


def conversation_uid(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's human-readable conversation UID and its two components."""
    return _message_columns(
        spark, case_dir, "extraction_group_id", "conv_seq", "conversation_uid"
    )


def uuid_flag(spark: SparkSession, case_dir: str) -> DataFrame:
    """Flag whether each message's platform conversation ID matches the UUID format."""
    return _message_columns(
        spark, case_dir, "conversation_id", "conversation_id_is_uuid"
    )


def conversation_deleted_flag(spark: SparkSession, case_dir: str) -> DataFrame:
    """Flag whether each message's block contains a deleted message."""
    return _message_columns(spark, case_dir, "conv_seq", "has_deleted_in_conversation")


def clean_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Validate the rebuilt message table and return it in source order."""
    messages = materialize(records.transform_export(spark, case_dir))
    return validation.assert_valid(messages).orderBy(*MESSAGE_KEY)


def source_order(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's row position in the output message table."""
    return with_position(_message_columns(spark, case_dir), *map(F.asc, MESSAGE_KEY))


def participant_list(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the distinct senders of each block, sorted by code point."""
    return _summary_columns(spark, case_dir, "participants")


def summary_deleted_flag(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each block's deleted message count and deletion flag."""
    return _summary_columns(spark, case_dir, "deleted_count", "has_deleted_messages")


def check_required_columns(spark: SparkSession, case_dir: str) -> DataFrame:
    """Count the nulls in each column that the analyses require."""
    return validation.required_column_nulls(
        inputs.read_unvalidated_messages(spark, case_dir)
    )


def check_sender_not_null(spark: SparkSession, case_dir: str) -> DataFrame:
    """Run only the non-null sender check on each export."""
    messages = inputs.read_unvalidated_messages(spark, case_dir)
    return validation.validation_report(messages, checks=[validation.SENDER_CHECK])


def check_sequence_positive(spark: SparkSession, case_dir: str) -> DataFrame:
    """Run only the positive sequence number check on each export."""
    messages = inputs.read_unvalidated_messages(spark, case_dir)
    return validation.validation_report(messages, checks=[validation.SEQUENCE_CHECK])


def load_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Round-trip the stored messages through CSV, parsing timestamps as the analysis jobs do."""
    path = child(create_temp_folder(spark, "messages"), "clean_messages")
    csv_tables.write_csv(inputs.messages(spark, case_dir), path)
    return message_files.load_messages(spark, path)


def deleted_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the stored messages classified as deleted."""
    return inputs.messages(spark, case_dir).filter(IS_DELETED)


def hour_bucket(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's timestamp and hourly bucket."""
    timestamp = F.col("conversation_datetime")
    messages = inputs.messages(spark, case_dir)
    return messages.select(*MESSAGE_KEY, timestamp, hour_start(timestamp).alias("hour"))


def time_gaps(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each message's time gap and the previous timestamp it is measured from."""
    messages = inputs.messages(spark, case_dir)
    return temporal.with_time_gaps(
        messages.select(*CONVERSATION_KEY, *temporal.TIME_ORDER)
    )


def burst_flag(spark: SparkSession, case_dir: str) -> DataFrame:
    """Flag whether each message's time gap is within the burst threshold."""
    return temporal.with_burst_flag(time_gaps(spark, case_dir))


def seconds_between(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each conversation's start time, end time and duration in seconds."""
    return reports.conversation_duration(spark, case_dir).select(
        *CONVERSATION_KEY,
        "conversation_start",
        "conversation_end",
        "conversation_duration_seconds",
    )


def burst_ratio(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each conversation's burst ratio with its burst and total message counts."""
    return reports.burst_activity(spark, case_dir).drop("burst_threshold_seconds")


def rank_reports(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return the rank and ranking measure of every row in the three ranked reports."""
    messages = inputs.messages(spark, case_dir)
    rankings = (
        with_position(report.build(messages), *report.order()).selectExpr(
            f"'{name}' AS report",
            "position",
            f"{report.measure} AS measure",
            *report.keys,
        )
        for name, report in REPORTS.items()
        if report.measure
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rankings
    )


def sort_timeline(spark: SparkSession, case_dir: str) -> DataFrame:
    """Number the timeline's hourly buckets in chronological order."""
    timeline = REPORTS["timeline_activity"]
    return with_position(
        timeline.build(inputs.messages(spark, case_dir)), *timeline.order()
    )


def write_reports(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all seven analysis tables as CSV and return their control totals."""
    output_dir = output_dir or new_work_folder(spark, "analyses")
    specs = [*analyses.build_report_analyses(), analyses.build_temporal_analysis()]
    analyses.write_analyses(
        spark, table_path(case_dir, "stored_messages"), output_dir, *specs
    )
    table_names = [name for spec in specs for name in spec.tables]
    return full_case.compute_control_totals(spark, output_dir, table_names)
