"""Explicit schemas for input and output tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
REAL = DoubleType()
TIME = TimestampNTZType()

# UIDs are not unique across exports, so both keys must include export_id.
CONVERSATION_KEY = ["export_id", "conversation_uid"]
MESSAGE_KEY = ["export_id", "row_num"]

# Message table columns required by the analyses.
REQUIRED_COLUMNS = (
    "conversation_id",
    "platform_call_id",
    "conversation_datetime",
    "sender_email",
    "message_text",
    "message_sequence",
)


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def message_schema(**source: DataType) -> StructType:
    """Build the message schema, with the export-identifying ``source`` columns first."""
    return schema(
        **source,
        extraction_group_id=TEXT,
        conversation_uid=TEXT,
        conversation_block_id=LONG,
        conversation_id=TEXT,
        conversation_id_is_uuid=FLAG,
        platform_call_id=TEXT,
        conversation_datetime=TIME,
        sender_email=TEXT,
        message_text=TEXT,
        message_len=LONG,
        message_status=TEXT,
        has_deleted_in_conversation=FLAG,
        message_sequence=LONG,
        row_num=LONG,
        conv_seq=LONG,
    )


def summary_schema(**source: DataType) -> StructType:
    """Build the summary schema, with the export-identifying ``source`` columns first."""
    return schema(
        **source,
        conv_seq=LONG,
        extraction_group_id=TEXT,
        conversation_uid=TEXT,
        conversation_id=TEXT,
        platform_call_id=TEXT,
        conversation_datetime=TIME,
        message_count=LONG,
        participants=ArrayType(TEXT),
        deleted_count=LONG,
        has_deleted_messages=FLAG,
    )


CASE_TABLES = {
    "export_records": schema(export_id=LONG, file_offset=LONG, col1=TEXT, col2=TEXT),
    "export_files": schema(
        file_id=LONG, export_id=LONG, file_name=TEXT, received_at=TIME, content=TEXT
    ),
    "stored_messages": message_schema(export_id=LONG),
    "message_log": schema(
        export_id=LONG,
        row_num=LONG,
        conversation_uid=TEXT,
        conversation_datetime=TIME,
        sender_email=TEXT,
        message_status=TEXT,
    ),
    "export_register": schema(
        export_id=LONG,
        matter_id=LONG,
        custodian_email=TEXT,
        collected_at=TIME,
        datetime_format=TEXT,
        deleted_marker=TEXT,
    ),
    "legal_holds": schema(
        hold_id=LONG, custodian_email=TEXT, starts_at=TIME, ends_at=TIME
    ),
    "review_labels": schema(
        review_id=LONG,
        export_id=LONG,
        conversation_uid=TEXT,
        reviewed_at=TIME,
        relevant=FLAG,
    ),
    "search_terms": schema(term_id=LONG, term=TEXT),
}

ANALYSIS_TABLES = {
    "conversations_with_deleted_messages": schema(
        export_id=LONG,
        conversation_uid=TEXT,
        deleted_message_count=LONG,
        total_messages=LONG,
    ),
    "participant_activity": schema(
        sender_email=TEXT, message_count=LONG, conversations_involved=LONG
    ),
    "conversation_volume": schema(
        export_id=LONG,
        conversation_uid=TEXT,
        message_count=LONG,
        participant_count=LONG,
        has_deleted=FLAG,
    ),
    "timeline_activity": schema(hour=TIME, message_count=LONG),
    "message_time_gaps": schema(
        export_id=LONG,
        conversation_uid=TEXT,
        sender_email=TEXT,
        conversation_datetime=TIME,
        message_sequence=LONG,
        time_gap_seconds=REAL,
        message_status=TEXT,
    ),
    "conversation_duration": schema(
        export_id=LONG,
        conversation_uid=TEXT,
        conversation_start=TIME,
        conversation_end=TIME,
        message_count=LONG,
        participant_count=LONG,
        has_deleted=FLAG,
        conversation_duration_seconds=REAL,
    ),
    "burst_activity": schema(
        export_id=LONG,
        conversation_uid=TEXT,
        burst_message_count=LONG,
        total_messages=LONG,
        burst_ratio=REAL,
        burst_threshold_seconds=LONG,
    ),
}
