"""Test conversation reconstruction on example exports. All records are synthetic."""

import hashlib
from datetime import datetime

import pytest

from tests.helpers import to_multiset, export_records, make_df, collect_rows, select
from threadtrace.functions.records import CALL_LABEL, DATE_LABEL, ID_LABEL
from threadtrace.plans import platforms, record_audit, reports, temporal
from threadtrace.plans.integrity import message_table_audit
from threadtrace.plans.reconstruction import (
    RawExports,
    conversation_summary,
    rebuild_messages,
    summarize_messages,
)
from threadtrace.queries import check_sql, records
from threadtrace.schemas import LONG, message_schema, summary_schema
from threadtrace.settings import DATETIME_FORMAT, DELETED_MARKER, ExportSettings

SAMPLE_UUID = "123e4567-e89b-12d3-a456-426614174000"
PRE_EPOCH_TIME = datetime(1969, 1, 2, 16, 5, 6)
DST_GAP_TIME = datetime(2019, 3, 10, 2, 30)
EXPORT_FIELDS = [
    ("pre@x.io", "early"),
    ("APD7", None),
    (ID_LABEL, None),
    (ID_LABEL, SAMPLE_UUID),
    (ID_LABEL, "0-late"),
    ("b@x.io", "hi"),
    ("B@x.io", None),
    ("b@x.io", DELETED_MARKER),
    ("not-an-email", "lost"),
    (DATE_LABEL, "1/2/69 4:05:06 PM"),
    ("APD7", None),
    ("APD7", None),
    (DATE_LABEL, "2/30/19 1:00:00 AM"),
    ("b@x.io", "[deleted message]"),
    ("c@x.io", "😀"),
    ("APD8", None),
    (CALL_LABEL, "007"),
    (DATE_LABEL, "3/10/19 2:30:00 AM"),
    ("c@x.io", None),
    ("c@x.io", None),
]


def make_raw_exports(spark, fields) -> RawExports:
    return RawExports.from_records(
        make_df(spark, "export_records", export_records(fields)[::-1])
    )


def test_rebuilt_messages_match_expected_schema_and_rows(spark, either_tuning):
    messages = rebuild_messages(make_raw_exports(spark, EXPORT_FIELDS))
    assert (
        messages.schema.simpleString() == message_schema(export_id=LONG).simpleString()
    )
    block_0 = (1, None, None, 0, None, False, None, None)
    block_1 = (1, "APD7", "APD7-1", 1, SAMPLE_UUID, True, None, PRE_EPOCH_TIME)
    block_3 = (1, "APD7", "APD7-3", 3, None, False, None, None)
    block_4 = (1, "APD8", "APD8-4", 4, None, False, "007", DST_GAP_TIME)
    assert collect_rows(messages.orderBy("row_num")) == [
        (*block_0, "pre@x.io", "early", 5, "normal", False, 1, 1, 0),
        (*block_1, "b@x.io", "hi", 2, "normal", True, 1, 6, 1),
        (*block_1, "B@x.io", "", 0, "normal", True, 2, 7, 1),
        (*block_1, "b@x.io", DELETED_MARKER, 17, "deleted", True, 3, 8, 1),
        (*block_3, "b@x.io", "[deleted message]", 17, "normal", False, 1, 14, 3),
        (*block_3, "c@x.io", "😀", 1, "normal", False, 2, 15, 3),
        (*block_4, "c@x.io", "", 0, "normal", False, 1, 19, 4),
        (*block_4, "c@x.io", "", 0, "normal", False, 2, 20, 4),
    ]


def test_summary_from_records_matches_summary_from_messages(spark, either_tuning):
    exports = make_raw_exports(spark, EXPORT_FIELDS)
    summary = conversation_summary(exports)
    assert (
        summary.schema.simpleString() == summary_schema(export_id=LONG).simpleString()
    )
    assert collect_rows(summary.orderBy("conv_seq")) == [
        (1, 0, None, None, None, None, None, 1, ["pre@x.io"], 0, False),
        (
            1,
            1,
            "APD7",
            "APD7-1",
            SAMPLE_UUID,
            None,
            PRE_EPOCH_TIME,
            3,
            ["B@x.io", "b@x.io"],
            1,
            True,
        ),
        (1, 3, "APD7", "APD7-3", None, None, None, 2, ["b@x.io", "c@x.io"], 0, False),
        (1, 4, "APD8", "APD8-4", None, "007", DST_GAP_TIME, 2, ["c@x.io"], 0, False),
    ]
    assert to_multiset(summarize_messages(rebuild_messages(exports))) == to_multiset(
        summary
    )


@pytest.mark.parametrize(
    ("analysis", "expected"),
    [
        (reports.conversations_with_deleted_messages, [(1, "APD7-1", 1, 1)]),
        (
            reports.participant_activity,
            [("b@x.io", 3, 2), ("c@x.io", 1, 2), ("pre@x.io", 1, 0), ("B@x.io", 0, 1)],
        ),
        (
            reports.conversation_volume,
            [
                (1, "APD7-1", 2, 2, True),
                (1, "APD7-3", 2, 2, False),
                (1, "APD8-4", 0, 1, False),
            ],
        ),
        (
            reports.timeline_activity,
            [(datetime(1969, 1, 2, 16), 3), (datetime(2019, 3, 10, 2), 2)],
        ),
        (
            temporal.conversation_duration,
            [
                (1, "APD7-1", PRE_EPOCH_TIME, PRE_EPOCH_TIME, 2, 2, True, 0.0),
                (1, "APD7-3", None, None, 2, 2, False, None),
                (1, "APD8-4", DST_GAP_TIME, DST_GAP_TIME, 0, 1, False, 0.0),
            ],
        ),
        (
            temporal.burst_activity,
            [
                (1, "APD7-1", 2, 2, 1.0, 60),
                (1, "APD7-3", 0, 2, 0.0, 60),
                (1, "APD8-4", 1, 0, float("inf"), 60),
            ],
        ),
    ],
)
def test_analyses_on_rebuilt_messages(spark, analysis, expected):
    assert to_multiset(
        analysis(rebuild_messages(make_raw_exports(spark, EXPORT_FIELDS)))
    ) == to_multiset(expected)


def test_custom_datetime_format_and_deleted_marker(spark):
    settings = ExportSettings("%d.%m.%Y %H:%M", "(*)")
    fields = [
        ("APD1", ""),
        ("a@b.io", "(*)"),
        ("a@b.io", DELETED_MARKER),
        (DATE_LABEL, "2.1.2024 7:05"),
    ]
    messages = rebuild_messages(make_raw_exports(spark, fields), settings).orderBy(
        "row_num"
    )
    timestamp = datetime(2024, 1, 2, 7, 5)
    actual = collect_rows(messages.select("message_status", "conversation_datetime"))
    assert actual == [("deleted", timestamp), ("normal", timestamp)]


def test_non_string_fields_are_cast_to_string(spark):
    raw_df = spark.sql("SELECT 1L export_id, 0L file_offset, 'a@b.io' col1, 42 col2")
    messages = rebuild_messages(RawExports.from_records(raw_df))
    assert collect_rows(messages.select("message_text", "message_len")) == [("42", 2)]


def test_rebuilt_messages_pass_the_audit(spark, sample_case):
    assert message_table_audit(records.transform_export(spark, sample_case)).isEmpty()


def test_fingerprints_depend_on_content_only(spark, either_tuning):
    block = [("APD5", None), ("a@b.io", "😀"), (None, ""), ("x", "y")]
    fingerprints = record_audit.block_fingerprints(
        make_raw_exports(spark, [*block, *block, ("APD5", "")])
    )
    serialized_blocks = ["4:APD5-6:a@b.io1:😀-0:1:x1:y"] * 2 + ["4:APD50:"]
    expected = [
        (hashlib.sha256(text.encode()).hexdigest(),) for text in serialized_blocks
    ]
    assert (
        collect_rows(fingerprints.orderBy("conv_seq").select("fingerprint")) == expected
    )


def test_configured_transform_applies_per_export_settings(spark, any_case):
    blocks = select(
        any_case,
        f"""SELECT export_id, conv_seq, coalesce(datetime_format, '{DATETIME_FORMAT}'),
                arg_min(col2, file_offset) FILTER (col1 = '{DATE_LABEL}'),
                count(*) FILTER (
                    kind = 'message'
                    AND coalesce(col2, '') = coalesce(deleted_marker, '{DELETED_MARKER}'))
            FROM ({check_sql.load_sql("classified_records")})
            LEFT JOIN export_register USING (export_id)
            GROUP BY ALL HAVING bool_or(kind = 'message')""",
    )
    summary = select(any_case, check_sql.load_sql("conversation_summary"))
    default_summary_by_key = {row[:2]: row for row in summary}
    expected = []
    for export_id, conv_seq, datetime_format, datetime_text, deleted_count in blocks:
        row = default_summary_by_key[export_id, conv_seq]
        try:
            timestamp = (
                row[6]
                if datetime_format == DATETIME_FORMAT
                else datetime.strptime(datetime_text or "", datetime_format)
            )
        except ValueError:
            timestamp = None
        if "%B" not in datetime_format:
            expected.append(
                (*row[:6], timestamp, *row[7:9], deleted_count, deleted_count > 0)
            )
    assert to_multiset(records.configured_transform(spark, any_case)) == to_multiset(
        expected
    )


def test_unsupported_formats_are_reported(spark, awkward_case, caplog):
    export_register = spark.read.parquet(f"{awkward_case}/export_register.parquet")
    assert collect_rows(platforms.unsupported_date_formats(export_register)) == [
        (21, "%d %B %Y")
    ]
    records.configured_transform(spark, awkward_case)
    assert "1 exports have an unsupported date format" in caplog.text
