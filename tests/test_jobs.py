"""File-based integration tests for the batch jobs. All exports, valid or malformed, are synthetic."""

import csv
import hashlib
from functools import partial
from pathlib import Path

import pytest

from tests.helpers import (
    timestamp_at,
    to_multiset,
    make_delivery,
    read_file_contents,
    make_df,
    write_landing_files,
    make_message,
    collect_rows,
    write_rows,
)
from threadtrace.jobs import analyses, custody, export, resumable_export
from threadtrace.jobs.full_case import run_full_case_job
from threadtrace.jobs.participant_report import ParticipantReport
from threadtrace.jobs.redelivery import CurrentExports
from threadtrace.jobs.review_delivery import write_review_set
from threadtrace.plans.validation import ValidationError
from threadtrace.queries import inputs
from threadtrace.schemas import message_schema, summary_schema
from threadtrace.sources.batch_store import BatchStore
from threadtrace.sources.deliveries import (
    ValidatedDeliveries,
    validate_files,
    read_deliveries,
)
from threadtrace.sources.folders import child
from threadtrace.sources.message_files import load_messages

VALID_CSV = (
    "APD4\r\nPlatform Call ID:,007\r\nDate and time:,3/10/24 2:30:00 AM\r\n"
    'bo@b.test," one, ""two""\r\nAPD5 "\r\n\r\nann@a.test,[Deleted Message]\r\nbo@b.test,NA\r\n'
)
MALFORMED_CSV = 'APD1\nann@a.test,"cut off'


def read_csv_rows(table_dir: Path) -> list[dict]:
    """Read a CSV table with the standard library, as a non-Spark consumer would."""
    rows = []
    for path in sorted(table_dir.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_export_and_investigation_jobs_end_to_end(spark, tmp_path, either_tuning):
    files = {
        "file_id=1/a.csv": VALID_CSV * 5,
        "file_id=2/a.csv": VALID_CSV,
        "bad file.csv": MALFORMED_CSV,
    }
    source = write_landing_files(tmp_path / "in", files)
    output = tmp_path / "out"
    source_snapshot = read_file_contents(source)

    assert export.run_export_job(spark, source, output) == (6, 18, 3, 1)

    assert read_file_contents(source) == source_snapshot
    messages = read_csv_rows(output / "clean_messages")
    expected_texts = [' one, "two"\r\nAPD5 ', "[Deleted Message]", ""]
    assert [row["message_text"] for row in messages] == expected_texts * 6
    assert [row["row_num"] for row in messages[-5:]] == ["29", "30", "4", "5", "6"]
    summary = read_csv_rows(output / "conversation_summary")
    assert [row["conv_seq"] for row in summary] == list("123451")
    assert summary[0]["participants"] == "['ann@a.test', 'bo@b.test']"
    assert summary[0]["platform_call_id"] == "007"
    assert summary[0]["conversation_datetime"] == "2024-03-10 02:30:00"
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert collect_rows(quarantine_df.select("verdict", "content")) == [
        ("unclosed_quote", MALFORMED_CSV)
    ]

    analyses.run_investigation_job(spark, output / "clean_messages", output)
    assert [
        list(row.values()) for row in read_csv_rows(output / "participant_activity")
    ] == [
        ["ann@a.test", "6", "6"],
        ["bo@b.test", "6", "6"],
    ]


def test_single_export_does_not_require_source_column(spark, tmp_path):
    source = write_landing_files(tmp_path / "in", {"chat.csv": VALID_CSV})
    output = tmp_path / "out"
    assert export.run_single_export(spark, source / "chat.csv", output) == (1, 3, 1, 0)
    analyses.run_features_job(spark, output / "clean_messages", output)
    assert list(read_csv_rows(output / "clean_messages")[0]) == message_schema().names
    assert (
        list(read_csv_rows(output / "conversation_summary")[0])
        == summary_schema().names
    )
    assert [list(row.values()) for row in read_csv_rows(output / "burst_activity")] == [
        ["APD4-1", "2", "2", "1.0", "60"]
    ]


@pytest.mark.parametrize(
    ("name", "error"),
    [("", "more than one file"), ("bad.csv", "unclosed_quote in record 2")],
)
def test_single_export_rejects_multiple_or_malformed_files(
    spark, tmp_path, name, error
):
    source = write_landing_files(
        tmp_path / "in", {"chat.csv": VALID_CSV, "bad.csv": MALFORMED_CSV}
    )
    with pytest.raises(ValueError, match=error):
        export.run_single_export(spark, source / name, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("dropped", [[], ["conversation_id"]])
def test_nothing_is_written_if_validation_fails(spark, tmp_path, dropped):
    invalid_df = make_df(spark, "stored_messages", [make_message(1, sender=None)]).drop(
        *dropped
    )
    validated = ValidatedDeliveries.of(
        validate_files(make_df(spark, "export_files", [make_delivery(1, VALID_CSV)]))
    )
    with pytest.raises(ValidationError):
        export.write_export_tables(
            invalid_df, ["export_id"], validated, partial(child, tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("source", "output"), [("in", "in/out"), ("out/files/in", "out")]
)
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, source, output):
    with pytest.raises(ValueError, match="must not contain each other"):
        export.run_export_job(
            spark,
            write_landing_files(tmp_path / source, {"a.csv": VALID_CSV}),
            tmp_path / output,
        )


def test_rerun_replaces_tables_and_archives_previous_versions(spark, tmp_path):
    output = tmp_path / "out"
    first_source = write_rows(
        tmp_path / "1.parquet", "stored_messages", [make_message(1, block=7)]
    )
    rows = [
        make_message(1, block=2, time=timestamp_at(5)),
        make_message(2, block=2),
        make_message(3, block=10),
    ]
    second_source = write_rows(
        tmp_path / "2.parquet", "stored_messages", [*rows, make_message(0, block=0)]
    )
    for source in (first_source, second_source):
        analyses.run_features_job(spark, source, output)
        analyses.run_investigation_job(spark, source, output)

    def read_column(table: str, name: str) -> list[str]:
        return [row[name] for row in read_csv_rows(output / table)]

    assert read_column("message_time_gaps", "message_sequence") == list("3210")
    assert read_column("burst_activity", "conversation_uid") == ["APD1-10", "APD1-2"]
    assert read_column("conversation_duration", "conversation_uid") == [
        "APD1-10",
        "APD1-2",
    ]
    assert read_column("conversation_volume", "conversation_uid") == [
        "APD1-2",
        "APD1-10",
    ]
    (archived_dir,) = output.glob("_replaced/*/burst_activity")
    assert [row["conversation_uid"] for row in read_csv_rows(archived_dir)] == [
        "APD1-7"
    ]


def test_full_case_uses_latest_valid_delivery(spark, tmp_path):
    files = [
        make_delivery(1, VALID_CSV * 3, 9),
        make_delivery(2, VALID_CSV, 9),
        make_delivery(3, MALFORMED_CSV, 9, day=1),
    ]
    source = write_rows(tmp_path / "files.parquet", "export_files", files)
    report_rows = collect_rows(run_full_case_job(spark, source, tmp_path / "out"))
    totals = {name: metrics for name, *metrics in report_rows}
    assert totals == {
        "clean_messages": [3, 35],
        "conversation_summary": [1, 3],
        "conversations_with_deleted_messages": [1, 1],
        "participant_activity": [2, 2],
        "conversation_volume": [1, 2],
        "timeline_activity": [1, 3],
        "message_time_gaps": [3, 2],
        "conversation_duration": [1, 2],
        "burst_activity": [1, 2],
    }
    assert all(
        len(read_csv_rows(tmp_path / "out" / name)) == n
        for name, (n, _) in totals.items()
    )


@pytest.mark.parametrize("failing", [(export, "write_summary"), (BatchStore, "commit")])
def test_export_resumes_after_mid_batch_failure(spark, tmp_path, monkeypatch, failing):
    files = [
        make_delivery(n, content)
        for n, content in enumerate([VALID_CSV, MALFORMED_CSV, "", VALID_CSV * 2])
    ]
    source = write_rows(tmp_path / "files.parquet", "export_files", files)
    output = tmp_path / "out"
    run_export = partial(resumable_export.run_resumable_export, spark, source, output)
    assert run_export(files_per_batch=2, max_batches=1) == 1
    first_batch_snapshot = read_file_contents(output)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(*failing, raise_disk_full)
        run_export()
    assert load_messages(spark, output / "clean_messages").count() == 3
    assert "commit" in failing or read_file_contents(output) == first_batch_snapshot
    first_batch_outcomes = [(0, "done", 1, 3, 1), (1, "rejected", 0, 0, 0)]
    assert to_multiset(
        resumable_export.read_file_outcomes(spark, output)
    ) == to_multiset(first_batch_outcomes)

    assert run_export(files_per_batch=1) == 2
    final_snapshot = read_file_contents(output)
    assert first_batch_snapshot.items() <= final_snapshot.items()
    all_outcomes = [*first_batch_outcomes, (2, "done", 0, 0, 0), (3, "done", 2, 6, 2)]
    assert to_multiset(
        resumable_export.read_file_outcomes(spark, output)
    ) == to_multiset(all_outcomes)
    export.run_export_job(spark, source, tmp_path / "at_once")
    for table in ("clean_messages", "conversation_summary"):
        assert read_csv_rows(output / table) == read_csv_rows(
            tmp_path / "at_once" / table
        )
    assert run_export() == 0 and read_file_contents(output) == final_snapshot


@pytest.mark.parametrize("order", [1, -1])
def test_redeliveries_replace_whole_exports_in_any_order(spark, tmp_path, order):
    originals = [make_delivery(n, VALID_CSV * 2, export_id=n) for n in (1, 2, 3, 4)]
    redeliveries = [
        make_delivery(11, VALID_CSV, 1),
        make_delivery(12, "APD1\n", 2, day=1),
        make_delivery(13, MALFORMED_CSV, 3, day=1),
    ]
    batches = [
        validate_files(make_df(spark, "export_files", files))
        for files in (originals, redeliveries)
    ]
    current_exports = CurrentExports(spark, tmp_path)
    assert [current_exports.upsert(batch) for batch in batches[::order]] == [True, True]

    versions_df = current_exports.versions().select("export_id", "file_id")
    assert sorted(collect_rows(versions_df)) == [(1, 11), (2, 12), (3, 3), (4, 4)]
    expected_keys = [(11, 1), (3, 1), (3, 2), (4, 1), (4, 2)]
    assert to_multiset(
        current_exports.summary().select("file_id", "conv_seq")
    ) == to_multiset(expected_keys)
    assert to_multiset(
        current_exports.messages().select("file_id", "conv_seq")
    ) == to_multiset(expected_keys * 3)
    snapshot = read_file_contents(tmp_path)
    assert (
        not any(map(current_exports.upsert, batches))
        and read_file_contents(tmp_path) == snapshot
    )


@pytest.mark.parametrize("name", ["chat.csv", "file_id=1/chat.csv"])
def test_upsert_keeps_only_latest_version_of_overwritten_file(spark, tmp_path, name):
    current_exports = CurrentExports(spark, tmp_path / "out")
    for day, text in enumerate(["secret", "hidden"]):
        source = write_landing_files(
            tmp_path / "in", {name: f"APD1\na@b.test,{text}"}, day
        )
        assert current_exports.upsert(read_deliveries(spark, source))
    assert collect_rows(
        current_exports.messages().select("row_num", "message_text")
    ) == [(2, "hidden")]
    assert current_exports.summary().count() == 1


def test_mostly_superseded_batches_are_not_scanned(spark, tmp_path):
    current_exports = CurrentExports(spark, tmp_path)
    for day, export_ids in enumerate([range(5), range(3)]):
        files = [make_delivery(10 * day + n, VALID_CSV, n, day) for n in export_ids]
        current_exports.upsert(validate_files(make_df(spark, "export_files", files)))
    messages_df = current_exports.messages()
    assert to_multiset(messages_df.select("file_id")) == to_multiset(
        [(10,), (11,), (12,), (3,), (4,)] * 3
    )
    assert not any(
        "message_history/batch=0" in path for path in messages_df.inputFiles()
    )


def test_resumable_export_treats_overwritten_file_as_new_delivery(spark, tmp_path):
    for day, text in enumerate(["first", "again"]):
        source = write_landing_files(
            tmp_path / "in", {"chat.csv": f"a@b.test,{text}"}, day
        )
        assert (
            resumable_export.run_resumable_export(spark, source, tmp_path / "out") == 1
        )
    output_rows = read_csv_rows(tmp_path / "out" / "clean_messages")
    assert [row["message_text"] for row in output_rows] == ["first", "again"]
    assert output_rows[0]["file_id"] != output_rows[1]["file_id"]


def test_rejects_duplicate_file_id(spark, tmp_path):
    source = write_landing_files(
        tmp_path / "in", {"file_id=1/a.csv": VALID_CSV, "file_id=1/b.csv": VALID_CSV}
    )
    with pytest.raises(ValueError, match="same file_id 1"):
        export.run_export_job(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_manifest_detects_changed_added_and_missing_files(
    spark, tmp_path, finely_sliced
):
    files = {
        "large": VALID_CSV * 9,
        "touched": VALID_CSV,
        "edited": VALID_CSV,
        "lost": MALFORMED_CSV,
        "_empty": "",
    }
    source = write_landing_files(tmp_path / "in", files, day=0)
    output = tmp_path / "out"
    manifest_df = custody.write_manifest(spark, source, output)
    assert to_multiset(
        manifest_df.selectExpr("split_part(file_name, '/', -1)", "sha256")
    ) == to_multiset(
        (name, hashlib.sha256(content.encode()).hexdigest())
        for name, content in files.items()
    )
    write_landing_files(
        source,
        {"touched": VALID_CSV, "edited": VALID_CSV.upper(), "new": VALID_CSV},
        day=1,
    )
    mismatches_df = custody.verify_deliveries(spark, f"{source}/*[^t]", output)
    assert to_multiset(
        mismatches_df.selectExpr("split_part(file_name, '/', -1)", "finding")
    ) == to_multiset([("edited", "changed"), ("new", "added"), ("lost", "missing")])


def test_participant_report_merges_each_export_once(spark, tmp_path):
    first_rows = [
        make_message(1),
        make_message(2, "bo@b.test", text=""),
        make_message(1, None, export_id=3),
    ]
    second_rows = [
        make_message(1, time=timestamp_at(9), export_id=2),
        make_message(2, "cy@c.test", time=None, export_id=2),
    ]
    participant_report = ParticipantReport(spark, tmp_path)
    batches = [
        make_df(spark, "stored_messages", rows)
        for rows in (first_rows, first_rows + second_rows, second_rows)
    ]
    assert [participant_report.merge(batch) for batch in batches] == [True, True, False]
    assert sorted(collect_rows(participant_report.included_exports())) == [
        (1,),
        (2,),
        (3,),
    ]
    assert sorted(collect_rows(participant_report.report())) == [
        ("ann@a.test", 2, 2, 2, timestamp_at(0), timestamp_at(9)),
        ("bo@b.test", 0, 1, 1, timestamp_at(0), timestamp_at(0)),
        ("cy@c.test", 1, 1, 1, None, None),
    ]


def test_review_set_is_partitioned_by_matter(spark, awkward_case, tmp_path):
    readers = (inputs.messages, inputs.holds, inputs.register)
    review_set_df = write_review_set(
        *(read(spark, awkward_case) for read in readers), tmp_path
    )
    matters = {matter for (matter,) in collect_rows(review_set_df.select("matter_id"))}
    assert None in matters and len(matters) > 1
    assert {partition_dir.name for partition_dir in tmp_path.glob("review_set/*/")} == {
        f"matter_id={matter or '__HIVE_DEFAULT_PARTITION__'}" for matter in matters
    }
