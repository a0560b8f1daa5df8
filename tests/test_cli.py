"""Tests for the command-line interface. The exports are synthetic."""

import pytest

from tests.helpers import (
    timestamp_at,
    make_delivery,
    write_landing_files,
    make_message,
    collect_rows,
    write_rows,
)
from threadtrace.cli import main
from threadtrace.jobs.analyses import read_analysis
from threadtrace.sources.message_files import load_messages
from threadtrace.streaming.monitors import TimelineMonitor


def test_export_and_features_commands_end_to_end(spark, tmp_path, capsys):
    source = tmp_path / "chat.csv"
    output = tmp_path / "out"
    source.write_text(
        "APD1\nDate and time:,2024-01-08 12:00\na@x.io,NA\nb@x.io,<gone>\n"
    )
    options = [
        "--datetime-format=%Y-%m-%d %H:%M",
        "--deleted-marker=<gone>",
        "--missing-tokens",
    ]
    main(["export", f"--input={source}", f"--output={output}", *options])
    assert "conversations: 1\nmessages: 2\n" in capsys.readouterr().out
    table_path = output / "clean_messages"
    messages_df = load_messages(spark, table_path).select(
        "message_text", "message_status"
    )
    assert collect_rows(messages_df) == [("NA", "normal"), ("<gone>", "deleted")]

    main(
        ["features", f"--input={table_path}", f"--output={output}", "--burst-seconds=5"]
    )
    assert [
        row[1:] for row in collect_rows(read_analysis(spark, output, "burst_activity"))
    ] == [("APD1-1", 1, 2, 0.5, 5)]


def test_upserting_redelivery_replaces_published_tables(spark, tmp_path):
    path_args = [f"--output={tmp_path}/store", f"--publish={tmp_path}/current"]
    for file_id, content in enumerate(["a@x.io,one\na@x.io,two", "a@x.io,three"]):
        files = [make_delivery(file_id, content, export_id=7)]
        source = write_rows(tmp_path / f"{file_id}.parquet", "export_files", files)
        main(["upsert", f"--input={source}", *path_args])
    published_df = load_messages(spark, tmp_path / "current" / "clean_messages")
    assert collect_rows(published_df.select("export_id", "message_text")) == [
        (7, "three")
    ]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_rows(tmp_path / "landing" / "0.parquet", "stored_messages", [make_message(1)])
    main(
        [
            "stream",
            "timeline",
            f"--input={tmp_path}/landing",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_rows(TimelineMonitor(spark, tmp_path / "out").result()) == [
        (timestamp_at(0), 1, 0)
    ]


def test_query_writes_result_to_new_directory(spark, awkward_case, tmp_path):
    main(
        ["query", "run_totals", f"--case={awkward_case}", f"--output={tmp_path}/totals"]
    )
    assert spark.read.parquet(f"{tmp_path}/totals").count() == 1


@pytest.mark.parametrize(
    ("name", "files"),
    [
        ("scoped_review_set", "review_set/matter_id=*/*.parquet"),
        ("conversation_transcripts", "transcripts/*.parquet"),
        ("unrecognized_records", "unrecognized_records/*.parquet"),
        ("configured_transform", "unsupported_date_formats/*.parquet"),
        ("review_priority_model", "ranking_quality/*.parquet"),
    ],
)
def test_query_writes_tables_under_output_directory(
    spark, awkward_case, tmp_path, name, files
):
    main(["query", name, f"--case={awkward_case}", f"--output={tmp_path}"])
    assert list(tmp_path.glob(files))


def test_stream_publishes_bursts(spark, tmp_path):
    rows = [
        make_message(1),
        make_message(2, time=timestamp_at(5)),
        make_message(3, time=timestamp_at(500)),
    ]
    write_rows(tmp_path / "in" / "0.parquet", "stored_messages", rows)
    main(
        [
            "stream",
            "bursts",
            f"--input={tmp_path}/in",
            f"--output={tmp_path}/out",
            "--publish",
        ]
    )
    published_df = spark.read.parquet(f"{tmp_path}/out/current/bursts")
    assert collect_rows(published_df) == [
        ("ann@a.test", timestamp_at(0), timestamp_at(5), 2, 0)
    ]


def test_stream_applies_parsing_options(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        "export_files",
        [make_delivery(1, "a@x.io,<gone>")],
    )
    path_args = [f"--input={tmp_path}/in", f"--output={tmp_path}/out"]
    main(["stream", "intake", *path_args, "--deleted-marker=<gone>"])
    messages_df = load_messages(spark, tmp_path / "out" / "clean_messages")
    assert collect_rows(messages_df.select("message_status")) == [("deleted",)]


def test_custody_verification_fails_on_modified_file(spark, tmp_path, capsys):
    command = ["custody", f"--input={tmp_path}/in", f"--output={tmp_path}/out"]
    write_landing_files(tmp_path / "in", {"chat.csv": "a@x.io,yes"})
    main(command)
    write_landing_files(tmp_path / "in", {"chat.csv": "a@x.io,no"})
    with pytest.raises(SystemExit):
        main([*command, "--verify"])
    assert "1 files are missing, added or changed" in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Messages per clock hour." in capsys.readouterr().out


def test_invalid_setting_exits_with_error_message(spark, capsys):
    with pytest.raises(SystemExit):
        main(["export", "--input=a", "--output=b", "--datetime-format=%z"])
    assert "Unsupported date format '%z'" in capsys.readouterr().err
