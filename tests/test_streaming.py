"""Test the streaming jobs one micro-batch at a time. All records and messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    timestamp_at,
    to_multiset,
    export_records,
    make_df,
    write_landing_files,
    make_message,
    collect_rows,
    write_rows,
)
from threadtrace.functions.records import ID_LABEL
from threadtrace.session import overridden
from threadtrace.settings import DELETED_MARKER, TASK_ROWS
from threadtrace.sources import batch_store, raw_files
from threadtrace.sources.batch_store import BatchStore
from threadtrace.streaming import blocks, monitors
from threadtrace.streaming.blocks import BlockAssembly
from threadtrace.streaming.intake import ExportIntake


@pytest.fixture
def arrive(tmp_path):
    """Write input rows, run a job from its checkpoint until caught up, and return sorted results."""
    landing_dir = tmp_path / "landing"

    def run_job(job, rows: list[dict]) -> list[tuple]:
        if rows:
            write_rows(
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
                job.reads,
                rows,
            )
        job.catch_up(landing_dir)
        return sorted(collect_rows(job.result()))

    return run_job


def test_late_marker_splits_block_and_can_empty_block_zero(spark, tmp_path, arrive):
    fields = [
        ("APD1", None),
        ("a@x.io", "hi"),
        ("APD2", None),
        ("b@x.io", DELETED_MARKER),
    ]
    records = export_records(
        [*fields, (ID_LABEL, "c-7"), ("APD3", None), ("c@x.io", "far")]
    )
    job = BlockAssembly(spark, tmp_path / "out")
    unaffected_block = (1, 200, "APD3", None, None, 1, 1, 0)
    assert arrive(job, [records[1], *records[3:]]) == [
        (1, 40, None, "c-7", None, 2, 2, 1),
        unaffected_block,
    ]
    trailing_blocks = [(1, 80, "APD2", "c-7", None, 1, 1, 1), unaffected_block]
    assert arrive(job, [records[2]]) == [
        (1, 40, None, None, None, 1, 1, 0),
        *trailing_blocks,
    ]
    assert arrive(job, records[:2]) == [
        (1, 0, "APD1", None, None, 1, 1, 0),
        *trailing_blocks,
    ]
    rewritten_df = spark.read.parquet(job.store.path("blocks", 2))
    assert to_multiset(rewritten_df.select("marker_offset")) == to_multiset(
        [(None,), (0,)]
    )


def test_block_assembly_partition_count_scales_with_record_count(
    spark, tmp_path, arrive, monkeypatch
):
    partition_counts = []
    original_with_running = blocks.with_running

    def spy_with_running(*args, **kwargs):
        result = original_with_running(*args, **kwargs)
        partition_counts.append(result.rdd.getNumPartitions())
        return result

    monkeypatch.setattr(blocks, "with_running", spy_with_running)
    export_ids = range(spark.sparkContext.defaultParallelism + 1)
    markers, messages = zip(
        *(export_records([("APD1", None), ("a@x.io", "hi")], n) for n in export_ids)
    )
    job = BlockAssembly(spark, tmp_path / "out")
    with overridden(spark, {TASK_ROWS.key: 1}):
        arrive(job, list(messages))
        assert arrive(job, list(markers)) == [
            (n, 0, "APD1", None, None, 1, 1, 0) for n in export_ids
        ]
    assert partition_counts == [len(export_ids), 2 * len(export_ids)]


@pytest.mark.parametrize("crash", ["before the commit", "after the commit"])
def test_batch_replay_is_idempotent(spark, tmp_path, arrive, monkeypatch, crash):
    job = monitors.TimelineMonitor(spark, tmp_path / "out")
    assert arrive(job, [make_message(1)]) == [(timestamp_at(0), 1, 0)]
    original_commit = BatchStore.commit

    def failing_commit(store, batch_id):
        if crash == "after the commit":
            original_commit(store, batch_id)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchStore, "commit", failing_commit)
        arrive(job, [make_message(2, text=DELETED_MARKER)])
    restarted_job = monitors.TimelineMonitor(spark, tmp_path / "out")
    late_message = make_message(4, time=timestamp_at(days=-9000))
    assert arrive(restarted_job, [make_message(3), late_message]) == [
        (timestamp_at(days=-9000), 1, 0),
        (timestamp_at(0), 3, 1),
    ]


def test_reads_skip_batches_covered_by_snapshot(spark, tmp_path, arrive, monkeypatch):
    monkeypatch.setattr(batch_store, "BATCHES_PER_SNAPSHOT", 2)
    job = monitors.TimelineMonitor(spark, tmp_path / "out")
    arrive(job, [make_message(1), make_message(2, time=timestamp_at(hours=1))])
    assert arrive(job, [make_message(3)]) == [
        (timestamp_at(0), 2, 0),
        (timestamp_at(hours=1), 1, 0),
    ]
    assert arrive(job, [make_message(4)]) == [
        (timestamp_at(0), 3, 0),
        (timestamp_at(hours=1), 1, 0),
    ]
    assert {path.split("/")[-2] for path in job.result().inputFiles()} == {
        "2",
        "batch=2",
    }


def test_rejects_committed_output_without_checkpoint(spark, tmp_path, arrive):
    job = monitors.TimelineMonitor(spark, tmp_path / "out")
    job.store.commit(0)
    with pytest.raises(ValueError, match="not the progress"):
        arrive(job, [make_message(1)])


def test_conversation_monitor_deduplicates_within_and_across_batches(
    spark, tmp_path, arrive
):
    job = monitors.ConversationMonitor(spark, tmp_path / "out")
    deleted_message = make_message(1, text=DELETED_MARKER)
    assert arrive(job, [deleted_message, deleted_message]) == [
        (1, "APD1-1", 1, 1, 1, timestamp_at(0), timestamp_at(0))
    ]
    new_messages = [
        make_message(2, time=timestamp_at(-5)),
        make_message(3, "Ann@a.test"),
        make_message(4, None, time=None),
    ]
    assert arrive(job, [deleted_message, *new_messages]) == [
        (1, "APD1-1", 4, 1, 2, timestamp_at(-5), timestamp_at(0))
    ]


def test_deletion_alert_is_emitted_once(spark, tmp_path, arrive):
    periods = [
        (9, timestamp_at(0), None),
        (8, timestamp_at(0), timestamp_at(10)),
        (7, timestamp_at(20), timestamp_at(10)),
    ]
    holds = [
        {
            "hold_id": hold_id,
            "custodian_email": "ann@a.test",
            "starts_at": start,
            "ends_at": end,
        }
        for hold_id, start, end in periods
    ]
    job = monitors.DeletionAlerts(
        spark, tmp_path / "out", make_df(spark, "legal_holds", holds)
    )
    before_hold, at_hold_start, at_hold_end = (
        make_message(n, text=DELETED_MARKER, time=timestamp_at(n)) for n in (-1, 0, 10)
    )
    first_alert = (1, 0, "APD1-1", "ann@a.test", timestamp_at(0), 2, 8)
    assert arrive(job, [before_hold, at_hold_start, make_message(5)]) == [first_alert]
    assert arrive(job, [at_hold_start, at_hold_end]) == [
        first_alert,
        (1, 10, "APD1-1", "ann@a.test", timestamp_at(10), 1, 9),
    ]


def test_late_message_merges_two_bursts(spark, tmp_path, arrive):
    job = monitors.SenderBursts(spark, tmp_path / "out")
    separate_bursts = [
        ("ann@a.test", timestamp_at(0), timestamp_at(30), 2, 0),
        ("ann@a.test", timestamp_at(150), timestamp_at(160), 2, 0),
    ]
    assert (
        arrive(
            job,
            [
                make_message(n, time=timestamp_at(n), export_id=n)
                for n in (0, 30, 150, 160)
            ],
        )
        == separate_bursts
    )
    late_message = make_message(90, text=DELETED_MARKER, time=timestamp_at(90))
    assert arrive(job, [late_message]) == [
        ("ann@a.test", timestamp_at(0), timestamp_at(160), 5, 1)
    ]


def test_batch_recomputes_only_affected_bursts(spark, tmp_path, arrive):
    job = monitors.SenderBursts(spark, tmp_path / "out")
    arrive(
        job,
        [make_message(n, time=timestamp_at(n % 2, hours=n // 2)) for n in range(40)],
    )
    bursts = arrive(job, [make_message(40, time=timestamp_at(-60, hours=7))])
    assert (
        len(bursts) == 20
        and ("ann@a.test", timestamp_at(-60, hours=7), timestamp_at(1, hours=7), 3, 0)
        in bursts
    )
    rewritten_df = spark.read.parquet(job.store.path("bursts", 1))
    assert to_multiset(rewritten_df.select("total_messages")) == to_multiset(
        [(3,), (0,)]
    )


def test_late_record_reads_only_batches_of_affected_block(
    spark, tmp_path, arrive, monkeypatch
):
    job = BlockAssembly(spark, tmp_path / "out")
    scanned_batch_ids = []
    records = export_records([("APD1", None), ("a@x.io", "hi"), ("b@x.io", "ho")] * 2)
    arrive(job, records[:2])
    arrive(job, records[3:])
    original_batches = BatchStore.batches

    def spy_batches(store, table, batch_ids):
        scanned_batch_ids.extend(batch_ids if table.name == "records" else [])
        return original_batches(store, table, batch_ids)

    monkeypatch.setattr(BatchStore, "batches", spy_batches)
    assert [block[5] for block in arrive(job, records[2:3])] == [2, 2]
    assert scanned_batch_ids == [0]


def test_ingests_csv_files_once_and_quarantines_invalid_files(
    spark, tmp_path, finely_sliced
):
    job = ExportIntake(spark, tmp_path / "out")
    large_csv = "\r" * 500 + "a@x.io,two"
    for files in [
        {"a.csv": "APD1\na@x.io,one"},
        {},
        {".b.csv": "a,b,c", "_c.csv": large_csv},
    ]:
        job.start(
            job.watch_csv(write_landing_files(tmp_path / "landing", files))
        ).awaitTermination()
    assert job.store.next_batch() == 2
    assert sorted(collect_rows(job.messages().select("message_text"))) == [
        ("one",),
        ("two",),
    ]
    assert to_multiset(job.result().select("conversation_uid")) == to_multiset(
        [("APD1-1",), (None,)]
    )
    quarantine = spark.read.parquet(*job.store.committed_paths("quarantine"))
    assert collect_rows(quarantine.select("verdict", "content")) == [
        ("extra_fields", "a,b,c")
    ]


def test_polling_does_not_list_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(
        raw_files, "_entries", lambda *_, **__: pytest.fail("walked the folder")
    )
    reader = raw_files._FolderReader(
        str(write_landing_files(tmp_path, {"a/1.csv": "", "b/2.csv": ""}))
    )
    start_offset = reader.latestOffset()
    end_offset = reader.latestOffset()
    rows = [
        row
        for partition in reader.partitions(start_offset, end_offset)
        for row in reader.read(partition)
    ]
    assert start_offset != end_offset and rows == [(str(tmp_path),)]


def test_ingests_nested_files_once_after_idle_run_and_lost_checkpoint_commit(
    spark, tmp_path
):
    job = ExportIntake(spark, tmp_path / "out")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for files in [{}, {"a/1.csv": "a@x.io,one", "_b/c/2.csv": "a@x.io,two"}]:
        job.start(
            job.watch_csv(write_landing_files(landing_dir, files))
        ).awaitTermination()
    for name in ["1", ".1.crc"]:
        (tmp_path / "out" / "_progress" / "commits" / name).unlink()
    job.start(job.watch_csv(landing_dir)).awaitTermination()
    assert job.store.next_batch() == 1
    assert sorted(collect_rows(job.messages().select("message_text"))) == [
        ("one",),
        ("two",),
    ]
