"""Replay a case's tables through each streaming job and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.queries import inputs
from threadtrace.sources.tables import read_table
from threadtrace.sources.workspace import new_work_folder
from threadtrace.streaming.blocks import BlockAssembly
from threadtrace.streaming.intake import ExportIntake
from threadtrace.streaming.monitors import (
    ConversationMonitor,
    DeletionAlerts,
    SenderBursts,
    TimelineMonitor,
)
from threadtrace.streaming.replay import replay


def stream_export_intake(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize each file as it arrives."""
    job = ExportIntake(spark, new_work_folder(spark, "intake"))
    return replay(job, read_table(spark, case_dir, job.reads))


def stream_block_assembly(spark: SparkSession, case_dir: str) -> DataFrame:
    """Assemble blocks from records that may arrive out of order."""
    job = BlockAssembly(spark, new_work_folder(spark, "blocks"))
    return replay(job, read_table(spark, case_dir, job.reads))


def stream_timeline_activity(spark: SparkSession, case_dir: str) -> DataFrame:
    """Incrementally update the hourly timeline."""
    job = TimelineMonitor(spark, new_work_folder(spark, "timeline"))
    return replay(job, read_table(spark, case_dir, job.reads))


def stream_conversation_monitor(spark: SparkSession, case_dir: str) -> DataFrame:
    """Incrementally update each conversation's size, participants, time range and deletions."""
    job = ConversationMonitor(spark, new_work_folder(spark, "conversations"))
    return replay(job, read_table(spark, case_dir, job.reads))


def stream_deletion_alerts(spark: SparkSession, case_dir: str) -> DataFrame:
    """Emit one alert per deleted message under a legal hold."""
    job = DeletionAlerts(
        spark, new_work_folder(spark, "alerts"), inputs.holds(spark, case_dir)
    )
    return replay(job, read_table(spark, case_dir, job.reads))


def stream_sender_bursts(spark: SparkSession, case_dir: str) -> DataFrame:
    """Track each sender's bursts, merging them as late messages arrive."""
    job = SenderBursts(spark, new_work_folder(spark, "bursts"))
    return replay(job, read_table(spark, case_dir, job.reads))
