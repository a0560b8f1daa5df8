"""Convert delivered CSV files into a validated message table and a conversation summary."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threadtrace.concurrency import run_concurrently
from threadtrace.plans.reconstruction import (
    RawExports,
    rebuild_messages,
    run_totals,
    summarize_messages,
)
from threadtrace.plans.validation import assert_valid
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from threadtrace.sources.csv_tables import write_csv, write_summary
from threadtrace.sources.deliveries import ValidatedDeliveries, read_deliveries
from threadtrace.sources.folders import child, require_disjoint_paths
from threadtrace.sources.tables import write_table
from threadtrace.sources.workspace import cached, scratch

log = logging.getLogger(__name__)

MESSAGES_TABLE = "clean_messages"
SUMMARY_TABLE = "conversation_summary"
FILES_TABLE = "files"
QUARANTINE_TABLE = "quarantine"
EXPORT_TABLES = (MESSAGES_TABLE, SUMMARY_TABLE, FILES_TABLE, QUARANTINE_TABLE)


class ExportTotals(NamedTuple):
    conversations: int
    messages: int
    files: int
    rejected_files: int


def run_export_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> ExportTotals:
    """Process each delivered file independently and write four tables under ``output_dir``.

    ``clean_messages`` and ``conversation_summary`` are CSV in source order. ``files`` maps each
    ``file_id`` to its source file and validation result, and ``quarantine`` holds a copy of each
    malformed file. The input is never modified.
    """
    require_disjoint_paths(spark, input_path, output_dir, EXPORT_TABLES)
    with scratch(spark):
        chunks = read_deliveries(spark, input_path)
        return export_deliveries(chunks, partial(child, output_dir), settings)


def run_single_export(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> ExportTotals:
    """Export a single file, omitting ``file_id`` from the message and summary tables.

    Unlike ``run_export_job``, a malformed file raises an error and nothing is written, since there
    are no other files to process.
    """
    require_disjoint_paths(spark, input_path, output_dir, EXPORT_TABLES)
    with scratch(spark):
        deliveries = ValidatedDeliveries.of(read_deliveries(spark, input_path))
        files = deliveries.files.take(2)
        if len(files) > 1:
            raise ValueError(f"{input_path} holds more than one file")
        if files and not files[0].well_formed:
            location = (
                f" in record {files[0].first_bad_record}"
                if files[0].first_bad_record
                else ""
            )
            raise ValueError(f"{input_path} is malformed: {files[0].verdict}{location}")
        messages = build_ordered_messages(deliveries, settings).drop("file_id")
        return write_export_tables(messages, (), deliveries, partial(child, output_dir))


def export_deliveries(
    chunks: DataFrame,
    get_path: Callable[[str], str],
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> ExportTotals:
    """Run the export job on loaded deliveries; ``get_path`` maps table names to output paths."""
    deliveries = ValidatedDeliveries.of(chunks)
    messages = build_ordered_messages(deliveries, settings)
    return write_export_tables(messages, ["file_id"], deliveries, get_path)


def build_ordered_messages(
    deliveries: ValidatedDeliveries,
    settings: ExportSettings,
    keys: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Rebuild messages from the accepted files in source order, shuffling the text only once."""
    exports = RawExports.from_deliveries(
        deliveries.accepted,
        settings.missing_tokens,
        keys,
        deliveries.files,
        in_key_order=True,
    )
    return rebuild_messages(exports, settings)


def write_export_tables(
    messages: DataFrame,
    keys: Sequence[str],
    deliveries: ValidatedDeliveries,
    get_path: Callable[[str], str],
) -> ExportTotals:
    """Validate ``messages`` before writing the four export tables.

    Expects the output of ``build_ordered_messages``, numbered within each ``keys`` group.
    """
    with cached(messages):
        assert_valid(messages)
        with cached(summarize_messages(messages, keys)) as summary:
            summary_counts, file_counts, *_ = run_concurrently(
                messages.sparkSession,
                run_totals(summary).first,
                deliveries.files.selectExpr(
                    "count(*)", "count_if(NOT well_formed)"
                ).first,
                lambda: quarantine_deliveries(deliveries, get_path),
                lambda: write_csv(messages, get_path(MESSAGES_TABLE)),
                lambda: write_summary(summary, get_path(SUMMARY_TABLE), keys),
            )
    totals = ExportTotals(*summary_counts, *file_counts)
    log.info(
        "Wrote %d conversations with %d messages from %d files, %d of them rejected",
        *totals,
    )
    return totals


def quarantine_deliveries(
    deliveries: ValidatedDeliveries, get_path: Callable[[str], str]
) -> DataFrame:
    """Write the ``files`` and ``quarantine`` tables, and return ``files``."""
    files, _ = run_concurrently(
        deliveries.files.sparkSession,
        lambda: write_table(deliveries.files, get_path(FILES_TABLE)),
        lambda: write_table(deliveries.quarantine, get_path(QUARANTINE_TABLE)),
    )
    return files
