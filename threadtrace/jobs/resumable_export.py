"""Run the export job in committed batches so that an interrupted run can be resumed."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.functions.messages import count_deleted
from threadtrace.jobs.export import (
    EXPORT_TABLES,
    FILES_TABLE,
    MESSAGES_TABLE,
    SUMMARY_TABLE,
    export_deliveries,
)
from threadtrace.schemas import FLAG, LONG, TIME, message_schema, schema
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from threadtrace.sources.batch_store import BatchStore, StoredTable
from threadtrace.sources.csv_files import assign_file_ids
from threadtrace.sources.csv_tables import read_csv, summary_csv_schema
from threadtrace.sources.deliveries import (
    filter_new_files,
    read_deliveries,
    read_listed,
)
from threadtrace.sources.folders import require_disjoint_paths
from threadtrace.sources.raw_files import list_files
from threadtrace.sources.tables import is_parquet
from threadtrace.sources.workspace import scratch

FILES_PER_BATCH = 1_000_000

_PROCESSED_FILES_TABLE = StoredTable(
    FILES_TABLE, schema(file_id=LONG, received_at=TIME, well_formed=FLAG)
)


def run_resumable_export(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> int:
    """Export the files not yet in ``output_dir`` and return the number of batches run.

    The ``files`` table of the committed batches tracks which files were processed or rejected. A
    killed run loses at most its current batch, which the next run rewrites from the start; a batch
    appears in the table directories only once it is complete. A file overwritten after processing
    counts as a new delivery. ``max_batches`` ends the run early, for example to fit a maintenance
    window.
    """
    require_disjoint_paths(spark, input_path, output_dir, EXPORT_TABLES)
    store = BatchStore(spark, output_dir)
    with scratch(spark):
        input_files, read_chunks = _open_input(spark, input_path)
        pending = filter_new_files(input_files, store.read(_PROCESSED_FILES_TABLE))
        batches = _plan_id_ranges(pending, files_per_batch)[:max_batches]
        for first_id, last_id in batches:
            with store.new_batch(EXPORT_TABLES) as get_table_path:
                files = pending.filter(F.col("file_id").between(first_id, last_id))
                export_deliveries(read_chunks(files), get_table_path, settings)
    return len(batches)


def _open_input(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return one metadata row per input file and a function that reads selected files' chunks."""
    if is_parquet(spark, path):
        chunks = read_deliveries(spark, path)
        files = chunks.select("file_id", "received_at")
        return files, lambda selected_files: chunks.join(
            selected_files, "file_id", "left_semi"
        )
    return assign_file_ids(list_files(spark, path)), read_listed


def _plan_id_ranges(pending: DataFrame, files_per_batch: int) -> list[tuple[int, int]]:
    """Split the pending file ids into contiguous ranges, which let the scan skip other files."""
    count, min_id, max_id = pending.selectExpr(
        "count(*)", "min(file_id)", "max(file_id)"
    ).first()
    if not count:
        return []
    num_batches = math.ceil(count / files_per_batch)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        pending.select(F.percentile_approx("file_id", quantiles)).first()[0]
        if quantiles
        else []
    )
    ends = sorted({max_id, *(bound for bound in bounds if min_id <= bound < max_id)})
    return list(zip([min_id, *(end + 1 for end in ends)], ends))


def read_file_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the status (``done`` or ``rejected``) and output counts of each processed file."""
    store = BatchStore(spark, output_dir)
    summary = read_csv(
        spark, store.committed_paths(SUMMARY_TABLE), summary_csv_schema(file_id=LONG)
    )
    messages = read_csv(
        spark, store.committed_paths(MESSAGES_TABLE), message_schema(file_id=LONG)
    )
    conversation_counts = summary.groupBy("file_id").agg(
        F.count("*").alias("conversation_count")
    )
    message_counts = messages.groupBy("file_id").agg(
        F.count("*").alias("message_count"), count_deleted().alias("deleted_count")
    )
    return (
        store.read(_PROCESSED_FILES_TABLE)
        .selectExpr("file_id", "if(well_formed, 'done', 'rejected') AS status")
        .join(conversation_counts, "file_id", "left")
        .join(message_counts, "file_id", "left")
        .fillna(0)
    )
