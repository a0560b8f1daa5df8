"""Queries on delivered files. Queries that run a job return the job's output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadtrace.jobs import custody, export, full_case, resumable_export
from threadtrace.jobs.redelivery import CurrentExports
from threadtrace.plans import delivery_audit
from threadtrace.queries import inputs
from threadtrace.schemas import LONG, message_schema
from threadtrace.sources.csv_tables import read_csv
from threadtrace.sources.deliveries import ValidatedDeliveries, read_records
from threadtrace.sources.folders import child
from threadtrace.sources.tables import read_table, table_path
from threadtrace.sources.workspace import new_work_folder


def read_raw_export(spark: SparkSession, case_dir: str) -> DataFrame:
    """Read the numbered records of every well-formed file."""
    return read_records(inputs.read_case_deliveries(spark, case_dir))


def quarantine_malformed_files(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy malformed files to quarantine and return each file's validation result."""
    resolve_path = partial(child, output_dir or new_work_folder(spark, "quarantine"))
    validated = ValidatedDeliveries.of(inputs.read_case_deliveries(spark, case_dir))
    results = export.quarantine_deliveries(validated, resolve_path)
    return results.select(
        "file_id", "export_id", "verdict", "first_bad_record", "record_count"
    )


def custody_manifest(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a manifest of each delivered file's checksum and processing outcome."""
    output_dir = output_dir or new_work_folder(spark, "custody")
    return custody.write_manifest(
        spark, table_path(case_dir, "export_files"), output_dir
    )


def missing_token_losses(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find messages whose text the reader parses as a missing value."""
    return delivery_audit.missing_token_losses(
        inputs.read_case_deliveries(spark, case_dir)
    )


def delivery_changes(spark: SparkSession, case_dir: str) -> DataFrame:
    """Find messages added or removed between two deliveries of an export."""
    return delivery_audit.delivery_changes(inputs.read_case_deliveries(spark, case_dir))


def export_job(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the export job and return its message table."""
    output_dir = output_dir or new_work_folder(spark, "export")
    export.run_export_job(spark, table_path(case_dir, "export_files"), output_dir)
    df = read_csv(
        spark, child(output_dir, export.MESSAGES_TABLE), message_schema(file_id=LONG)
    )
    return df.fillna("", ["message_text"])


def full_case_job(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full case job and return the control totals of its nine tables."""
    output_dir = output_dir or new_work_folder(spark, "full_case")
    return full_case.run_full_case_job(
        spark, table_path(case_dir, "export_files"), output_dir
    )


def resume_export_job(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export half of the files, stop, resume with the rest, and return each file's outcome."""
    output_dir = output_dir or new_work_folder(spark, "resumed_export")
    input_path = table_path(case_dir, "export_files")
    run_export = partial(
        resumable_export.run_resumable_export, spark, input_path, output_dir
    )
    first_batch_size = (read_table(spark, case_dir, "export_files").count() + 1) // 2
    run_export(files_per_batch=max(first_batch_size, 1), max_batches=1)
    run_export()
    return resumable_export.read_file_outcomes(spark, output_dir)


def upsert_redelivered_exports(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries in two chronological batches and return the current summary."""
    exports = CurrentExports(
        spark, output_dir or new_work_folder(spark, "current_exports")
    )
    for batch in inputs.split_at_median(
        inputs.read_case_deliveries(spark, case_dir), "received_at"
    ):
        exports.upsert(batch)
    return exports.summary()
