"""Process a case end to end, from delivered files to all nine tables and their control totals."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from threadtrace.jobs.analyses import (
    build_report_analyses,
    build_temporal_analysis,
    write_analyses,
)
from threadtrace.jobs.export import (
    EXPORT_TABLES,
    MESSAGES_TABLE,
    SUMMARY_TABLE,
    build_ordered_messages,
    write_export_tables,
)
from threadtrace.plans.delivery_audit import get_latest_per_export
from threadtrace.schemas import ANALYSIS_TABLES, LONG, message_schema
from threadtrace.settings import (
    BURST_THRESHOLD_SECONDS,
    DEFAULT_EXPORT_SETTINGS,
    ExportSettings,
)
from threadtrace.sources.csv_tables import read_csv, summary_csv_schema
from threadtrace.sources.deliveries import ValidatedDeliveries, read_deliveries
from threadtrace.sources.folders import child, require_disjoint_paths
from threadtrace.sources.workspace import materialize, scratch

_OUTPUT_SCHEMAS = {
    MESSAGES_TABLE: message_schema(export_id=LONG),
    SUMMARY_TABLE: summary_csv_schema(export_id=LONG),
    **ANALYSIS_TABLES,
}
# Per-table overrides of the default control total, ``sum(message_count)``.
_CONTROL_TOTAL_EXPRS = {
    MESSAGES_TABLE: "sum(message_len)",
    "conversations_with_deleted_messages": "sum(deleted_message_count)",
    "message_time_gaps": "count(time_gap_seconds)",
    "burst_activity": "sum(burst_message_count)",
}


def run_full_case_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
    burst_threshold_seconds: int = BURST_THRESHOLD_SECONDS,
) -> DataFrame:
    """Rebuild and analyse the latest well-formed delivery of each export; return control totals.

    The analyses read the message table back from disk, so they reflect exactly the data that the
    recipient gets.
    """
    require_disjoint_paths(
        spark, input_path, output_dir, [*EXPORT_TABLES, *ANALYSIS_TABLES]
    )
    analyses = [
        *build_report_analyses(),
        build_temporal_analysis(burst_threshold_seconds),
    ]
    with scratch(spark):
        deliveries = ValidatedDeliveries.of(read_deliveries(spark, input_path))
        latest_files = materialize(
            get_latest_per_export(deliveries.files.filter("well_formed"))
        )
        latest_deliveries = replace(
            deliveries,
            accepted=deliveries.accepted.join(latest_files, "file_id", "left_semi"),
        )
        messages = build_ordered_messages(latest_deliveries, settings, ["export_id"])
        write_export_tables(
            messages, ["export_id"], deliveries, partial(child, output_dir)
        )
    write_analyses(spark, child(output_dir, MESSAGES_TABLE), output_dir, *analyses)
    return compute_control_totals(spark, output_dir)


def compute_control_totals(
    spark: SparkSession,
    output_dir: str,
    table_names: Iterable[str] = tuple(_OUTPUT_SCHEMAS),
) -> DataFrame:
    """Compute each output table's row count and control total for downstream reconciliation."""
    totals = (
        read_csv(spark, child(output_dir, name), _OUTPUT_SCHEMAS[name]).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({_CONTROL_TOTAL_EXPRS.get(name, 'sum(message_count)')}, 0) AS control_total",
        )
        for name in table_names
    )
    return reduce(DataFrame.union, totals)
