"""Audit delivered files for data lost during parsing and for changes between deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.operators.running import after, before, with_running
from threadtrace.operators.slices import slice_by_range
from threadtrace.plans.reconstruction import RawExports, rebuild_messages
from threadtrace.settings import MISSING_TOKENS, DEFAULT_EXPORT_SETTINGS, ExportSettings
from threadtrace.sources.deliveries import file_verdicts
from threadtrace.sources.workspace import materialize

# Sort key for an export's deliveries: a greater value means a more recent delivery.
_RECENCY = "struct(received_at, file_id)"


def valid_deliveries(chunks: DataFrame) -> DataFrame:
    """Return the ``export_id``, ``received_at`` and ``file_id`` of each well-formed file."""
    return (
        file_verdicts(chunks)
        .filter("well_formed")
        .select("export_id", "received_at", "file_id")
    )


def get_latest_per_export(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest ``valid_deliveries`` row per export, breaking ties by highest file ID."""
    latest = F.max(F.struct("received_at", "file_id", *extra_cols)).alias("newest")
    return deliveries.groupBy("export_id").agg(latest).select("export_id", "newest.*")


def missing_token_losses(
    chunks: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Find messages whose literal text, such as ``NA``, is parsed as a missing value."""
    raw_exports = RawExports.from_deliveries(chunks, missing_tokens=())
    matched_token = F.when(F.col("col2").isin(*missing_tokens), F.col("col2"))
    return (
        raw_exports.with_records(
            raw_exports.records.withColumn("original_text", matched_token)
        )
        .numbered()
        .filter("original_text IS NOT NULL AND kind = 'message'")
        .selectExpr(
            "file_id", "row_num", "conv_seq", "col1 AS sender_email", "original_text"
        )
    )


def delivery_changes(
    chunks: DataFrame, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
) -> DataFrame:
    """Find messages whose occurrence count differs between consecutive deliveries of an export.

    Messages are compared by conversation ID, sender and text, not by position. Each file is rebuilt
    once and compared with both the previous and next delivery; exports delivered once are skipped.
    """
    order_cols = ["received_at", "file_id"]
    deliveries, slices = slice_by_range(
        materialize(valid_deliveries(chunks)), ["export_id"], order_cols
    )
    with_adjacent_files = with_running(
        deliveries,
        ["export_id"],
        order_cols,
        slices,
        previous=before(F.max, _RECENCY),
        next=after(F.min, _RECENCY),
    )
    files_to_compare = materialize(
        with_adjacent_files.filter(
            "previous IS NOT NULL OR next IS NOT NULL"
        ).selectExpr(
            "export_id",
            "file_id",
            "previous.file_id AS previous",
            "next.file_id AS next",
        )
    )
    redelivered_chunks = chunks.join(files_to_compare, "file_id", "left_semi")
    exports = RawExports.from_deliveries(redelivered_chunks, settings.missing_tokens)
    comparison_cols = ["conversation_id", "sender_email", "message_text"]
    return (
        rebuild_messages(exports, settings)
        .join(files_to_compare, "file_id")
        .selectExpr(
            "export_id",
            *comparison_cols,
            "stack(2, previous, file_id, true, file_id, next, false) AS (earlier, later, is_later)",
        )
        .filter("earlier IS NOT NULL AND later IS NOT NULL")
        .groupBy("export_id", "earlier", "later", *comparison_cols)
        .agg(
            F.expr("count_if(NOT is_later) AS previous_count"),
            F.expr("count_if(is_later) AS current_count"),
        )
        .filter("previous_count != current_count")
        .withColumnsRenamed({"earlier": "previous_file_id", "later": "file_id"})
    )
