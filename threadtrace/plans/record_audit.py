"""Reconcile the rebuilt tables with the raw records and report data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions import records as rules
from threadtrace.functions.text import join_in_order, lower_ascii, null_to_empty
from threadtrace.operators.digests import sha256_of_parts
from threadtrace.operators.running import after, before, cumulative, with_running
from threadtrace.operators.slices import SLICE_COLUMN, partition_keys
from threadtrace.plans.reconstruction import (
    RawExports,
    assign_messages_to_blocks,
    with_settings,
)
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings

BLOCK_KEY = ["export_id", "conv_seq"]


def parsed_dates(
    records: DataFrame, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
) -> DataFrame:
    """Return each raw date string with its parsed timestamp, for auditing the timeline."""
    return with_settings(
        records.filter(F.col("col1") == rules.DATE_LABEL), settings
    ).selectExpr(
        "export_id", "file_offset", "col2 AS datetime_raw", "time AS parsed_datetime"
    )


def record_reconciliation(exports: RawExports) -> DataFrame:
    """Count records by kind, and the resulting conversations, for each export."""
    count_columns = ["record_count", *(f"{kind}_count" for kind in rules.RECORD_KINDS)]
    return (
        exports.numbered()
        .groupBy(*exports.keys, "conv_seq")
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in rules.RECORD_KINDS
            ),
        )
        .groupBy(*exports.keys)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in count_columns),
            F.expr("count_if(message_count > 0) AS conversation_count"),
            F.expr("count_if(message_count = 0 AND conv_seq > 0) AS empty_block_count"),
            F.expr("sum(if(conv_seq = 0, message_count, 0)) AS unmarked_message_count"),
        )
    )


def unrecognized_records(exports: RawExports) -> DataFrame:
    """Return the records excluded from all outputs, with their likely type in ``resembles``.

    The records are not repaired.
    """
    is_other = rules.record_kind(F.col("col1")) == "other"
    pruned_records = exports.records.withColumn("col2", F.when(is_other, F.col("col2")))
    labels = [
        variant.lower()
        for label in rules.METADATA_LABELS
        for variant in (label, label[:-1])
    ]
    normalized = F.col("tidy")
    likely_type = (
        F.when(normalized == "", "blank")
        .when(normalized.contains("@"), "sender")
        .when(normalized.startswith("apd"), "marker")
        .when(normalized.isin(labels), "label")
        .otherwise("unknown")
    )
    return (
        exports.with_records(pruned_records)
        .numbered()
        .filter("kind = 'other'")
        .withColumn(
            "tidy", lower_ascii(F.btrim(null_to_empty("col1"), F.lit(" \t\r\n")))
        )
        .select(
            *exports.keys,
            "row_num",
            "conv_seq",
            "col1",
            "col2",
            likely_type.alias("resembles"),
        )
    )


def metadata_conflicts(exports: RawExports) -> DataFrame:
    """Find blocks with conflicting values for the same metadata label.

    A conflict suggests a missing marker or an edited export.
    """
    first_field = F.col("col1")
    position = exports.position
    is_label_or_marker = first_field.isin(*rules.METADATA_LABELS) | rules.is_marker(
        first_field
    )
    label_key = [*exports.keys, "conv_seq", "label"]
    distinct_values = (
        exports.with_records(exports.records.filter(is_label_or_marker))
        .numbered()
        .filter("NOT is_marker AND col2 IS NOT NULL")
        .withColumnRenamed("col1", "label")
        .groupBy(*label_key, "col2")
        .agg(F.min(position).alias(position), F.count("*").alias("uses"))
    )
    ranked = with_running(
        distinct_values,
        label_key,
        [position],
        exports.slices,
        kept=before(F.min, f"struct({position}, col2)"),
        place=cumulative(F.sum, "1"),
        uses_so_far=cumulative(F.sum, "uses"),
        later_values=after(F.sum, "1"),
        later_uses=after(F.sum, "uses"),
    )
    return ranked.filter("place = 2").selectExpr(
        *label_key,
        "kept.col2 AS kept_value",
        "col2 AS first_ignored_value",
        "uses_so_far + coalesce(later_uses, 0) AS value_count",
        "place + coalesce(later_values, 0) AS distinct_count",
    )


def metadata_quality(blocks: DataFrame) -> DataFrame:
    """Count ``block_metadata`` conversations with nonstandard or missing metadata, per export."""
    conditions = {
        "conversation_count": "true",
        "uuid_count": "conversation_id_is_uuid",
        "nonstandard_id_count": "conversation_id IS NOT NULL AND NOT conversation_id_is_uuid",
        "missing_id_count": "conversation_id IS NULL",
        "missing_call_id_count": "platform_call_id IS NULL",
        "missing_date_count": "datetime_raw IS NULL",
        "unreadable_date_count": "datetime_raw IS NOT NULL AND conversation_datetime IS NULL",
    }
    return (
        blocks.filter("message_count > 0")
        .groupBy("export_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def extraction_group_profile(blocks: DataFrame) -> DataFrame:
    """Profile ``block_metadata`` by marker text, which identifies a batch, not a conversation."""
    return (
        blocks.filter("conv_seq > 0")
        .groupBy("extraction_group_id")
        .agg(
            F.count_distinct("export_id").alias("export_count"),
            F.count("*").alias("block_count"),
            F.count_distinct("conversation_id").alias("conversation_id_count"),
            F.sum("message_count").alias("message_count"),
            F.min("conversation_datetime").alias("first_time"),
            F.max("conversation_datetime").alias("last_time"),
        )
    )


def message_provenance(exports: RawExports) -> DataFrame:
    """Return the source position of each message and of the records it inherits metadata from."""
    return assign_messages_to_blocks(exports).selectExpr(
        *exports.keys,
        *dict.fromkeys(["row_num", exports.position]),
        *(
            f"{attr}_entry.position AS {attr}_offset"
            for attr in ("marker", "id", "call", "date")
        ),
    )


def block_fingerprints(exports: RawExports) -> DataFrame:
    """Compute the SHA-256 of each raw block so source integrity can be verified independently.

    The digest covers the block's fields in order. A null is serialized as ``-`` and any other field
    as ``<code points>:<text>``. The slices of a multi-slice block are serialized in parallel.
    """
    field_exprs = [
        f"coalesce(concat(length({name}), ':', {name}), '-')"
        for name in ("col1", "col2")
    ]
    serialized = join_in_order(exports.position, F.expr(" || ".join(field_exprs))).cast(
        "binary"
    )
    record_count = F.count("*").alias("record_count")
    fragments = exports.numbered_with_cuts().groupBy(
        *partition_keys(BLOCK_KEY, exports.slices)
    )
    if exports.slices is None:
        return fragments.agg(record_count, F.sha2(serialized, 256).alias("fingerprint"))
    parts = fragments.agg(
        record_count, serialized.alias("part"), F.expr("count(cut) = 0 AS is_whole")
    )
    digests = sha256_of_parts(
        parts, BLOCK_KEY, SLICE_COLUMN, F.col("is_whole"), summed=["record_count"]
    )
    return digests.withColumnRenamed("sha256", "fingerprint")
