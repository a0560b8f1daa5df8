"""Rebuild conversations from the ordered two-field records of raw exports.

A marker record starts a block, which includes all records up to the next marker. A block's
metadata is the first non-null value for each label, at any position in the block. Records are not
repaired, merged or trimmed, and every message keeps its source row number.

Large exports are processed in slices, so neither an export nor a block has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadtrace.functions import records as rules
from threadtrace.functions.dates import build_fixed_date_parser, parse_datetime
from threadtrace.functions.messages import count_deleted
from threadtrace.functions.text import null_to_empty
from threadtrace.operators.running import RunningAggregate, cumulative, with_running
from threadtrace.operators.slices import (
    SLICE_COLUMN,
    SkewedGroups,
    SliceSpec,
    slice_by_quantiles,
    partition_keys,
)
from threadtrace.schemas import message_schema, summary_schema
from threadtrace.settings import (
    MISSING_TOKENS,
    SLICE_ROWS,
    DEFAULT_EXPORT_SETTINGS,
    WHOLE_FILE_BYTES,
    ExportSettings,
)
from threadtrace.sources.deliveries import read_records
from threadtrace.sources.workspace import materialize


@dataclass(frozen=True)
class RawExports:
    """Raw records (``col1``, ``col2``) of any number of exports, with their partitioning and order.

    The ``keys`` columns identify an export. The ``position`` column increases in file order and is
    unique within an export; DataFrame row order is ignored. With ``in_key_order``, the single
    shuffle needed to rebuild messages also puts them in source order.
    """

    records: DataFrame
    keys: Sequence[str]
    position: str
    slices: SliceSpec | None
    in_key_order: bool = False

    @classmethod
    def from_records(cls, records: DataFrame) -> RawExports:
        """Build from rows of ``export_id``, ``file_offset``, ``col1`` and ``col2``.

        ``col1`` and ``col2`` are cast to string.
        """
        slices = slice_by_quantiles(records, ["export_id"], "file_offset")
        string_columns = {name: F.expr(f"string({name})") for name in ("col1", "col2")}
        return cls(
            records.withColumns(string_columns), ["export_id"], "file_offset", slices
        )

    @classmethod
    def from_deliveries(
        cls,
        chunks: DataFrame,
        missing_tokens: Sequence[str] = MISSING_TOKENS,
        keys: Sequence[str] = ("file_id",),
        files: DataFrame | None = None,
        in_key_order: bool = False,
    ) -> RawExports:
        """Build from the well-formed files in ``chunks``. ``keys`` must uniquely identify a file.

        Pass a persisted ``files`` table with ``size_bytes`` to avoid an extra scan of the contents.
        """
        spark = chunks.sparkSession
        files = chunks.filter("piece = 0") if files is None else files
        oversized = files.filter(f"size_bytes > {WHOLE_FILE_BYTES.get(spark)}")
        if not (skewed := SkewedGroups.among(oversized, keys, "size_bytes")):
            # Range partitioning samples its input, which is cheap before the files are parsed.
            whole_files = chunks.repartitionByRange(*keys) if in_key_order else chunks
            return cls(
                read_records(whole_files, missing_tokens, keys),
                keys,
                "row_num",
                None,
                in_key_order,
            )
        # Sliced records are read more than once, so materialize them to avoid reparsing.
        records = materialize(
            read_records(chunks.filter(skewed.test), missing_tokens, keys)
        )
        records = records.unionByName(
            read_records(chunks.filter(~skewed.test), missing_tokens, keys)
        )
        slices = SliceSpec(skewed.test, F.expr(f"row_num div {SLICE_ROWS.get(spark)}"))
        return cls(records, keys, "row_num", slices, in_key_order)

    def with_records(self, records: DataFrame) -> RawExports:
        return replace(self, records=records)

    def numbered(self, **extra_aggregates: RunningAggregate) -> DataFrame:
        """Add ``kind``, a 1-based ``row_num`` and ``conv_seq``, the running count of markers."""
        aggregates = {
            "conv_seq": cumulative(F.sum, "int(is_marker)"),
            **extra_aggregates,
        }
        if self.position != "row_num":
            aggregates["row_num"] = cumulative(F.sum, "1")
        first_field = F.col("col1")
        flagged = self.records.withColumn("is_marker", rules.is_marker(first_field))
        numbered = with_running(
            flagged, self.keys, [self.position], self.slices, **aggregates
        )
        return numbered.withColumn("kind", rules.record_kind(first_field))

    def numbered_with_cuts(
        self,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        attributes: Sequence[str] = (),
    ) -> DataFrame:
        """Number the records as ``numbered`` does, adding a ``cut`` column if there are slices.

        ``cut`` is null unless the block spans multiple slices. It holds ``messages_before``, the
        block's message count in earlier slices, and the block-wide minimum of each of the
        ``attributes`` added by ``prepare``. Each slice receives its cross-slice state as one extra
        row, so the records are shuffled once and never joined.
        """
        if self.slices is None:
            return self.numbered()
        slice_offsets = _compute_slice_offsets(self, prepare, attributes)
        rows = self.slices.assign(self.records).unionByName(
            slice_offsets, allowMissingColumns=True
        )
        if self.in_key_order:
            rows = rows.repartitionByRange(*self.keys, SLICE_COLUMN)
        running_window = _running_slice_window(self)
        offset = F.first("opening").over(running_window)
        marker_count = F.count_if(rules.is_marker(F.col("col1"))).over(running_window)
        sequence_columns = {"conv_seq": F.zeroifnull(offset["markers"]) + marker_count}
        if self.position != "row_num":
            record_count = F.count(self.position).over(running_window)
            sequence_columns["row_num"] = F.zeroifnull(offset["records"]) + record_count
        return (
            rows.withColumns({**sequence_columns, "cut_blocks": offset["cut_blocks"]})
            .filter(F.col(self.position).isNotNull())
            .withColumn("cut", F.try_element_at("cut_blocks", "conv_seq"))
            .withColumn("kind", rules.record_kind(F.col("col1")))
        )


def _running_slice_window(exports: RawExports) -> WindowSpec:
    slice_window = Window.partitionBy(*exports.keys, SLICE_COLUMN).orderBy(
        F.asc_nulls_first(exports.position)
    )
    return slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compute_slice_offsets(
    exports: RawExports,
    prepare: Callable[[DataFrame], DataFrame] | None,
    attributes: Sequence[str],
) -> DataFrame:
    """Compute record and marker offsets and cross-slice blocks for each slice of a large export.

    Only a slice's first and last blocks can cross its boundaries, so only those two are kept.
    """
    keys, slices = exports.keys, exports.slices
    records = slices.assign(exports.records.filter(slices.large))
    records = records.withColumn("kind", rules.record_kind(F.col("col1")))
    fragment = F.struct("local_seq", "messages", *attributes)
    slice_stats = (
        (prepare(records) if prepare else records)
        .withColumn(
            "local_seq",
            F.expr("count_if(kind = 'marker')").over(_running_slice_window(exports)),
        )
        .groupBy(*keys, SLICE_COLUMN, "local_seq")
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(kind = 'message') AS messages"),
            *(F.min(attr).alias(attr) for attr in attributes),
        )
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.sum("records").alias("records"),
            F.max("local_seq").alias("markers"),
            F.array_distinct(F.array(F.min(fragment), F.max(fragment))).alias("ends"),
        )
    )

    def sum_preceding_slices(column: str, *partition_columns: str) -> Column:
        ordered_window = Window.partitionBy(*partition_columns).orderBy(SLICE_COLUMN)
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    block_window = Window.partitionBy(*keys, "conv_seq")
    block_state = F.struct(
        sum_preceding_slices("messages", *keys, "conv_seq").alias("messages_before"),
        *(F.min(attr).over(block_window).alias(attr) for attr in attributes),
    )
    return (
        slice_stats.withColumns(
            {name: sum_preceding_slices(name, *keys) for name in ("records", "markers")}
        )
        .selectExpr(*keys, SLICE_COLUMN, "records", "markers", "inline(ends)")
        .withColumn("conv_seq", F.expr("markers + local_seq"))
        .withColumn(
            "entry",
            F.when(
                F.count("*").over(block_window) > 1, F.struct("conv_seq", block_state)
            ),
        )
        .groupBy(*keys, SLICE_COLUMN, "records", "markers")
        .agg(F.expr("map_from_entries(collect_list(entry)) AS cut_blocks"))
        .selectExpr(
            *keys, SLICE_COLUMN, "struct(records, markers, cut_blocks) AS opening"
        )
    )


def with_settings(records: DataFrame, settings: ExportSettings) -> DataFrame:
    """Apply ``with_parsed_values`` using the same settings for every export."""
    return with_parsed_values(
        records.withColumns(
            {
                "date_reader": build_fixed_date_parser(settings.datetime_format),
                "deleted_marker": F.lit(settings.deleted_marker),
            }
        )
    )


def with_parsed_values(records: DataFrame) -> DataFrame:
    """Parse the metadata value, timestamp and deletion flag from ``col2``.

    Settings are read from the ``date_reader`` and ``deleted_marker`` columns. After this step,
    plans that do not return message text can prune it.
    """
    return records.withColumns(
        {
            "value": F.when(F.col("col1").isin(*rules.METADATA_LABELS), F.col("col2")),
            "time": F.when(
                F.col("col1") == rules.DATE_LABEL, parse_datetime("col2", "date_reader")
            ),
            "reads_deleted": F.expr("coalesce(col2, '') = deleted_marker"),
        }
    ).drop("date_reader", "deleted_marker")


# Record-level columns that describe a block. The block-level value of each is its minimum.
BLOCK_ATTRIBUTES = (
    "marker_entry",
    "id_entry",
    "call_entry",
    "date_entry",
    "deleted_at",
)


def with_block_attributes(records: DataFrame, position: str) -> DataFrame:
    """Add ``BLOCK_ATTRIBUTES`` to records that have ``kind`` and ``with_parsed_values`` columns.

    Each entry is a struct whose first field is the record's position, so ``min`` picks the first.
    """
    position_field = F.expr(f"{position} AS position")

    def build_entry(label: str, *extra_fields: Column | str) -> Column:
        has_label_value = F.expr(f"col1 = '{label}' AND value IS NOT NULL")
        return F.when(has_label_value, F.struct(position_field, "value", *extra_fields))

    return records.withColumns(
        {
            "marker_entry": F.when(
                F.expr("kind = 'marker'"), F.struct(position_field, "col1")
            ),
            "id_entry": build_entry(
                rules.ID_LABEL, rules.is_uuid(F.col("value")).alias("is_uuid")
            ),
            "call_entry": build_entry(rules.CALL_LABEL),
            "date_entry": build_entry(rules.DATE_LABEL, "time"),
            "deleted_at": F.expr(
                f"if(kind = 'message' AND reads_deleted, {position}, NULL)"
            ),
        }
    )


def block_aggregates() -> list[Column]:
    """Return block-level attribute and count aggregates for ``with_block_attributes`` rows."""
    return [
        *(F.expr(f"min({attr}) AS {attr}") for attr in BLOCK_ATTRIBUTES),
        F.expr("count_if(kind = 'message') AS message_count"),
        F.expr("count(deleted_at) AS deleted_count"),
    ]


def _block_columns() -> dict[str, Column]:
    """Return the output columns derived from a block's ``conv_seq`` and ``BLOCK_ATTRIBUTES``."""
    marker = F.expr("marker_entry.col1")
    return {
        "extraction_group_id": marker,
        "conversation_uid": rules.conversation_uid(marker, F.col("conv_seq")),
        "conversation_id": F.expr("id_entry.value"),
        "conversation_id_is_uuid": F.expr("coalesce(id_entry.is_uuid, false)"),
        "platform_call_id": F.expr("call_entry.value"),
        "datetime_raw": F.expr("date_entry.value"),
        "conversation_datetime": F.expr("date_entry.time"),
    }


def record_ledger(exports: RawExports) -> DataFrame:
    """Return the row number, kind and block of every record, for reconciliation."""
    latest_marker = cumulative(
        F.max, f"if(is_marker, struct({exports.position}, col1), NULL)"
    )
    position_columns = dict.fromkeys([exports.position, "row_num"])
    return exports.numbered(marker=latest_marker).selectExpr(
        *exports.keys,
        *position_columns,
        "kind",
        "conv_seq",
        "marker.col1 AS extraction_group_id",
    )


def assemble_blocks(exports: RawExports) -> DataFrame:
    """Aggregate ``with_parsed_values`` records to one row per block, even if it has no messages."""
    participants = F.expr(
        "sort_array(collect_set(if(kind = 'message', col1, NULL))) AS participants"
    )
    return (
        with_block_attributes(exports.numbered(), exports.position)
        .groupBy(*exports.keys, "conv_seq")
        .agg(*block_aggregates(), participants)
        .withColumns(_block_columns())
    )


def block_metadata(
    exports: RawExports, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
) -> DataFrame:
    """Return the IDs and timestamp of every block, including those excluded from the summary."""
    return assemble_blocks(
        exports.with_records(with_settings(exports.records, settings))
    ).select(
        *exports.keys,
        "conv_seq",
        "extraction_group_id",
        "conversation_id",
        "conversation_id_is_uuid",
        "platform_call_id",
        "datetime_raw",
        "conversation_datetime",
        "message_count",
    )


def conversation_summary(
    exports: RawExports, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
) -> DataFrame:
    """Summarize the message count, participants and deletions of each block that has messages."""
    blocks = assemble_blocks(
        exports.with_records(with_settings(exports.records, settings))
    )
    return summarize_blocks(blocks, exports.keys)


def summarize_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the conversation summary from the output of ``assemble_blocks``."""
    return (
        blocks.filter("message_count > 0")
        .withColumn("has_deleted_messages", F.expr("deleted_count > 0"))
        .select(*keys, *summary_schema().names)
    )


def summarize_messages(
    messages: DataFrame, keys: Sequence[str] = ("export_id",)
) -> DataFrame:
    """Compute ``conversation_summary`` from messages that have already been rebuilt."""
    blocks = messages.groupBy(
        *keys,
        "conv_seq",
        "extraction_group_id",
        "conversation_uid",
        "conversation_id",
        "platform_call_id",
        "conversation_datetime",
    ).agg(
        F.count("*").alias("message_count"),
        count_deleted().alias("deleted_count"),
        F.sort_array(F.collect_set("sender_email")).alias("participants"),
    )
    return summarize_blocks(blocks, keys)


def run_totals(summary: DataFrame) -> DataFrame:
    """Return one row with the summary's total conversation and message counts."""
    return summary.selectExpr(
        "count(*) AS conversation_count",
        "coalesce(sum(message_count), 0) AS message_count",
    )


def assign_messages_to_blocks(
    exports: RawExports, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
) -> DataFrame:
    """Return numbered messages with ``message_sequence`` and their block's ``BLOCK_ATTRIBUTES``.

    Blocks within one slice are resolved with a window; blocks that span slices also use ``cut``.
    """

    def prepare(records: DataFrame) -> DataFrame:
        return with_block_attributes(with_settings(records, settings), exports.position)

    records = prepare(exports.numbered_with_cuts(prepare, BLOCK_ATTRIBUTES))
    partition_columns = partition_keys(exports.keys, exports.slices)
    fragment_window = Window.partitionBy(*partition_columns, "conv_seq").orderBy(
        exports.position
    )
    full_window = fragment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = fragment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    attributes = {
        attr: F.nth_value(attr, 1, ignoreNulls=True).over(full_window)
        for attr in BLOCK_ATTRIBUTES
    }
    sequence = F.expr("count_if(kind = 'message')").over(running_window)

    if exports.slices:
        block_state = F.col("cut")
        attributes = {
            attr: F.coalesce(block_state[attr], local)
            for attr, local in attributes.items()
        }
        sequence += F.coalesce(block_state["messages_before"], F.lit(0))
    return records.withColumns({**attributes, "message_sequence": sequence}).filter(
        "kind = 'message'"
    )


def rebuild_messages(
    exports: RawExports, settings: ExportSettings = DEFAULT_EXPORT_SETTINGS
) -> DataFrame:
    """Build the message table, one row per message record, keeping and flagging deleted ones."""
    text = null_to_empty("col2")
    messages = (
        assign_messages_to_blocks(exports, settings)
        .withColumns(
            {
                **_block_columns(),
                "conversation_block_id": F.col("conv_seq"),
                "sender_email": F.col("col1"),
                "message_text": text,
                "message_len": rules.message_length(text),
                "message_status": rules.message_status(text, settings.deleted_marker),
                "has_deleted_in_conversation": F.expr("deleted_at IS NOT NULL"),
            }
        )
        .select(*exports.keys, *message_schema().names)
    )
    if exports.in_key_order:
        return messages.sortWithinPartitions(*exports.keys, "row_num")
    return messages


class RebuildResult(NamedTuple):
    messages: DataFrame
    summary: DataFrame


def rebuild(
    records: DataFrame,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
    order: str = "file_offset",
) -> RebuildResult:
    """Build the message table and conversation summary from raw records (``col1``, ``col2``).

    DataFrames are unordered, so ``order`` must name an integer column that increases in file
    order. Without an ``export_id`` column, all records are treated as one export and the results
    omit that column.
    """
    columns_to_drop = [] if "export_id" in records.columns else ["export_id"]
    export_id = F.lit(0) if columns_to_drop else F.col("export_id")
    exports = RawExports.from_records(
        records.select(
            export_id.alias("export_id"),
            F.col(order).alias("file_offset"),
            "col1",
            "col2",
        )
    )
    return RebuildResult(
        rebuild_messages(exports, settings).drop(*columns_to_drop),
        conversation_summary(exports, settings).drop(*columns_to_drop),
    )
