"""Assemble conversations from raw records that arrive incrementally and out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.functions.records import record_kind
from threadtrace.operators.running import before, cumulative, with_running
from threadtrace.operators.slices import SliceSpec, slice_by_quantiles
from threadtrace.plans.reconstruction import (
    block_aggregates,
    with_block_attributes,
    with_settings,
)
from threadtrace.schemas import LONG, TEXT, TIME, schema
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from threadtrace.sources.batch_store import StoredTable
from threadtrace.sources.workspace import materialize
from threadtrace.streaming.base import StreamJob

# Blocks are keyed by marker offset, which later records cannot change. It is null for block 0.
_BLOCK_KEY = ["export_id", "marker_offset"]
# The offset range that each batch of records covers, per export.
_EXTENTS = StoredTable("extents", schema(export_id=LONG, first_new=LONG, last_new=LONG))


class BlockAssembly(StreamJob):
    """Incrementally maintains the blocks table, where a late marker can split any existing block.

    Records are therefore retained, without message text. They are stored in a table because
    per-export state would put a whole export into one task. For each export, a batch reassembles
    only the offset range from the marker before its first new record to the marker after its last,
    and reads only the earlier batches that overlap those ranges.
    """

    reads = "export_records"
    table = StoredTable(
        "blocks",
        schema(
            export_id=LONG,
            marker_offset=LONG,
            start_offset=LONG,
            extraction_group_id=TEXT,
            conversation_id=TEXT,
            conversation_datetime=TIME,
            message_count=LONG,
            participant_count=LONG,
            deleted_count=LONG,
        ),
        keys=_BLOCK_KEY,
        order=_BLOCK_KEY,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records = with_settings(stream_df, self.settings).drop("col2")
        return records.withColumn("kind", record_kind(F.col("col1")))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sorted_records = batch_df.sortWithinPartitions("export_id", "file_offset")
        new_records = self.store.stage("records", batch_id, sorted_records)
        extents = new_records.groupBy("export_id").agg(
            F.min("file_offset").alias("first_new"),
            F.max("file_offset").alias("last_new"),
        )
        extents = self.store.stage(_EXTENTS.name, batch_id, extents)
        min_id, max_id = extents.selectExpr("min(export_id)", "max(export_id)").first()
        export_filter = F.col("export_id").between(min_id, max_id)

        ranges = materialize(self._affected_stretches(extents, export_filter))
        candidates = (
            self.store.history(_EXTENTS).filter(export_filter).join(ranges, "export_id")
        )
        batch_ids = (
            candidates.filter(_overlaps("first_new", "last_new"))
            .select("batch")
            .distinct()
        )
        stored_records = self.store.batches(
            StoredTable("records", new_records.schema),
            [id_ for (id_,) in batch_ids.collect()],
        ).filter(export_filter)
        in_range = _overlaps("file_offset", "file_offset")
        affected_records = stored_records.join(ranges, "export_id").filter(in_range)
        records = affected_records.select(*new_records.columns).union(new_records)
        slices = slice_by_quantiles(records, ["export_id"], "file_offset")
        super().write_batch(_assemble_blocks(records, slices, ranges), batch_id)

    def _affected_stretches(self, spans: DataFrame, export_filter: Column) -> DataFrame:
        """Return the known marker offsets (``since``, ``until``) around each export's new rows."""
        # Markers are never removed, so superseded row versions are as valid here as current ones.
        markers = (
            self.store.history(self.table).filter(export_filter).select(*_BLOCK_KEY)
        )
        return (
            markers.join(spans, "export_id")
            .unionByName(spans, allowMissingColumns=True)
            .groupBy("export_id")
            .agg(
                F.expr(
                    "max(if(marker_offset <= first_new, marker_offset, NULL)) AS since"
                ),
                F.expr(
                    "min(if(marker_offset > last_new, marker_offset, NULL)) AS until"
                ),
            )
        )

    def result(self) -> DataFrame:
        return super().result().filter("message_count > 0").drop("marker_offset")


def _overlaps(first: str, last: str) -> str:
    """Build a SQL predicate: ``[first, last]`` overlaps ``[since, until)``; null is unbounded."""
    return f"({last} >= since) IS NOT FALSE AND ({first} < until) IS NOT FALSE"


def _assemble_blocks(
    records: DataFrame, slices: SliceSpec | None, ranges: DataFrame
) -> DataFrame:
    block_records = with_running(
        records,
        ["export_id"],
        ["file_offset"],
        slices,
        row_count=records.count(),
        marker_offset=cumulative(F.max, "if(kind = 'marker', file_offset, NULL)"),
        # Duplicate records are adjacent once sorted, so the previous offset identifies them.
        previous_offset=before(F.max, "file_offset"),
    ).filter("previous_offset IS DISTINCT FROM file_offset")
    # A new marker may reassign every record in block 0, which must then be upserted as empty.
    block_zero = ranges.filter("since IS NULL").select("export_id")
    return (
        with_block_attributes(
            block_records.unionByName(block_zero, allowMissingColumns=True),
            "file_offset",
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            *block_aggregates(),
            F.expr("min(file_offset) AS start_offset"),
            F.expr(
                "count(DISTINCT if(kind = 'message', col1, NULL)) AS participant_count"
            ),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "start_offset",
            "marker_entry.col1 AS extraction_group_id",
            "id_entry.value AS conversation_id",
            "date_entry.time AS conversation_datetime",
            "message_count",
            "participant_count",
            "deleted_count",
        )
    )
