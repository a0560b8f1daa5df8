"""Chain of custody for delivered files: checksums, dispositions and integrity verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.operators.digests import sha256_of_parts
from threadtrace.operators.running import after, with_group_totals, with_running
from threadtrace.operators.slices import slice_by_hash, slice_by_range
from threadtrace.sources.deliveries import FILE_COLUMNS
from threadtrace.sources.workspace import materialize

_ARRIVAL_ORDER = ["received_at", "file_id"]


def file_checksums(chunks: DataFrame) -> DataFrame:
    """Return one row per delivered file, with its ``byte_count`` and ``sha256``."""
    parts = chunks.selectExpr(
        *FILE_COLUMNS, "size_bytes AS byte_count", "piece", "binary(content) AS part"
    )
    keys = [*FILE_COLUMNS, "byte_count"]
    return sha256_of_parts(
        parts, keys, "piece", is_whole=F.expr("length(part) = byte_count")
    )


def custody_manifest(chunks: DataFrame, validation_results: DataFrame) -> DataFrame:
    """List every delivered file with its checksum, earliest identical file and disposition.

    Files marked malformed in ``validation_results`` are ``rejected``. An export's latest
    well-formed file is ``current``, even if empty; each earlier one is ``superseded`` by the next.
    """
    files = materialize(
        file_checksums(chunks).join(
            validation_results.select("file_id", "well_formed"), "file_id"
        )
    )
    arrival_key = f"struct({', '.join(_ARRIVAL_ORDER)})"
    sliced_files, slices = slice_by_range(files, ["export_id"], _ARRIVAL_ORDER)
    successor = after(F.min, f"if(well_formed, {arrival_key}, NULL)")
    with_successor = with_running(
        sliced_files, ["export_id"], _ARRIVAL_ORDER, slices, successor=successor
    )
    checksum_slices = slice_by_hash(files, ["sha256"], "file_id")
    return with_group_totals(
        with_successor, ["sha256"], checksum_slices, first_copy=(F.min, arrival_key)
    ).selectExpr(
        *FILE_COLUMNS,
        "byte_count",
        "sha256",
        "first_copy.file_id AS first_copy_file_id",
        """CASE WHEN NOT well_formed THEN 'rejected' WHEN successor IS NULL THEN 'current'
                ELSE 'superseded' END AS disposition""",
        "if(well_formed, successor.file_id, NULL) AS superseded_by",
    )


def custody_breaches(
    manifest: DataFrame, chunks: DataFrame, join_key: str = "file_id"
) -> DataFrame:
    """Find files that are ``missing``, ``added`` or ``changed`` since ``manifest`` was written.

    Files are matched on the ``join_key`` column. An empty result means nothing has changed.
    """

    def select_file_info(files: DataFrame, alias: str) -> DataFrame:
        return files.selectExpr(
            f"{join_key} AS identity", f"struct(file_id, file_name, sha256) AS {alias}"
        )

    return (
        select_file_info(manifest, "listed")
        .join(select_file_info(file_checksums(chunks), "found"), "identity", "full")
        .filter("listed.sha256 IS DISTINCT FROM found.sha256")
        .selectExpr(
            "coalesce(listed.file_id, found.file_id) AS file_id",
            "coalesce(listed.file_name, found.file_name) AS file_name",
            """CASE WHEN found IS NULL THEN 'missing' WHEN listed IS NULL THEN 'added'
                    ELSE 'changed' END AS finding""",
            "listed.sha256 AS listed_sha256",
            "found.sha256 AS found_sha256",
        )
    )
