"""Write a manifest of the delivered files, and check the files against it later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.plans.custody import custody_breaches, custody_manifest
from threadtrace.sources.deliveries import file_verdicts, read_deliveries
from threadtrace.sources.folders import child, require_disjoint_paths
from threadtrace.sources.tables import is_parquet, write_table
from threadtrace.sources.workspace import scratch

MANIFEST_TABLE = "custody_manifest"
BREACHES_TABLE = "custody_breaches"


def write_manifest(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write ``custody_manifest`` with a row for every delivered file, and return it."""
    require_disjoint_paths(spark, input_path, output_dir, [MANIFEST_TABLE])
    with scratch(spark):
        verdicts = file_verdicts(read_deliveries(spark, input_path))
        manifest = custody_manifest(
            read_deliveries(spark, input_path, unpack=False), verdicts
        )
        return write_table(manifest, child(output_dir, MANIFEST_TABLE))


def verify_deliveries(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Check files against the manifest in ``output_dir``; write and return ``custody_breaches``.

    Files stored in a table are joined on ID. Files on disk are joined on path, because
    overwriting a file changes its ID.
    """
    require_disjoint_paths(spark, input_path, output_dir, [BREACHES_TABLE])
    manifest = spark.read.parquet(child(output_dir, MANIFEST_TABLE))
    join_key = "file_id" if is_parquet(spark, input_path) else "file_name"
    with scratch(spark):
        raw_deliveries = read_deliveries(spark, input_path, unpack=False)
        breaches = custody_breaches(manifest, raw_deliveries, join_key)
        return write_table(breaches, child(output_dir, BREACHES_TABLE))
