"""Combine message tables from external tools into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.sources.folders import child, require_disjoint_paths
from threadtrace.sources.message_files import load_messages
from threadtrace.sources.tables import write_table

IMPORTED_MESSAGES_FILE = "stored_messages.parquet"


def run_message_import(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write the CSV files at ``input_path`` as one typed table, and return it.

    Columns are resolved by ``load_messages``, and nothing is written if a file is rejected. The
    table name follows the case folder convention, so analysis jobs and named queries can read it.
    """
    require_disjoint_paths(spark, input_path, output_dir, [IMPORTED_MESSAGES_FILE])
    return write_table(
        load_messages(spark, input_path), child(output_dir, IMPORTED_MESSAGES_FILE)
    )
