"""Readers that load the tables of a case directory as inputs for the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.plans.reconstruction import RawExports
from threadtrace.schemas import CASE_TABLES
from threadtrace.sources.deliveries import read_deliveries
from threadtrace.sources.folders import exists
from threadtrace.sources.tables import read_existing_columns, read_table, table_path


def read_raw_exports(spark: SparkSession, case_dir: str) -> RawExports:
    return RawExports.from_records(read_table(spark, case_dir, "export_records"))


def read_case_deliveries(spark: SparkSession, case_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(case_dir, "export_files"))


def messages(spark: SparkSession, case_dir: str) -> DataFrame:
    return read_table(spark, case_dir, "stored_messages")


def read_activity(spark: SparkSession, case_dir: str) -> DataFrame:
    """Read sender activity from the stored messages, unioned with ``message_log`` if it exists."""
    stored_activity = messages(spark, case_dir).select(
        *CASE_TABLES["message_log"].names
    )
    if not exists(spark, table_path(case_dir, "message_log")):
        return stored_activity
    return stored_activity.union(read_table(spark, case_dir, "message_log"))


def read_unvalidated_messages(spark: SparkSession, case_dir: str) -> DataFrame:
    """Read only the message columns present in storage, so validation can detect missing ones."""
    return read_existing_columns(
        spark, table_path(case_dir, "stored_messages"), "stored_messages"
    )


def register(spark: SparkSession, case_dir: str) -> DataFrame:
    return read_table(spark, case_dir, "export_register")


def holds(spark: SparkSession, case_dir: str) -> DataFrame:
    return read_table(spark, case_dir, "legal_holds")


def split_at_median(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two batches at the approximate median of a non-null column."""
    # Pass the median as a string: a Python datetime would be interpreted in the session time zone.
    median = df.select(F.percentile_approx(column, 0.5).cast("string")).first()[0]
    in_first_batch = F.col(column) <= F.lit(median).cast(df.schema[column].dataType)
    return df.filter(in_first_batch), df.filter(~in_first_batch)
