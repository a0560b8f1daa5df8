"""Read and write Parquet tables, such as those in a case folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtrace.schemas import CASE_TABLES
from threadtrace.sources.folders import child, first_data_file, replacing


def table_path(case_dir: str, name: str) -> str:
    return child(case_dir, f"{name}.parquet")


def read_table(spark: SparkSession, case_dir: str, name: str) -> DataFrame:
    """Read one of ``CASE_TABLES`` from a file or folder named ``<name>.parquet``."""
    return spark.read.schema(CASE_TABLES[name]).parquet(table_path(case_dir, name))


def read_existing_columns(
    spark: SparkSession, path: str | list[str], name: str
) -> DataFrame:
    """Read only the columns of ``CASE_TABLES[name]`` that exist in the Parquet files.

    Applying the full schema would fill missing columns with nulls and hide the schema mismatch.
    """
    paths = path if isinstance(path, list) else [str(path)]
    existing_columns = spark.read.parquet(*paths).columns
    read_schema = StructType(
        [field for field in CASE_TABLES[name] if field.name in existing_columns]
    )
    return spark.read.schema(read_schema).parquet(*paths)


def write_table(df: DataFrame, path: str, folder_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing any existing table at ``path``, and read it back.

    If ``folder_by`` is set, the output is partitioned by that column. Rebalancing coalesces small
    partitions into few files while still spreading skewed ones across many tasks.
    """
    writer = df.hint("rebalance", folder_by).write if folder_by else df.write
    with replacing(df.sparkSession, path) as target:
        writer.parquet(target, partitionBy=folder_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(*df.columns)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return single_row_df(spark).select(*null_columns).filter("false")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains Parquet rather than CSV, based on file extensions."""
    if str(path).rstrip("/").endswith(".parquet"):
        return True
    return (first_data_file(spark, path) or "").endswith(".parquet")
