"""Readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.sources.tables import table_path


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with all its columns, since a corpus may include custom metadata."""
    return spark.read.parquet(table_path(corpus_dir, name))


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labeled as high quality."""
    return (
        read_corpus_table(spark, corpus_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
