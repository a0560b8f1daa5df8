"""Join helpers that handle skewed keys and null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.settings import TuningOption

# Maximum number of ids to broadcast to executors.
MAX_BROADCAST_IDS = TuningOption("spark.threadtrace.llm.broadcastIds", 4_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Return the ``document`` key used to join results back to their source rows.

    It is never null, and it distinguishes rows with the same ``doc_id`` but different text.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``document_key`` is not in ``excluded.document``."""
    key = unique_column_name(documents, "document")
    excluded_keys = excluded.select(F.col("document").alias(key))
    return documents.join(excluded_keys, document_key() == F.col(key), "left_anti")


def filter_by_ids(documents: DataFrame, included: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is in ``included``; null ids never match.

    The ids are counted and, if within ``MAX_BROADCAST_IDS``, broadcast to avoid shuffling the text.
    """
    ids = included.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS.get(documents.sparkSession)
    return documents.join(
        F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi"
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table with one row per ``key``, salting to avoid skew.

    Rows are salted by a hash of ``salt_by``, and each lookup row is replicated only for the salts
    that occur with its key. A rare key therefore costs one row, and a hot key spans all tasks.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")
