"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss.

Only folders created by this module in the current application are ever deleted: by ``release``, at
the end of a ``scratch`` block, or at the latest when the application exits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from threadtrace.session import overridden
from threadtrace.sources.folders import child, resolve_hadoop_path, qualify_path

_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 64}
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scratch: ContextVar[ScratchScope | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or else ``hadoop.tmp.dir`` on the default file system.

    A cluster whose default file system is the local disk has to name a folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    folder = qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
    if folder.startswith("file:") and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return child(get_shared_folder(spark), "threadtrace", _unique_name(prefix))


def output_path(spark: SparkSession, output_dir: str | None, table_name: str) -> str:
    """Return a table's output path: under ``output_dir`` if given, otherwise a new work folder."""
    return (
        child(output_dir, table_name)
        if output_dir
        else new_work_folder(spark, table_name)
    )


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Create a folder that is deleted when the enclosing ``scratch`` block or application exits.

    It is created under ``within`` if given, otherwise in the shared folder.
    """
    path = (
        child(within, _unique_name(prefix))
        if within
        else new_work_folder(spark, prefix)
    )
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scope := _current_scratch.get():
        scope.folders.add(path)
    return path


def materialize(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read the result back.

    This truncates the lineage and lets Spark plan later joins from the table's actual size. Set
    ``bulky`` for rows of many kilobytes each. They are written in small row groups, because a
    reader loads thousands of rows from a group at once.
    """
    spark = rows.sparkSession
    path = create_temp_folder(spark, "intermediate")
    rows.write.mode("append").options(**(_SMALL_ROW_GROUPS if bulky else {})).parquet(
        path
    )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed; other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _remove(df.sparkSession, path)


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


class ScratchScope:
    """Tracks the temporary folders created within a ``scratch`` block."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.folders: set[str] = set()
        self._outer = outer

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if needed and exclude the result from this scope's cleanup."""
        df = rows if rows in _materialized_paths else materialize(rows)
        if _materialized_paths[df] in self.folders:
            self.folders.remove(_materialized_paths[df])
            if self._outer:
                self._outer.folders.add(_materialized_paths[df])
        return df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchScope]:
    """On exit, delete intermediate tables created in the block, except those passed to ``keep``."""
    scope = ScratchScope(_current_scratch.get())
    token = _current_scratch.set(scope)
    try:
        yield scope
    finally:
        _current_scratch.reset(token)
        for path in scope.folders:
            _remove(spark, path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each action's shuffle files as soon as the action finishes."""
    return overridden(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    # Without this, AQE cannot coalesce small partitions or split skewed ones.
    with overridden(rows.sparkSession, {_ADAPT_CACHED_PLANS: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
