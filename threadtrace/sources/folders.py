"""Path and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the fully qualified ``path`` if it exists, otherwise expand it as a glob."""
    if exists(spark, path):
        return [qualify_path(spark, path)]
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not (matches := fs.globStatus(hadoop_path)):
        raise ValueError(f"Nothing is found at {path}")
    return [match.getPath().toString() for match in matches]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file found at ``path`` (a file, folder or glob), or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def search(statuses) -> str | None:
        for status in statuses or ():
            entry_path = status.getPath()
            if entry_path.getName().startswith(("_", ".")):
                continue
            if found := (
                entry_path.toString()
                if status.isFile()
                else search(fs.listStatus(entry_path))
            ):
                return found
        return None

    return search(fs.globStatus(hadoop_path))


@contextmanager
def replacing(
    spark: SparkSession, path: str, aside: str | None = None
) -> Iterator[str]:
    """Yield an unused path for writing a table whose final destination is ``path``.

    Any existing version stays in place until the write completes, and is then backed up to a
    sibling ``_replaced`` folder, so a failed rerun or mistyped path cannot cause data loss.
    ``aside`` overrides the parent folder for staged output and backups.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        yield str(path)
        return
    parent = aside or fs.makeQualified(hadoop_path).getParent().toString()
    staging_path = child(parent, "_incoming", f"{_timestamp()}-{hadoop_path.getName()}")
    yield staging_path
    replace_path(spark, staging_path, path, parent)


def replace_path(spark: SparkSession, source: str, path: str, aside: str) -> None:
    """Move ``source`` to ``path``, backing up any existing data under ``<aside>/_replaced``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _move(
            spark, path, child(aside, "_replaced", _timestamp(), hadoop_path.getName())
        )
    _move(spark, source, path)


def _timestamp() -> str:
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    folder = fs.makeQualified(target_path).getParent()
    if not (fs.mkdirs(folder) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create a marker file; fails if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_dir: str, tables: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an output table would replace the input or be read as part of it."""
    source = child(qualify_path(spark, input_path), "")
    for table in tables:
        target = child(qualify_path(spark, child(output_dir, table)), "")
        if source.startswith(target) or target.startswith(source):
            raise ValueError(
                f"Input {source} and output {target} must not contain each other"
            )
