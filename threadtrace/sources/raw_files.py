"""List files and read them as raw bytes, regardless of file name.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and fail the
whole job on one corrupt archive. That is unacceptable when ingesting evidence, so tasks use Arrow's
file systems instead: local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import re
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema

from threadtrace.sources.folders import matching_paths, qualify_path
from threadtrace.sources.workspace import materialize, create_temp_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``modified`` is in microseconds since the Unix epoch.
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_LINE_END = re.compile(rb"[\r\n]")
_PROBE_BYTES = 1 << 16
_BATCH_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 64 << 10

ListingEntry = tuple[str, int | None, int | None]


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def list_files(
    spark: SparkSession, *paths: str, hidden_folders: bool = True
) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modified`` time of each file in ``paths``.

    Paths may be files, folders or globs. By default, only Hadoop's ``.crc`` checksum files are
    excluded. If ``hidden_folders`` is false, folders such as ``_temporary``, which hold incomplete
    or replaced job output, are excluded too.
    """
    roots = [root for path in paths for root in matching_paths(spark, path)]
    schema = from_arrow_schema(_LISTING_SCHEMA)
    return (
        spark.createDataFrame(
            pa.Table.from_pylist([{"path": root} for root in roots], _LISTING_SCHEMA)
        )
        .mapInArrow(partial(_expand_listing, deep=False, hidden=hidden_folders), schema)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(_expand_listing, deep=True, hidden=hidden_folders), schema)
    )


def poll_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits ``folder`` once per micro-batch, for use with ``list_files``."""
    spark.dataSource.register(_FolderSource)
    return spark.readStream.format(_FolderSource.name()).load(
        qualify_path(spark, folder)
    )


def decompress_files(files: DataFrame) -> DataFrame:
    """Decompress the listed files that have a ``.gz``, ``.bz2``, ``.xz`` or ``.zip`` extension.

    ``read_from`` and ``length`` are updated to refer to a splittable, decompressed copy in the
    shared folder. Archives that are corrupt or do not contain exactly one file are left
    unchanged.
    """
    spark = files.sparkSession
    is_compressed = F.lower(F.substring_index("path", ".", -1)).isin(*_DECOMPRESSORS)
    if not (compressed_count := files.where(is_compressed).count()):
        return files
    decompress = partial(
        _decompress_batches,
        folder=qualify_path(spark, create_temp_folder(spark, "unpacked")),
    )
    num_partitions = min(compressed_count, 4 * spark.sparkContext.defaultParallelism)
    decompressed = (
        files.where(is_compressed)
        .repartition(num_partitions)
        .mapInArrow(decompress, files.schema)
    )
    return materialize(decompressed).union(files.where(~is_compressed))


def read_line_splits(
    files: DataFrame, split_bytes: int, total_bytes: int, total_files: int
) -> DataFrame:
    """Read files (``read_from``, ``length``) as line-aligned splits (``start``, ``content``).

    A split contains the lines that begin within ``split_bytes`` of its start offset, including line
    endings, so concatenating the splits reproduces the file. An empty file has one empty split.
    """
    cost_bytes = total_bytes + total_files * _OPEN_COST_BYTES
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    start_offsets = F.expr(
        f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L))"
    )
    splits = files.withColumn("start", start_offsets).repartition(
        max(cost_bytes // _TASK_BYTES, min(parallelism, cost_bytes >> 20), 1),
        "read_from",
        "start",
    )
    schema = splits.withColumn("content", F.lit(b"")).schema
    return splits.mapInArrow(partial(_read_splits, size=split_bytes), schema)


def read_first_lines(files: DataFrame) -> DataFrame:
    """Return the ``path`` and first ``line`` of each file, including the line ending.

    Files are decompressed based on their extension.
    """
    return files.select("path").mapInArrow(
        _read_first_lines, "path string, line string"
    )


def _entries(path: str, deep: bool, hidden: bool = True) -> Iterator[ListingEntry]:
    """Yield entries for a file or a folder's contents. Unexpanded subfolders have no length."""
    fs, fs_path = resolve_file_system(path)
    path_info = fs.get_file_info(fs_path)
    if path_info.type != FileType.Directory:
        yield path, path_info.size, path_info.mtime_ns // 1000
        return
    children = {
        info.base_name: info for info in fs.get_file_info(FileSelector(fs_path))
    }
    for name, info in children.items():
        child = f"{path.rstrip('/')}/{name}"
        if info.type == FileType.Directory:
            if hidden or not name.startswith(("_", ".")):
                yield from (
                    _entries(child, deep, hidden) if deep else [(child, None, None)]
                )
        elif not (
            name.startswith(".") and name.endswith(".crc") and name[1:-4] in children
        ):
            yield child, info.size, info.mtime_ns // 1000


def _expand_listing(
    batches: Iterable[pa.RecordBatch], **how: bool
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    entries = (
        entry
        for row in rows
        for entry in (_entries(row[0], **how) if row[1] is None else [row])
    )
    for entry_batch in batched(entries, 10_000):
        yield pa.record_batch(list(zip(*entry_batch)), _LISTING_SCHEMA)


def _open_single_zip_member(archive: BinaryIO) -> BinaryIO:
    zip_file = ZipFile(archive)
    if len(zip_file.namelist()) != 1:
        raise BadZipFile("not exactly one member")
    return zip_file.open(zip_file.namelist()[0])


_DECOMPRESSORS = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zip": _open_single_zip_member,
}
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    BadZipFile,
)


def _decompress_batches(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            row | _decompress_file(row["path"], f"{folder}/{uuid.uuid4().hex}")
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _decompress_file(path: str, copy: str) -> dict:
    """Decompress ``path`` to ``copy``. Return the copy's path and length, or ``{}`` if corrupt."""
    (source_fs, source_path), (target_fs, target_path) = resolve_file_system(
        path
    ), resolve_file_system(copy)
    with source_fs.open_input_file(source_path) as file, target_fs.open_output_stream(
        target_path
    ) as out:
        stream = None
        while True:
            try:
                stream = stream or _DECOMPRESSORS[path.rpartition(".")[2].lower()](file)
                data = stream.read(_BATCH_BYTES)
            except _DECOMPRESSION_ERRORS:
                return {}
            if not data:
                return {"read_from": copy, "length": out.tell()}
            out.write(data)


def _read_splits(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(
            batch.select(["read_from", "length", "start"]).to_pylist(), 1
        ):
            contents.append(_read_split(**row, size=size))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                rows = batch[rows_read - len(contents) : rows_read]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read_split(read_from: str, length: int, start: int, size: int) -> bytes:
    fs, fs_path = resolve_file_system(read_from)
    with fs.open_input_file(fs_path) as file:
        if file.size() != length:
            raise OSError(f"{read_from} changed while it was being read")
        stop = min(start + size, length)
        line_start = _find_line_start(file, start, stop)
        return (
            file.read_at(_find_line_start(file, stop, length) - line_start, line_start)
            if line_start < stop
            else b""
        )


def _find_line_start(file: pa.NativeFile, place: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``place``, capped at ``limit``."""
    if not place:
        return 0
    for offset in range(place - 1, limit, _PROBE_BYTES):
        if match := _LINE_END.search(
            file.read_at(min(_PROBE_BYTES, limit - offset), offset)
        ):
            return offset + match.end()
    return limit


def _read_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_first_line(path: str) -> str:
        fs, fs_path = resolve_file_system(path)
        with fs.open_input_stream(fs_path) as file:
            return re.match(rb"[^\r\n]*\r?\n?", file.read(_PROBE_BYTES))[0].decode(
                errors="replace"
            )

    for batch in batches:
        lines = pa.array(map(read_first_line, batch["path"].to_pylist()), pa.string())
        yield batch.append_column("line", lines)


class _FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "threadtrace_folder"

    def schema(self):
        return "folder string"

    def streamReader(self, schema) -> _FolderReader:
        return _FolderReader(self.options["path"])


class _FolderReader(DataSourceStreamReader):
    """A stream reader that reports a new offset on every trigger, without having to list files."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"poll": ""}

    def latestOffset(self) -> dict:
        return {"poll": uuid.uuid4().hex}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._folder)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        yield (partition.value,)
