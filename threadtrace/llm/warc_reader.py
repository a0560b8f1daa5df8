"""Read WARC files of any size in parallel, without mistaking nested archives for records.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, so it
only lists candidate records, each with the offset where its successor would begin. The valid
records are those reachable from the start of the file. Pointer jumping finds them in a logarithmic
number of iterations: first within each split, then across splits using joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtrace.llm.blocks import BLOCK_BYTES, split_by_size
from threadtrace.llm.joins import salted_left_join
from threadtrace.llm.warc_format import ArchiveReader
from threadtrace.settings import TuningOption
from threadtrace.sources.raw_files import resolve_file_system
from threadtrace.sources.workspace import materialize, scratch

# Number of bytes of a file that one task scans for records.
SPLIT_BYTES = TuningOption("spark.threadtrace.llm.warcSplitBytes", 32 << 20)

DAMAGED = "damaged"

_CANDIDATE_SCHEMA = """
    path string, start long, stop long,
    offsets array<long>, successors array<long>, exits array<long>
"""
_RECORD_SCHEMA = """
    path string, offset long, length long, record_type string, record_id string, refers_to string,
    target_uri string, fields map<string, string>, payload binary
"""


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per record.

    ``offset`` and ``length`` locate the record in its file, ``fields`` holds its header fields with
    lowercase names, and ``payload`` is its content without any HTTP header. From the first corrupt
    record on, the rest of a file is returned as one row with ``record_type`` ``damaged``. Other
    files are unaffected. An empty file or folder produces no rows.
    """
    split_bytes = SPLIT_BYTES.get(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    total_size, max_size = files.selectExpr(
        "nvl(sum(length), 0)", "nvl(max(length), 1)"
    ).first()
    num_partitions = max(
        total_size // split_bytes, spark.sparkContext.defaultParallelism
    )
    candidates = materialize(
        files.where("length > 0")
        .selectExpr(
            "path",
            "length",
            f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start",
        )
        .selectExpr("path", "start", f"least(start + {split_bytes}, length) AS stop")
        .repartition(num_partitions)
        .transform(_map_splits, _list_candidates, _CANDIDATE_SCHEMA),
        bulky=True,
    )
    entries = _resolve_entry_offsets(
        candidates, split_bytes, hops=(max_size - 1) // split_bytes
    )
    return (
        candidates.join(entries, ["path", "start"])
        .drop("exits")
        .repartition(num_partitions)
        .transform(_map_splits, _read_chain, _RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the referenced response's ``columns``, or null if none."""
    responses = (
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    return salted_left_join(
        records.drop("original"), responses, "refers_to", "record_id"
    )


def _resolve_entry_offsets(
    candidates: DataFrame, split_bytes: int, hops: int
) -> DataFrame:
    """Return each split's ``entry``: its first offset reachable from the file's start, if any.

    Each iteration marks the targets of reachable nodes as reachable, then replaces every pointer
    with its target's pointer. The distance covered doubles each time, so the number of iterations
    is logarithmic in ``hops``.
    """
    keys = ["path", "offset"]
    with scratch(candidates.sparkSession) as workspace:
        reachable = candidates.where("start = 0").selectExpr("path", "0L AS offset")
        exit_edges = candidates.selectExpr(
            "path", "stop", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
        ).where("target >= stop")
        entry_nodes = (
            exit_edges.selectExpr("path", "target AS offset")
            .union(reachable)
            .distinct()
        )
        pointers = exit_edges.select(*keys, "target").join(
            entry_nodes, keys, "left_semi"
        )
        for _ in range(hops.bit_length()):
            pointers = materialize(pointers)
            targets = pointers.join(reachable, keys, "left_semi").select(
                "path", "target"
            )
            reachable = materialize(reachable.union(targets))
            next_hop = pointers.toDF("path", "target", "next")
            pointers = pointers.join(next_hop, ["path", "target"]).selectExpr(
                *keys, "next AS target"
            )
        start_expr = f"offset - offset % {split_bytes} AS start"
        return workspace.keep(
            reachable.selectExpr("path", start_expr, "offset AS entry")
        )


def _map_splits(splits: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work(archive, split)``, which yields lists of rows, for each row of ``splits``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (split,) = batch[i : i + 1].to_pylist()
                fs, fs_path = resolve_file_system(split["path"])
                with fs.open_input_file(fs_path) as file:
                    for rows in work(
                        ArchiveReader(file, split["start"], split["stop"]), split
                    ):
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits.mapInArrow(process_partition, spark_schema)


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own if that is not in ``offsets``."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _list_candidates(archive: ArchiveReader, split: dict) -> Iterator[list[dict]]:
    """Yield candidate records and their exits: where each chain leaves the split or breaks."""
    magic_offsets = archive.magic_offsets(split["start"], split["stop"])
    edges = [
        (offset, end) for offset in magic_offsets if (end := archive.successor(offset))
    ]
    offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
    last_idx = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        last_idx = last_idx[last_idx]
    yield [
        split
        | {"offsets": offsets, "successors": successors, "exits": successors[last_idx]}
    ]


def _read_chain(archive: ArchiveReader, split: dict) -> Iterator[list[dict]]:
    """Yield the records of a split that are reachable from its verified entry offset."""
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    reachable = offsets == split["entry"]
    pointers = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    starts = offsets[reachable].tolist()
    ends = successors[reachable].tolist()

    def build_location(start: int, end: int) -> dict:
        return {"path": split["path"], "offset": start, "length": end - start}

    def read_record(start: int, end: int) -> dict:
        record = archive.record_at(start)
        return build_location(start, end) | {
            "record_type": record.fields.get("warc-type"),
            "record_id": record.fields.get("warc-record-id"),
            "refers_to": record.fields.get("warc-refers-to"),
            "target_uri": record.fields.get("warc-target-uri"),
            "fields": record.fields,
            "payload": record.payload,
        }

    for batch_slice in split_by_size(np.subtract(ends, starts), BLOCK_BYTES):
        yield list(map(read_record, starts[batch_slice], ends[batch_slice]))
    chain_end = ends[-1] if ends else split["entry"]
    if chain_end < split["stop"]:
        yield [build_location(chain_end, archive.size) | {"record_type": DAMAGED}]
