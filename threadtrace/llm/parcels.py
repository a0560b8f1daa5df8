"""Serialize large batches of n-grams into compressed payloads for Spark to shuffle and store.

Within a task, a table is a 2D array of 64-bit integers in which ``table[k]`` is column ``k``.
A row takes a few bytes in a payload, compared with dozens as a native Spark row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from threadtrace.llm.blocks import sizes_to_offsets

PAYLOAD_SCHEMA = "shard int, kind byte, rows binary"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def assign_shards(columns: np.ndarray, shards: int) -> np.ndarray:
    """Assign each row a shard by Fibonacci hashing. Trailing zeros do not affect the result."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for column in columns[::-1]:
        hashes = (hashes ^ hashes >> 32 ^ column.view(np.uint64)) * _GOLDEN_RATIO
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


class ShardedTable(NamedTuple):
    """A ``table`` in which rows ``bounds[i]:bounds[i + 1]`` belong to ``shards[i]``."""

    table: np.ndarray
    shards: np.ndarray
    bounds: np.ndarray


def partition_by_shard(table: np.ndarray, shards: np.ndarray) -> ShardedTable:
    """Return a copy of the table grouped by shard, preserving row order within each shard."""
    sizes = np.bincount(shards)
    order = np.argsort(shards, kind="stable")
    return ShardedTable(
        table.take(order, axis=1),
        np.flatnonzero(sizes),
        sizes_to_offsets(sizes[sizes > 0]),
    )


def serialize_shards(
    sharded: ShardedTable, kind: int, sorted_columns: int
) -> pa.RecordBatch:
    """Serialize each shard to one ``PAYLOAD_SCHEMA`` row. Overwrites the input table in place.

    Each shard's rows must be sorted by the first ``sorted_columns`` columns, which are
    delta-encoded. Each column is compressed by byte plane: all first bytes, then all second bytes,
    and so on.
    """
    table, shards, bounds = sharded
    payloads = []
    if len(shards):
        same_prefix = np.ones(table.shape[1], bool)
        same_prefix[bounds[:-1]] = False
        for column in table[:sorted_columns]:
            column[1:] -= column[:-1] * same_prefix[1:]
            same_prefix &= column == 0
        min_values = table.min(axis=1)
        table -= min_values[:, None]
        widths = [
            (int(max_value).bit_length() + 7) // 8 or 1
            for max_value in table.max(axis=1)
        ]
        header = (
            bytes([sorted_columns, len(table), *widths])
            + min_values.astype("<i8").tobytes()
        )
        planes = [
            (column >> 8 * byte).astype(np.uint8)
            for column, width in zip(table, widths)
            for byte in range(width)
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        for start, stop in pairwise(bounds.tolist()):
            stream = compressor.compressobj(size=len(planes) * (stop - start))
            parts = [header]
            for plane in planes:
                parts.append(stream.compress(plane[start:stop]))
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            payloads.append(b"".join([*parts, stream.flush()]))
    columns = [shards.astype(np.int32), np.full(len(shards), kind, np.int8)]
    return pa.record_batch(
        [*columns, pa.array(payloads, pa.binary())], ["shard", "kind", "rows"]
    )


def serialize_table(
    table: np.ndarray, kind: int, sorted_columns: int
) -> pa.RecordBatch:
    """Serialize all rows into a single payload for storage."""
    return serialize_shards(
        partition_by_shard(table, np.zeros(table.shape[1], np.uint8)),
        kind,
        sorted_columns,
    )


def deserialize_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize each payload into a table."""
    return (
        _deserialize_table(payload.as_py())
        for batch in batches
        for payload in batch["rows"]
    )


def _deserialize_table(payload: bytes) -> np.ndarray:
    sorted_columns, num_columns = payload[:2]
    widths = payload[2 : 2 + num_columns]
    min_values = np.frombuffer(payload, "<i8", num_columns, 2 + num_columns)
    planes = np.frombuffer(
        zstandard.decompress(payload[2 + 9 * num_columns :]), np.uint8
    )
    planes = planes.reshape(sum(widths), -1)
    value_bytes = np.zeros((num_columns, planes.shape[1], 8), np.uint8)
    positions = (
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    )
    for plane, (column, byte) in zip(planes, positions):
        value_bytes[column, :, byte] = plane
    table = value_bytes.view("<i8")[:, :, 0]
    table += min_values[:, None]
    prefix_changed = np.zeros(table.shape[1], bool)
    for column in table[:sorted_columns]:
        running_sum = column.cumsum()
        running_sum -= np.maximum.accumulate((running_sum - column) * prefix_changed)
        prefix_changed |= column != 0
        column[:] = running_sum
    return table


def shuffle_payloads(payloads_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition payloads by shard and sort each partition as ``group_by_shard`` requires."""
    return payloads_df.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", "kind"
    )


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[tuple[int, Iterator[pa.RecordBatch]]]]:
    """Yield an iterator of (payload kind, batches) pairs for each shard."""

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([batch["shard"].to_numpy(), batch["kind"].to_numpy()])
            bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1).any(axis=0))
            yield from (batch[start:stop] for start, stop in pairwise(bounds.tolist()))

    for _, shard_batches in groupby(
        split_batches_by_key(), lambda batch: batch["shard"][0].as_py()
    ):
        yield groupby(shard_batches, lambda batch: batch["kind"][0].as_py())


class LazyBroadcast[T]:
    """A value built lazily, once per worker. Only its compressed factory function is broadcast."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        compressed_factory = zstandard.compress(cloudpickle.dumps(build))
        self._state = spark.sparkContext.broadcast({"build": compressed_factory})

    @property
    def value(self) -> T:
        state = self._state.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(zstandard.decompress(state["build"]))()
        return state["value"]

    def destroy(self) -> None:
        self._state.destroy()
