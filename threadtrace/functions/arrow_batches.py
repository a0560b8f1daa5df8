"""``mapInArrow`` transformations for logic that Spark's built-in functions cannot express."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTPUT_BATCH_ROWS = 10_000


def digest_fragments(
    batches: Iterable[pa.RecordBatch], key_count: int
) -> Iterator[pa.RecordBatch]:
    """Compute a SHA-256 per key incrementally, without loading the full value into memory.

    Input rows must be sorted and contain ``key_count`` key columns, numeric columns to sum, and
    finally a fragment. The digest replaces the fragment column in the output.
    """
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    schema = first_batch.schema.set(
        first_batch.num_columns - 1, pa.field("sha256", pa.string())
    )

    def iter_digest_rows() -> Iterator[tuple]:
        rows = (
            row
            for batch in chain([first_batch], batches)
            for row in zip(*batch.to_pydict().values())
        )
        for key, fragments in groupby(rows, key=lambda row: row[:key_count]):
            digest, totals = hashlib.sha256(), [0] * (len(schema) - key_count - 1)
            for row in fragments:
                digest.update(row[-1])
                totals = [
                    total + value for total, value in zip(totals, row[key_count:])
                ]
            yield *key, *totals, digest.hexdigest()

    for output_rows in batched(iter_digest_rows(), _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(list(zip(*output_rows)), schema)


def distinct_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch, without a shuffle or state."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).cast(batch.schema).to_batches()


def local_roots(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Find connected components within chunks of at most ``max_edges`` edges.

    Input rows are (a, b, a_priority, b_priority). Yields every node in each chunk with its
    ``root``: the node with the lowest priority value in its component.
    """
    buffered: list[pa.RecordBatch] = []
    remaining_capacity = max_edges
    for batch in batches:
        while batch.num_rows:
            buffered.append(batch[:remaining_capacity])
            batch = batch[remaining_capacity:]
            remaining_capacity = remaining_capacity - buffered[-1].num_rows
            if not remaining_capacity:
                yield _find_component_roots(pa.Table.from_batches(buffered))
                buffered, remaining_capacity = [], max_edges
    if buffered:
        yield _find_component_roots(pa.Table.from_batches(buffered))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    src, dst = np.argsort(priority_order)[codes].reshape(2, -1)

    root = np.arange(len(priority_order))
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch([nodes, nodes.take(root)], ["node", "root"])
