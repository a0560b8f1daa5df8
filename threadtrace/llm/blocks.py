"""Pass text to Python in size-bounded Arrow blocks and tokenize it with vectorized operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtrace.functions.text import null_to_empty

BLOCK_BYTES = 2 << 20

# A normalized word is a run of ASCII digits, ASCII letters and non-ASCII characters, with A-Z
# lowercased. This table for ``bytes.translate`` leaves only normalized words and spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()


def text_bytes(text: Column | str = "text") -> Column:
    """Return the ``text`` column used in blocks: UTF-8 bytes, with null treated as empty."""
    return null_to_empty(text).cast("binary").alias("text")


def split_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop_by_size = int(
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        )
        stop = min(max(stop_by_size, start + 1), start + (max_items or len(ends)))
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into blocks with at most ``max_bytes`` of text, or one oversized row."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes, max_rows
        ):
            yield batch[row_slice]
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, object]],
    result_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns defined in ``result_ddl``; other columns pass through.

    ``func`` takes a block of UTF-8 texts and returns the result columns keyed by name.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            results = func(block["text"])
            block = block.drop_columns("text")
            for field in arrow_schema:
                block = block.append_column(
                    field, pa.array(results[field.name], field.type)
                )
            yield block

    return df.withColumn("text", text_bytes()).mapInArrow(
        process_batches, StructType([*passthrough_fields, *result_schema])
    )


class BroadcastDataclass[T]:
    """Broadcast a dataclass as a dict of its fields, since executors may not have its class."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._kind, self._fields = type(value), spark.sparkContext.broadcast(
            vars(value)
        )

    @property
    def value(self) -> T:
        return self._kind(**self._fields.value)

    def destroy(self) -> None:
        self._fields.destroy()


class Words(NamedTuple):
    """The words of a block in order. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split UTF-8 texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    values = parts.flatten().view(pa.binary())
    non_empty = pc.binary_length(values).to_numpy() > 0
    bounds = sizes_to_offsets(non_empty)[parts.offsets.to_numpy()]
    return Words(values if non_empty.all() else values.filter(non_empty), bounds)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split UTF-8 texts into normalized words."""
    return split_words(
        pa.array(
            [text.translate(NORMALIZATION_TABLE) for text in texts.to_pylist()],
            pa.binary(),
        )
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )
