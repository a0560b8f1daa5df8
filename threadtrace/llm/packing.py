"""Pack document chunks into training sequences with little padding and no unnecessary splits.

Best-fit decreasing treats chunks of equal length as interchangeable. It therefore runs on the
length histogram, in time that depends on sequence length rather than corpus size, and produces a
slot plan. Each chunk is then assigned a slot by its length and its rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.llm.joins import get_shuffle_partitions
from threadtrace.settings import LARGE_GROUP_ROWS
from threadtrace.sources.workspace import materialize

# Limits the size of the collected histogram and the broadcast plan.
MAX_CAPACITY = 1 << 17


class Slots(NamedTuple):
    """Slots for chunks of a given ``length`` with ranks in [``first_rank``, ``end_rank``).

    Consecutive sequences each receive ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same layout so far."""

    room: int
    first: int
    number: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing packing plan for ``histogram[length]`` chunks of each length.

    A sequence that receives a chunk becomes the best fit for the next chunk of that length, so it
    is filled as far as possible before moving to the next one. Each length adds at most two
    sequence groups, and each fill at least halves a group's remaining capacity, so the plan has
    O(c log c) entries for a capacity of c.
    """
    plan: list[Slots] = []
    open_groups: list[_SequenceGroup] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            best_fit_index = bisect_left(open_groups, (length,))
            if best_fit_index < len(open_groups):
                group = open_groups.pop(best_fit_index)
            else:
                group = _SequenceGroup(
                    capacity, num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += group.number
            per_sequence = group.room // length
            assigned = min(remaining, per_sequence * group.number)
            plan.append(
                Slots(
                    length,
                    placed,
                    placed + assigned,
                    group.first,
                    per_sequence,
                    capacity - group.room,
                )
            )
            placed += assigned

            num_full, remainder = divmod(assigned, per_sequence)
            num_used = num_full + bool(remainder)
            for subgroup in (
                _SequenceGroup(
                    group.room - per_sequence * length, group.first, num_full
                ),
                _SequenceGroup(
                    group.room - remainder * length,
                    group.first + num_full,
                    num_used - num_full,
                ),
                _SequenceGroup(
                    group.room, group.first + num_used, group.number - num_used
                ),
            ):
                if subgroup.room and subgroup.number:
                    insort(open_groups, subgroup)
    return plan


def pack_pieces(chunks_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity``
    tokens. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    Chunks of equal length are ranked by hash and then by id, so packing is deterministic. Duplicate
    rows and rows with null ids each get their own slot. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}, not {capacity}")
    spark = chunks_df.sparkSession
    materialized_df = materialize(chunks_df.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    histogram = dict(
        materialized_df.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = plan_best_fit(histogram, capacity)
    columns = {name: [getattr(slots, name) for slots in plan] for name in Slots._fields}
    slots_df = spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )
    keyed_df = materialized_df.select(
        length.alias("length"), "doc_id", "piece", F.struct("*").alias("row")
    )
    return (
        _with_rank(keyed_df, histogram, capacity)
        .join(F.broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _with_rank(df: DataFrame, histogram: Mapping[int, int], capacity: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    spark = df.sparkSession
    rows_per_partition = sum(histogram.values()) // get_shuffle_partitions(spark) + 1
    rows_per_bucket = min(rows_per_partition, LARGE_GROUP_ROWS.get(spark))
    bucket_counts = ",".join(
        str(histogram.get(n, 0) // rows_per_bucket + 1) for n in range(capacity + 1)
    )
    salted_df = df.withColumn(
        "salt", F.expr(f"pmod(xxhash64(doc_id, piece), array({bucket_counts})[length])")
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", (cumulative_count - F.col("count")).alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    rank = F.col("earlier") + rank_in_bucket - 1
    return salted_df.join(bucket_offsets_df, ["length", "salt"]).withColumn(
        "rank", rank
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed chunks into one row per sequence for a data loader.

    ``doc_ids`` and ``offsets`` mark where each chunk starts, for building attention masks. Group
    size is bounded by the sequence capacity.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
