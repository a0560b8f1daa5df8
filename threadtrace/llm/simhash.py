"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, so exact copies are searched only once. The 64 bits are split
into ``radius + 1`` bands, which guarantees that fingerprints within the radius match in at least
one band. Only fingerprints in the same (band, value) bucket are compared, using ``bit_slices``.
Skewed buckets are split into tiles, and the tile pairs are distributed across tasks. No matching
pair is missed, and the groups are the connected components of the resulting graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadtrace.llm.bit_slices import unpack_bits, find_pairs_within_radius, pack_bits
from threadtrace.llm.blocks import sizes_to_offsets, map_texts
from threadtrace.llm.joins import (
    document_key,
    salted_left_join,
    unique_column_name,
    exclude_documents,
)
from threadtrace.operators.components import connected_components
from threadtrace.settings import TuningOption
from threadtrace.sources.workspace import materialize, scratch

# Approximate number of fingerprints per tile of a bucket. A task holds two tiles at a time.
FINGERPRINTS_PER_TILE = TuningOption("spark.threadtrace.llm.tileFingerprints", 1 << 15)

_SEED = 42
_MAX_RADIUS = 15
_SHINGLE_BATCH_SIZE = 60_000


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than
    ``shingle_words`` is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, num_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(pack_bits(2 * bit_counts > num_shingles)[0])


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Assign a ``fingerprint`` and a near-duplicate group to each (``doc_id``, ``text``) row.

    Fingerprints are signed 64-bit integers, connected if they differ in at most ``radius`` bits.
    ``component_id`` is the smallest id in the row's connected component, and ``representative``
    flags the ``document`` with that id. Null and empty texts have fingerprint 0, so they share a
    group. Duplicate rows are preserved. A null id represents its group only if no other id exists.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        values = [compute_simhash(text, shingle_words) for text in texts.to_pylist()]
        return {"fingerprint": np.array(values, np.uint64).view(np.int64)}

    texts = documents.select(document_key(), "text")
    fingerprints = materialize(
        map_texts(texts, compute_fingerprints, "fingerprint long")
    )
    nulls_last = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    with scratch(documents.sparkSession) as workspace:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
        )
        components = connected_components(find_similar_pairs(nodes, radius))
        members = materialize(
            nodes.join(components, F.col("fingerprint") == F.col("node"))
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("first")
        )
        assignments = salted_left_join(
            members.drop("first"), representatives, "component", "fingerprint"
        )
        representative_lookup = workspace.keep(
            nodes.unionByName(assignments.select(*nodes.columns))
            .groupBy("fingerprint")
            .agg(F.min("first")["document"].alias("leader"))
        )
    return salted_left_join(
        fingerprints, representative_lookup, "fingerprint", "document"
    ).selectExpr(
        "document.doc_id",
        "document",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader = document AS representative",
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the representative row of each near-duplicate group, with all its columns.

    Ties between rows with the same id and text are broken by the other columns, cast to string.
    """
    with scratch(documents.sparkSession) as workspace:
        groups = group_near_duplicates(documents, shingle_words, radius)
        row_counts = groups.groupBy("document", "representative").count()
        # This set is usually small, so the texts are shuffled at most once and often not at all.
        duplicate_keys = workspace.keep(
            row_counts.filter("count > 1 OR NOT representative").drop("count")
        )
    unique_docs = exclude_documents(documents, duplicate_keys)
    repeated_keys = duplicate_keys.filter("representative")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(_deduplicate_documents(documents, repeated_keys))
    )


def _deduplicate_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each ``document`` in ``keys``."""
    key_col = unique_column_name(documents, "document")
    rank_col = unique_column_name(documents, "copy")
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    return (
        documents.withColumns({key_col: document_key(), rank_col: tiebreaker})
        .join(keys.select(F.col("document").alias(key_col)), key_col, "left_semi")
        # Spark also applies this window limit before the shuffle, so duplicates do not cause skew.
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def find_similar_pairs(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Given distinct fingerprints, return each pair (``a``, ``b``) within ``radius`` bits once."""
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {_MAX_RADIUS}, not {radius}")
    tile_size = FINGERPRINTS_PER_TILE.get(fingerprints.sparkSession)
    masks = _band_masks(radius).view(np.int64).tolist()
    banded = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*map(F.col("fingerprint").bitwiseAND, masks))).alias(
            "band", "value"
        ),
    )
    candidate_buckets = materialize(
        banded.groupBy("band", "value")
        .count()
        .filter("count > 1")
        .selectExpr(
            "struct(band, value) AS bucket", f"int(ceil(count / {tile_size})) AS tiles"
        )
    )
    bucket_members = banded.selectExpr("struct(band, value) AS bucket", "fingerprint")
    partition_cols = ["band", "value", "low_tile", "high_tile"]
    return (
        salted_left_join(bucket_members, candidate_buckets, "bucket", "fingerprint")
        .filter("tiles IS NOT NULL")
        .selectExpr(
            "bucket.*",
            "fingerprint",
            "pmod(xxhash64(fingerprint, 0), tiles) AS tile",
            "explode(sequence(0L, tiles - 1)) AS other",
        )
        .selectExpr(
            "band",
            "value",
            "least(tile, other) AS low_tile",
            "greatest(tile, other) AS high_tile",
            "tile > other AS visiting",
            "fingerprint",
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "visiting")
        .mapInArrow(
            partial(_compare_tile_pairs, meeting=partition_cols, radius=radius),
            "a long, b long",
        )
    )


def _band_masks(radius: int) -> np.ndarray:
    """Return one bit mask per band, interleaved to spread correlated bits evenly across bands."""
    num_bands = radius + 1
    return pack_bits(np.arange(64) % num_bands == np.arange(num_bands)[:, None])


def _compare_tile_pairs(
    batches: Iterable[pa.RecordBatch], meeting: list[str], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each tile pair, identified by the key columns in ``meeting``.

    The last group of each batch is buffered because it may continue in the next batch.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in meeting])
        offsets = np.append(
            0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        )
        yield from _emit_matching_pairs(rows[: offsets[-1]], offsets, radius)
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield from _emit_matching_pairs(pending, np.array([0, len(pending)]), radius)


def _emit_matching_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint pairs within ``radius`` bits for each tile pair.

    Within a single tile, each row is compared with the rows after it. Across two tiles, each row of
    the low tile is compared with the rows of the high tile, which are flagged as ``visiting``.
    """
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    bands = rows["band"].to_numpy()
    is_high_tile = rows["visiting"].to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    stops = np.repeat(offsets[1:], sizes)
    high_tile_starts = stops - np.repeat(
        np.diff(sizes_to_offsets(is_high_tile)[offsets]), sizes
    )
    is_same_tile = rows["low_tile"].to_numpy() == rows["high_tile"].to_numpy()
    starts = np.select(
        [is_same_tile, is_high_tile],
        [np.arange(len(rows)) + 1, stops],
        high_tile_starts,
    )

    masks = _band_masks(radius)
    for band in np.unique(bands):
        free_bits = np.flatnonzero(unpack_bits(~masks[band])).tolist()
        band_starts = np.where(bands == band, starts, stops)
        for left, right in find_pairs_within_radius(
            fingerprints, band_starts, stops, radius, free_bits
        ):
            # Emit each pair only for its first matching band to avoid duplicates.
            is_new = (
                (fingerprints[left] ^ fingerprints[right])[:, None] & masks[:band]
            ).all(axis=1)
            a, b = np.sort(
                fingerprints.view(np.int64)[[left[is_new], right[is_new]]], axis=0
            )
            yield pa.record_batch({"a": a, "b": b})
