"""Find benchmark text that has leaked into training documents, and remove those documents.

Each task builds a word-level suffix array for each document shard it reads, and looks up every
suffix of every benchmark item by binary search. When a suffix matches for a full window, the match
is extended as far as possible. The corpus is never shuffled; the benchmark is broadcast in
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.llm.blocks import (
    BroadcastDataclass,
    expand_ranges,
    split_normalized_words,
    map_texts,
    split_by_size,
    text_bytes,
)
from threadtrace.llm.joins import document_key, exclude_documents
from threadtrace.llm.suffix_array import SuffixArray
from threadtrace.settings import TuningOption
from threadtrace.sources.workspace import materialize, scratch

# Bytes of document text per suffix array, and bytes of benchmark text per search pass.
SHARD_BYTES = TuningOption("spark.threadtrace.llm.suffixShardBytes", 3 << 20)
BENCHMARK_BLOCK_BYTES = TuningOption(
    "spark.threadtrace.llm.benchmarkBlockBytes", 16 << 20
)

_SENTINEL = -1
_OCCURRENCES_PER_BATCH = 1 << 19


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report the overlap of each (``doc_id``, ``text``) with the benchmark (``item_id``, ``text``).

    Texts are compared as normalized words. A match is ``window`` or more consecutive words of an
    item, or all the words of a shorter item. Each document gets ``n_words``, ``hit_words`` (the
    positions of its words covered by any match) and ``matches``: for each item found, its longest
    exact match as ``start`` in the document, ``item_start`` and ``length``. Ties are broken by
    earliest position.

    Rows with the same id and text are deduplicated into one ``document``. Null document and item
    ids are treated as ordinary ids. A null or empty text has no words and matches nothing.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    spark = documents.sparkSession
    texts = documents.select(document_key(), "text")
    result_ddl = f"""
        n_words long,
        hit_words array<int>,
        matches array<struct<
            item_id: {benchmark.schema["item_id"].dataType.simpleString()},
            start: long, item_start: long, length: long
        >>
    """
    block_results = []
    for items in _iter_benchmark_blocks(benchmark):
        broadcast_suffixes = BroadcastDataclass(
            spark, _BenchmarkSuffixes.of(items, window)
        )
        search = partial(_search_shard, tests=broadcast_suffixes)
        block_results.append(
            materialize(map_texts(texts, search, result_ddl, SHARD_BYTES.get(spark)))
        )
        broadcast_suffixes.destroy()

    def merge_arrays(name: str):
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    return (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("document", "n_words")
        .agg(merge_arrays("hit_words"), merge_arrays("matches"))
        .select("document.doc_id", "document", "n_words", "hit_words", "matches")
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``documents`` with no benchmark match, preserving all columns."""
    with scratch(documents.sparkSession) as workspace:
        contamination = find_contamination(documents, benchmark, window)
        contaminated_keys = workspace.keep(
            contamination.filter("size(matches) > 0").select("document")
        )
    return exclude_documents(documents, contaminated_keys)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct items in hash-partitioned blocks; total size sets the block count."""
    items = benchmark.select("item_id", text_bytes())
    total_bytes = items.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    num_blocks = total_bytes // BENCHMARK_BLOCK_BYTES.get(benchmark.sparkSession) + 1
    for block in range(num_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        yield items.filter(in_block).distinct().toArrow()


@dataclass(frozen=True)
class _BenchmarkSuffixes:
    """A block of items encoded as one array of indices into ``words``; ``_SENTINEL`` ends each item.

    ``item``, ``start`` and ``window`` have one entry per suffix that is long enough to match.
    """

    item_ids: pa.Array
    words: pa.Array
    codes: np.ndarray
    item_starts: np.ndarray
    item: np.ndarray
    start: np.ndarray
    window: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkSuffixes:
        words = split_normalized_words(items["text"])
        encoded = words.values.dictionary_encode()
        sizes = np.diff(words.bounds)
        codes = np.insert(encoded.indices.to_numpy(), words.bounds[1:], _SENTINEL)
        item_starts = words.bounds[:-1] + np.arange(len(sizes))
        windows = np.clip(sizes, 1, window)
        item, start = expand_ranges(item_starts, item_starts + sizes - windows + 1)
        item_ids = items["item_id"].combine_chunks()
        return cls(
            item_ids, encoded.dictionary, codes, item_starts, item, start, windows[item]
        )

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode ``codes`` as indices into ``vocabulary``; unknown words become ``_SENTINEL``."""
        token_ids = pc.index_in(self.words, vocabulary).fill_null(_SENTINEL).to_numpy()
        return np.append(token_ids, _SENTINEL)[self.codes]


def _search_shard(
    texts: pa.Array, tests: BroadcastDataclass[_BenchmarkSuffixes]
) -> dict[str, object]:
    suffixes = tests.value
    words = split_normalized_words(texts)
    encoded = words.values.dictionary_encode()
    # End each document with a unique token so that matches cannot cross document boundaries.
    terminators = len(encoded.dictionary) + np.arange(len(texts))
    index = SuffixArray(
        np.insert(encoded.indices.to_numpy(), words.bounds[1:], terminators)
    )
    text_bounds = words.bounds + np.arange(len(words.bounds))

    def get_text_index(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(text_bounds, positions, "right") - 1

    coverage_deltas = np.zeros(len(index.tokens), np.int64)
    longest_matches = np.empty((5, 0), np.int64)
    for suffix, position, length in _find_maximal_matches(
        index, suffixes, encoded.dictionary
    ):
        np.add.at(coverage_deltas, position, 1)
        np.add.at(coverage_deltas, position + length, -1)
        candidates = [
            get_text_index(position),
            suffixes.item[suffix],
            -length,
            position,
            suffixes.start[suffix],
        ]
        longest_matches = _deduplicate_matches(np.hstack([longest_matches, candidates]))

    hits = np.flatnonzero(np.cumsum(coverage_deltas))
    text_index, item, negated_length, position, start = longest_matches
    matches = pa.StructArray.from_arrays(
        [
            suffixes.item_ids.take(item),
            position - text_bounds[text_index],
            start - suffixes.item_starts[item],
            -negated_length,
        ],
        ["item_id", "start", "item_start", "length"],
    )
    return {
        "n_words": np.diff(words.bounds),
        "hit_words": pa.ListArray.from_arrays(
            np.searchsorted(hits, text_bounds), hits - text_bounds[get_text_index(hits)]
        ),
        "matches": pa.ListArray.from_arrays(
            np.searchsorted(text_index, range(len(texts) + 1)), matches
        ),
    }


def _deduplicate_matches(matches: np.ndarray) -> np.ndarray:
    """Sort the (text, item, ...) columns and keep the first for each (text, item) pair."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]


def _find_maximal_matches(
    index: SuffixArray, suffixes: _BenchmarkSuffixes, vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (suffix, position, length) for matches that cannot be extended in either direction."""
    patterns = suffixes.spelled_in(vocabulary)
    low, high = index.find(patterns, suffixes.start, suffixes.window)
    matched = np.flatnonzero(low < high)

    # Suffixes with the same window and preceding word start matches at the same positions.
    # Checking those positions once per group avoids quadratic time on repetitive text.
    group_keys = np.stack(
        [low[matched], high[matched], patterns[suffixes.start[matched] - 1]]
    )
    sort_order = np.lexsort(group_keys)
    matched = matched[sort_order]
    group_keys = group_keys[:, sort_order]
    group_bounds = np.append(
        np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0)), len(matched)
    )
    low, high, previous_word = group_keys[:, group_bounds[:-1]]

    for group_slice in split_by_size(high - low, _OCCURRENCES_PER_BATCH):
        group, rank = expand_ranges(low[group_slice], high[group_slice])
        group = group + group_slice.start
        position = index.order[rank]
        is_start = index.tokens[position - 1] != previous_word[group]
        first = group_bounds[group[is_start]]
        end = group_bounds[group[is_start] + 1]
        position = position[is_start]
        for batch in split_by_size(end - first, _OCCURRENCES_PER_BATCH):
            occurrence, member = expand_ranges(first[batch], end[batch])
            suffix = matched[member]
            positions = position[batch][occurrence]
            yield suffix, positions, index.match_lengths(
                positions, patterns, suffixes.start[suffix]
            )
