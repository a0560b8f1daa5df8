"""Estimate an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) in Spark.

With counts ``c``, discounts ``D`` and ``R(h)``, the sum of the discounts of all words after ``h``::

    p(w | h) = (c(hw) - D(c(hw))) / c(h) + R(h) / c(h) * p(w | shorter h)

so ``log p(w | h)`` is ``log p(w | shorter h)`` plus a context term, ``log(R(h) / c(h))``, and an
n-gram term; each is zero for an unseen context or n-gram. The model stores the sum of an n-gram's
two terms as its ``weight``. The log probability of a text is then the sum of the weights of all its
n-grams, which can be joined and aggregated in any order without backoff lookups. The model is not
pruned.

The n-grams of each order are shuffled twice as serialized payloads: by context for counting and
discounting, and by suffix for interpolation. Key skew is bounded because a suffix or context is
shared by at most one n-gram per token, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.llm.blocks import iter_text_blocks, text_bytes
from threadtrace.llm.ngrams import (
    FIRST_WORD_TOKEN,
    Vocabulary,
    sort_by_tokens,
    extract_ngrams,
    to_sort_keys,
    with_rare_words,
)
from threadtrace.llm.parcels import (
    PAYLOAD_SCHEMA,
    LazyBroadcast,
    group_by_shard,
    partition_by_shard,
    shuffle_payloads,
    serialize_shards,
    serialize_table,
    assign_shards,
    deserialize_tables,
)
from threadtrace.settings import TuningOption
from threadtrace.sources.workspace import (
    materialize,
    release,
    scratch,
    eager_shuffle_cleanup,
)

# Maximum number of frequent words broadcast to every task. The rest are looked up with a join.
COMMON_WORDS = TuningOption("spark.threadtrace.llm.commonWords", 1 << 20)
# Maximum number of frequent n-grams marked as common, excluding the common words.
COMMON_NGRAMS = TuningOption("spark.threadtrace.llm.commonNgrams", 1 << 21)
# Approximate number of n-grams that one task holds in memory.
SHARD_NGRAMS = TuningOption("spark.threadtrace.llm.shardNgrams", 2_000_000)

# Weights are fixed-point integers in this unit (in nats), so their sums are order-independent.
WEIGHT_UNIT = 2.0**-14
BLOCK_BYTES = 4 << 20

# Payload kinds. The first two make up the final model; the rest are intermediate results.
COMMON, RARE, _COUNTS, _LEVEL, _CONTEXTS, _DISCOUNTED = range(6)
# Maximum interpolation passes per order. Only one pass's shuffle data is on disk at a time.
_MAX_PASSES = 4
# Histogram sizes in the tally column: n-grams by count (0 to 5 or more), then by log2 frequency.
_COUNT_BINS, _MAGNITUDE_BINS = 6, 63
# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    ``parcels`` holds ``ngram_count`` serialized n-grams, in two or more columns, and their weights.
    Every token also adds ``token_weight``. An unknown word further adds ``unknown_weight``, which
    spreads its probability over all out-of-vocabulary words. ``rare_words`` has the ``word`` and
    ``token`` of the in-vocabulary words that are not common.
    """

    order: int
    vocabulary: Vocabulary
    rare_words: DataFrame
    parcels: DataFrame
    ngram_count: int
    token_weight: int
    unknown_weight: int

    @property
    def weights(self) -> DataFrame:
        """One row for each n-gram, with its ``tokens``, ``weight`` and whether it is ``common``."""
        rows = self.parcels.mapInArrow(
            _unpack_ngram_rows, "tokens array<long>, weight long, common boolean"
        )
        return rows.withColumn("tokens", F.reverse(F.array_remove("tokens", 0)))


def _unpack_ngram_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for kind, table in zip(batch["kind"].to_pylist(), deserialize_tables([batch])):
            tokens = pa.FixedSizeListArray.from_arrays(
                table[:-1].T.ravel(), len(table) - 1
            )
            is_common = np.full(len(tokens), kind == COMMON)
            columns = [tokens.cast(pa.list_(pa.int64())), table[-1], is_common]
            yield pa.record_batch(columns, ["tokens", "weight", "common"])


def train_language_model(
    corpus: DataFrame, order: int = 3, vocabulary_size: int | None = None
) -> LanguageModel:
    """Train a Kneser-Ney model on all n-grams in the ``text`` column of a trusted ``corpus``.

    The vocabulary is every word that occurs at least twice. For a smaller model, set
    ``vocabulary_size`` to keep only the most frequent words, with ties broken in code point order.
    Null texts are treated as empty, and rows are not deduplicated. An empty corpus gives a uniform
    distribution over tokens.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    spark = corpus.sparkSession
    with scratch(spark) as workspace, eager_shuffle_cleanup(spark):
        vocabulary, rare_words, oov_count, word_count = _build_vocabulary(
            corpus, vocabulary_size
        )
        rare_words = workspace.keep(rare_words)
        texts = with_rare_words(corpus.select(text_bytes()), vocabulary, rare_words)
        counts, stats = _count_ngrams(texts, vocabulary, order, word_count)
        common_threshold = _common_frequency_threshold(stats, COMMON_NGRAMS.get(spark))
        estimator = _Estimator(
            order, vocabulary.bits, vocabulary.first_rare, common_threshold, stats
        )

        estimate_unigrams = partial(
            estimator.single_tokens, uniform=1 / vocabulary.size
        )
        parts, finalized = [
            materialize(
                counts[1].mapInArrow(estimate_unigrams, PAYLOAD_SCHEMA), bulky=True
            )
        ], []
        for n in range(2, order + 1):
            previous_parts, level = parts, reduce(DataFrame.union, parts)
            if n > 2:
                finalized.append(
                    materialize(level.filter(F.col("kind") != _LEVEL), bulky=True)
                )
            parts = _interpolate(
                counts[n], level.filter(F.col("kind") == _LEVEL), estimator, n
            )
            release(counts[n], *previous_parts)
        payloads = reduce(DataFrame.union, map(workspace.keep, finalized + parts))
    log_vocabulary_size = round(math.log(vocabulary.size) / WEIGHT_UNIT)
    return LanguageModel(
        order=order,
        vocabulary=vocabulary,
        rare_words=rare_words,
        parcels=payloads,
        ngram_count=sum(histogram.total() for histogram in stats.by_count.values()),
        token_weight=round(math.log(stats.empty_context()[1]) / WEIGHT_UNIT)
        - log_vocabulary_size,
        unknown_weight=-round(math.log(oov_count + 1) / WEIGHT_UNIT),
    )


def compute_shard_count(spark: SparkSession, ngrams: int) -> int:
    """Return a shard count that fits each shard in memory and gives every core at least two."""
    return max(
        ngrams // SHARD_NGRAMS.get(spark) + 1, 2 * spark.sparkContext.defaultParallelism
    )


def discounts(count_histogram: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2, and 3 or more from the counts of counts 1 to 4."""
    n = [count_histogram.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _build_vocabulary(
    corpus: DataFrame, size: int | None
) -> tuple[Vocabulary, DataFrame, int, int]:
    """Return the vocabulary, rare words, distinct out-of-vocabulary count and total word count."""
    words = corpus.select(F.explode(F.split("text", r"[\x20\x09-\x0D]")).alias("word"))
    word_counts = materialize(words.filter("word != ''").groupBy("word").count())
    known_words = word_counts.filter("count > 1").selectExpr(
        "binary(word) AS word", "count"
    )
    by_frequency = F.desc("count"), "word"
    if size is not None:
        known_words = known_words.orderBy(*by_frequency).limit(size)
    max_common_words = COMMON_WORDS.get(corpus.sparkSession)
    top_words = known_words.orderBy(*by_frequency).limit(max_common_words).toArrow()
    is_rare = F.lit(False)
    if len(top_words) == max_common_words:
        word, count = (column[-1].as_py() for column in top_words.columns)
        is_rare = (F.col("count") < count) | (F.col("count") == count) & (
            F.col("word") > word
        )
    rare_words, rare_count = _assign_token_ids(
        known_words.filter(is_rare), FIRST_WORD_TOKEN + len(top_words)
    )
    distinct_count, total = word_counts.agg(F.count("*"), F.sum("count")).first()
    release(word_counts)
    common_words = top_words["word"].cast(pa.binary()).combine_chunks()
    return (
        Vocabulary(common_words, rare_count),
        rare_words,
        distinct_count - len(top_words) - rare_count,
        total or 0,
    )


def _assign_token_ids(words: DataFrame, first: int) -> tuple[DataFrame, int]:
    """Return each ``word`` with a sequential ``token`` id starting at ``first``, and the count."""
    # The id has the row offset in its lower 33 bits and the partition id in the upper bits.
    with_ids = materialize(
        words.select("word", F.monotonically_increasing_id().alias("id"))
    )
    with_offsets = with_ids.selectExpr(
        "word", "shiftright(id, 33) AS part", f"id % {1 << 33} AS place"
    )
    partition_starts, total = [], 0
    for partition_id, count in with_offsets.groupBy("part").count().collect():
        partition_starts += [F.lit(partition_id), F.lit(first + total)]
        total += count
    start = (
        F.create_map(*partition_starts)[F.col("part").cast("int")]
        if partition_starts
        else F.lit(first)
    )
    return with_offsets.select("word", (start + F.col("place")).alias("token")), total


@dataclass(frozen=True)
class _NgramStats:
    """N-gram histograms: by count for each order, and by log2 frequency for orders above 1.

    ``totals`` has the sum of each order's counts.
    """

    by_count: dict[int, Counter]
    by_magnitude: Counter
    totals: dict[int, int]

    def take(self, counts: DataFrame, n: int) -> None:
        sums = counts.select(F.posexplode("tally")).groupBy("pos").sum("col")
        histogram = Counter(dict(sums.collect()))
        self.by_count[n] = Counter(
            {count: histogram[count] for count in range(_COUNT_BINS)}
        )
        self.totals[n] = histogram[_COUNT_BINS + _MAGNITUDE_BINS]
        if n > 1:
            self.by_magnitude.update(
                {m: histogram[_COUNT_BINS + m] for m in range(_MAGNITUDE_BINS)}
            )

    def empty_context(self) -> tuple[float, np.float32]:
        """Return the total unigram discount and its share of all counts (the backoff weight)."""
        histogram = self.by_count[1]
        bin_sizes = (
            histogram[1],
            histogram[2],
            histogram.total() - histogram[1] - histogram[2],
        )
        discount_mass = sum(
            discount * size for discount, size in zip(discounts(histogram), bin_sizes)
        )
        return discount_mass, np.float32(
            discount_mass / self.totals[1] if discount_mass else 1
        )


def _count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, words: int
) -> tuple[dict[int, DataFrame], _NgramStats]:
    """Return payloads of n-grams with their frequency and Kneser-Ney count by order, and stats.

    Below the highest order, this is the continuation count: the number of distinct tokens that
    precede the n-gram. Above order 1, all n-grams with the same context are in the same payload.
    """
    counts = {}
    stats = _NgramStats({}, Counter(), {})
    bits = vocabulary.bits
    broadcast_vocabulary = LazyBroadcast(texts.sparkSession, lambda: vocabulary)
    source = texts
    size = words
    count_fn = partial(_count_blocks, shipped=broadcast_vocabulary)
    for n in range(order, 0, -1):
        shards = compute_shard_count(texts.sparkSession, size)
        payloads = source.mapInArrow(
            partial(count_fn, n=n, shards=shards), PAYLOAD_SCHEMA
        )
        merged = shuffle_payloads(payloads, shards).mapInArrow(
            partial(_merge_counts, n=n, bits=bits),
            f"{PAYLOAD_SCHEMA}, tally array<long>",
        )
        source = counts[n] = materialize(merged, bulky=True)
        stats.take(source, n)
        size = stats.by_count[n].total()
        count_fn = partial(_count_suffixes, bits=bits)
    broadcast_vocabulary.destroy()
    return counts, stats


def _count_blocks(
    batches: Iterable[pa.RecordBatch],
    shipped: LazyBroadcast[Vocabulary],
    n: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    vocabulary = shipped.value
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        tokens, offsets = vocabulary.encode_block(block)
        ngrams = np.delete(extract_ngrams(tokens, offsets, n), offsets[:-1], axis=1)
        ones = np.ones((2, ngrams.shape[1]), np.int64)
        yield _partition_by_context(
            _sum_by_ngram(np.vstack([ngrams, ones]), n, vocabulary.bits), n, shards
        )


def _count_suffixes(
    batches: Iterable[pa.RecordBatch], bits: int, n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for higher_order in deserialize_tables(batches):
        suffixes = np.delete(higher_order, n, axis=0)
        suffixes[-1] = 1
        yield _partition_by_context(_sum_by_ngram(suffixes, n, bits), n, shards)


def _partition_by_context(counts: np.ndarray, n: int, shards: int) -> pa.RecordBatch:
    # Partition unigrams by token: their shared empty context would send them all to one task.
    return serialize_shards(
        partition_by_shard(
            counts, assign_shards(counts[1:n] if n > 1 else counts[:1], shards)
        ),
        _COUNTS,
        n,
    )


def _merge_counts(
    batches: Iterable[pa.RecordBatch], n: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for shard in group_by_shard(batches):
        for _, payloads in shard:
            counts = _sum_by_ngram(
                np.hstack(list(deserialize_tables(payloads))), n, bits
            )
            frequency, count = counts[n:]
            shard_stats = [
                *np.bincount(np.minimum(count, _COUNT_BINS - 1), minlength=_COUNT_BINS),
                *np.bincount(np.frexp(frequency)[1] - 1, minlength=_MAGNITUDE_BINS),
                count.sum(),
            ]
            yield serialize_table(counts, _COUNTS, n).append_column(
                "tally", pa.array([shard_stats])
            )


def _sum_by_ngram(table: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Group a table by n-gram and sum the remaining columns. The result is sorted by n-gram."""
    keys = to_sort_keys(table[:n], bits)
    sort_indices = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
    aggregated = table.take(sort_indices[group_starts], axis=1)
    for column, sums in zip(table[n:], aggregated[n:]):
        np.add.reduceat(column[sort_indices], group_starts, out=sums)
    return aggregated


def _common_frequency_threshold(stats: _NgramStats, capacity: int) -> int:
    """Return the lowest power-of-two frequency reached by at most ``capacity`` n-grams."""
    for magnitude, ngram_count in sorted(stats.by_magnitude.items(), reverse=True):
        capacity -= ngram_count
        if capacity < 0:
            return 2 << magnitude
    return 1


def _interpolate(
    counts: DataFrame, lower_order: DataFrame, estimator: _Estimator, n: int
) -> list[DataFrame]:
    """Return a DataFrame per pass with finalized ``lower_order`` payloads and the order-n level."""
    spark = counts.sparkSession
    histograms = estimator.census.by_count
    # Each lower-order n-gram is shuffled once as a suffix and once as a context.
    size = histograms[n].total() + 2 * histograms[n - 1].total()
    num_passes = min(_MAX_PASSES, size // (_MAX_PASSES * SHARD_NGRAMS.get(spark)) + 1)
    num_tasks = compute_shard_count(spark, size // num_passes)
    parts = []
    for first_shard in range(0, num_passes * num_tasks, num_tasks):
        shard_range = range(first_shard, first_shard + num_tasks)
        partition_by_suffix = partial(
            estimator.by_suffix, n=n, shards=num_passes * num_tasks, chosen=shard_range
        )
        payloads = (
            counts.drop("tally")
            .union(lower_order)
            .mapInArrow(partition_by_suffix, PAYLOAD_SCHEMA)
        )
        joined = shuffle_payloads(payloads, num_tasks).mapInArrow(
            partial(estimator.interpolate, n=n), PAYLOAD_SCHEMA
        )
        parts.append(materialize(joined, bulky=True))
    return parts


@dataclass(frozen=True)
class _Estimator:
    """Executor-side logic that converts counts to weights.

    Each intermediate table has token columns and a frequency, followed by:

    - ``_DISCOUNTED``: the odds (discounted count over the context's total discount) and, below the
      highest order, the backoff weight (the probability mass reserved for the lower order).
    - ``_CONTEXTS``: the backoff weight.
    - ``_LEVEL``: the n-gram term of the weight, and the probability.
    """

    order: int
    bits: int
    first_rare: int
    common_from: int
    census: _NgramStats

    def single_tokens(
        self, batches: Iterable[pa.RecordBatch], uniform: float
    ) -> Iterator[pa.RecordBatch]:
        """Estimate the unigram level by interpolating with the uniform distribution."""
        discount_values = np.array(discounts(self.census.by_count[1]))
        discount_mass, backoff = self.census.empty_context()
        for counts in deserialize_tables(batches):
            odds = _round_to_float32(
                (counts[2] - discount_values[np.minimum(counts[2], 3) - 1])
                / discount_mass
            )
            weights = _round_to_float32(np.log1p(odds / uniform))
            if self.order == 1:
                yield from self._finished(
                    self._weighted(counts[:1], counts[1], weights)
                )
            else:
                p = backoff * (odds + uniform)
                yield serialize_table(
                    np.vstack(
                        [counts[:2], _floats_to_bits(weights), _floats_to_bits(p)]
                    ),
                    _LEVEL,
                    1,
                )

    def by_suffix(
        self, batches: Iterable[pa.RecordBatch], n: int, shards: int, chosen: range
    ) -> Iterator[pa.RecordBatch]:
        """Partition n-grams, contexts and the lower order by suffix, keeping ``chosen`` shards."""

        def serialize_selected_shards(
            table: np.ndarray, kind: int, length: int
        ) -> pa.RecordBatch:
            shard_ids = assign_shards(table[: n - 1], shards)
            rows = np.flatnonzero(
                (shard_ids >= chosen.start) & (shard_ids < chosen.stop)
            )
            return serialize_shards(
                partition_by_shard(table.take(rows, axis=1), shard_ids[rows]),
                kind,
                length,
            )

        for batch in batches:
            for kind, table in zip(
                batch["kind"].to_pylist(), deserialize_tables([batch])
            ):
                if kind == _LEVEL:
                    yield serialize_selected_shards(table, _LEVEL, n - 1)
                else:
                    discounted, contexts = self._discount(table, n)
                    yield serialize_selected_shards(discounted, _DISCOUNTED, n)
                    yield serialize_selected_shards(contexts, _CONTEXTS, n - 1)

    def _discount(self, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        discount_values = np.array(discounts(self.census.by_count[n]))
        contexts, context_idx = _deduplicate_ngrams(counts[1:n], self.bits)
        frequency, count = counts[n:]
        count_bin = np.minimum(count, 3) - 1
        discount_mass = sum(
            discount * np.bincount(context_idx, count_bin == k)
            for k, discount in enumerate(discount_values)
        )
        backoff = _floats_to_bits(discount_mass / np.bincount(context_idx, count))
        discounted = [
            counts[: n + 1],
            _floats_to_bits(
                (count - discount_values[count_bin]) / discount_mass[context_idx]
            ),
        ]
        if n < self.order:
            discounted.append(backoff[context_idx])
        context_frequencies = np.bincount(context_idx, frequency).astype(np.int64)
        return np.vstack(discounted), np.vstack(
            [contexts, context_frequencies, backoff]
        )

    def interpolate(
        self, batches: Iterable[pa.RecordBatch], n: int
    ) -> Iterator[pa.RecordBatch]:
        """Compute the n-gram terms for order n and add context terms to the lower-order weights."""
        column_counts = {_LEVEL: n + 2, _CONTEXTS: n + 1, _DISCOUNTED: n + 3}
        for shard in group_by_shard(batches):
            tables = {
                kind: np.empty((count, 0), np.int64)
                for kind, count in column_counts.items()
            }
            tables |= {
                kind: np.hstack(list(deserialize_tables(payloads)))
                for kind, payloads in shard
            }
            yield from self._interpolated(*tables.values(), n)

    def _interpolated(
        self, level: np.ndarray, contexts: np.ndarray, higher_order: np.ndarray, n: int
    ) -> Iterator[pa.RecordBatch]:
        lower_order, inverse = _deduplicate_ngrams(
            np.hstack([table[: n - 1] for table in (level, contexts, higher_order)]),
            self.bits,
        )
        level_idx, context_idx, suffix_idx = np.split(
            inverse, np.cumsum([level.shape[1], contexts.shape[1]])
        )
        frequency, weights, p = np.zeros((3, lower_order.shape[1]))
        frequency[level_idx], weights[level_idx], p[level_idx] = level[
            n - 1
        ], *_bits_to_floats(level[n:])
        frequency[context_idx] = np.maximum(frequency[context_idx], contexts[n - 1])
        weights[context_idx] += np.log(_bits_to_floats(contexts[n]))
        finalized = self._weighted(lower_order, frequency, weights)

        odds = _bits_to_floats(higher_order[n + 1])
        lower_order_p = p[suffix_idx]
        weights = _round_to_float32(np.log1p(odds / lower_order_p))
        if n == self.order:
            finalized = np.hstack(
                [finalized, self._weighted(higher_order[:n], higher_order[n], weights)]
            )
        else:
            p = _bits_to_floats(higher_order[n + 2]) * _round_to_float32(
                odds + lower_order_p
            )
            higher_order[n + 1], higher_order[n + 2] = _floats_to_bits(
                weights
            ), _floats_to_bits(p)
            yield serialize_table(sort_by_tokens(higher_order, n, self.bits), _LEVEL, n)
        yield from self._finished(finalized)

    def _weighted(
        self, ngrams: np.ndarray, frequency: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Build model rows of tokens, a fixed-point weight and a trailing is-common flag."""
        table = np.zeros((max(self.order, 2) + 2, ngrams.shape[1]), np.int64)
        table[: len(ngrams)] = ngrams
        table[-2] = weights / WEIGHT_UNIT + np.copysign(0.5, weights)
        is_unigram = len(ngrams) == 1
        table[-1] = (
            ngrams[0] < self.first_rare if is_unigram else frequency >= self.common_from
        )
        return table

    def _finished(self, model_rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        length = len(model_rows) - 2
        for kind in (COMMON, RARE):
            rows = model_rows[:-1].compress(model_rows[-1] == (kind == COMMON), axis=1)
            yield serialize_table(sort_by_tokens(rows, length, self.bits), kind, length)


def _deduplicate_ngrams(ngrams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    keys, inverse = np.unique(to_sort_keys(ngrams, bits), return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def _floats_to_bits(values: np.ndarray) -> np.ndarray:
    """Cast to float32 and reinterpret the bits as int32, since payloads only store integers."""
    return values.astype(np.float32).view(np.int32)


def _bits_to_floats(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.int32).view(np.float32).astype(np.float64)


def _round_to_float32(values: np.ndarray) -> np.ndarray:
    """Round to float32 precision to match a serialization round trip."""
    return _bits_to_floats(_floats_to_bits(values))
