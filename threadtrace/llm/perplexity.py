"""Filter documents by their perplexity under an n-gram model trained on trusted text.

The model may be far too large for one machine, so it is joined to the documents' n-grams shard by
shard. Its common n-grams, which would be hot join keys, are bounded in number and are looked up
map-side. The rest are shuffled in sorted, compressed payloads of a few bytes per n-gram, and each
shard emits one partial sum per document. An n-gram is sharded by its shortest non-common suffix, so
a single shard lookup finds the weights for all suffix lengths. Texts are shuffled only when the
vocabulary exceeds its common-word list, in order to join them with their rare words.

The shard count scales with the model, and each shard is replicated to more tasks as the corpus
grows. Per-task memory and input size therefore do not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.llm.blocks import (
    sizes_to_offsets,
    split_by_size,
    iter_text_blocks,
    text_bytes,
)
from threadtrace.llm.joins import salted_left_join, unique_column_name, filter_by_ids
from threadtrace.llm.kneser_ney import (
    BLOCK_BYTES,
    COMMON,
    RARE,
    WEIGHT_UNIT,
    LanguageModel,
    compute_shard_count,
    train_language_model,
)
from threadtrace.llm.ngrams import (
    SuffixWeightTrie,
    Vocabulary,
    sort_by_tokens,
    is_unknown,
    extract_ngrams,
    with_rare_words,
)
from threadtrace.llm.parcels import (
    PAYLOAD_SCHEMA,
    LazyBroadcast,
    group_by_shard,
    partition_by_shard,
    shuffle_payloads,
    serialize_shards,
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

# Approximate maximum bytes of text per join task.
TASK_TEXT_BYTES = TuningOption("spark.threadtrace.llm.taskTextBytes", 256 << 20)
# Number of scoring passes. N-grams are split across passes by their last token, so the model is
# shuffled only once in total. Only one pass's payloads are on disk at a time.
SCORING_PASSES = TuningOption("spark.threadtrace.llm.scoringPasses", 2)

# Payload kinds. Within a shard they are sorted in this order, so the model comes first.
_MODEL, _OCCURRENCES, _SETTLED = range(3)
_TEXT_PAYLOAD_SCHEMA = f"{PAYLOAD_SCHEMA}, doc_ids array<long>"
_BLOCK_ROWS = 1 << 16
# Occurrence payloads are looked up in batches of up to this many bytes.
_LOOKUP_BYTES = 2 << 20


@dataclass(frozen=True)
class PerplexityThreshold:
    """A per-language threshold: ``tolerance`` times the ``quantile`` of held-out perplexities.

    A language with fewer than ``min_documents`` held-out documents falls back to the quantile over
    all languages. Perplexity is noisier for short documents, so the threshold is also multiplied by
    ``exp(chance_nats / sqrt(tokens))``.
    """

    quantile: float = 0.95
    tolerance: float = 3.0
    min_documents: int = 20
    chance_nats: float = 12.0


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    vocabulary_size: int | None = None,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Compute ``perplexity`` and a ``kept`` flag per document in (``doc_id``, ``text``, ``lang``).

    The model is trained on 80% of the documents in ``trusted_ids``. The rest are ``held_out`` to
    calibrate each language's ``max_perplexity``, because perplexity is biased low on training data.
    All languages share one model, so mixed-language documents are not penalized.

    A document is ``kept`` if it has at least one word and is within its threshold. If there are no
    held-out documents, no threshold applies. Null is treated as a separate language. Rows that
    share an id, including a null id, are scored as one document under their minimum ``lang``.
    """
    spark = documents.sparkSession
    is_held_out = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), 5) == 0
    held_out_df = trusted_ids.filter(is_held_out & F.col("doc_id").isNotNull())
    with scratch(spark) as workspace, eager_shuffle_cleanup(spark):
        training_df = filter_by_ids(
            documents.select("doc_id", "text"), trusted_ids.filter(~is_held_out)
        )
        model = train_language_model(training_df, order, vocabulary_size)
        scored_df = workspace.keep(
            compute_perplexities(documents, model)
            .unionByName(documents.select("doc_id", "lang"), allowMissingColumns=True)
            .unionByName(
                held_out_df.selectExpr("doc_id", "true AS held_out"),
                allowMissingColumns=True,
            )
            .groupBy("doc_id")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ["lang", "n_words", "perplexity", "held_out"]
                )
            )
            .filter("n_words IS NOT NULL")
            .fillna({"held_out": False})
        )
    return _apply_thresholds(scored_df, threshold)


def remove_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, **settings
) -> DataFrame:
    """Return the rows of ``documents`` that pass ``classify_quality``, preserving all columns."""
    join_key = unique_column_name(documents, "rejected_id")
    with scratch(documents.sparkSession) as workspace:
        classified_df = classify_quality(documents, trusted_ids, **settings)
        rejected_df = workspace.keep(
            classified_df.filter("NOT kept").select(F.col("doc_id").alias(join_key))
        )
    return documents.join(
        rejected_df, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


def _apply_thresholds(
    scored_df: DataFrame, threshold: PerplexityThreshold
) -> DataFrame:
    keyed_df = scored_df.withColumn("language", F.struct("lang"))
    # Quantizing to 1% steps leaves few distinct values, so the exact quantile needs little memory.
    quantile = F.percentile(F.ceil(100 * F.log("perplexity")), threshold.quantile) / 100
    calibration_df = keyed_df.filter("held_out AND n_words > 0")
    (global_quantile,) = calibration_df.agg(quantile).first()
    quantiles_df = calibration_df.groupBy("language").agg(
        F.when(F.count("*") >= threshold.min_documents, quantile).alias("usual")
    )
    max_perplexity = F.exp(
        F.coalesce("usual", F.lit(global_quantile))
        + math.log(threshold.tolerance)
        + threshold.chance_nats / F.sqrt(F.col("n_words") + 1)
    )
    return (
        salted_left_join(keyed_df, quantiles_df, "language", "doc_id")
        .withColumn("max_perplexity", max_perplexity)
        .withColumn(
            "kept", F.expr("n_words > 0 AND (perplexity > max_perplexity) IS NOT TRUE")
        )
        .select(
            "doc_id",
            "kept",
            "perplexity",
            "max_perplexity",
            "n_words",
            "lang",
            "held_out",
        )
    )


def compute_perplexities(
    documents: DataFrame, model: LanguageModel, shards: int | None = None
) -> DataFrame:
    """Return ``n_words`` and ``perplexity`` (null if there are no words) per integer ``doc_id``.

    The end-of-text token is also scored. Rows that share an id are scored together. By default,
    ``shards`` is chosen so that each shard fits in memory and there are at least two per core.
    """
    spark = documents.sparkSession
    num_passes = SCORING_PASSES.get(spark)
    shards = shards or compute_shard_count(spark, model.ngram_count // num_passes)
    vocabulary, order = model.vocabulary, model.order
    common_payloads = model.parcels.filter(F.col("kind") == COMMON).toArrow()
    builder = _PayloadBuilder(
        LazyBroadcast(spark, lambda: vocabulary),
        LazyBroadcast(
            spark,
            partial(_load_common_weights, common_payloads, order, vocabulary.bits),
        ),
        order,
        model.token_weight,
        model.unknown_weight,
        shards,
        num_passes,
    )
    texts_df = documents.select(F.col("doc_id").cast("long"), text_bytes())
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_replicas = total_bytes // (num_passes * shards * TASK_TEXT_BYTES.get(spark)) + 1
    with eager_shuffle_cleanup(spark):
        if vocabulary.rare_count:
            texts_df = materialize(
                with_rare_words(texts_df, vocabulary, model.rare_words)
            )
        pass_dfs = [
            materialize(_score_pass(texts_df, model, builder, num_replicas, n))
            for n in range(num_passes)
        ]
    release(texts_df)
    builder.vocabulary.destroy()
    builder.common.destroy()
    cross_entropy = -WEIGHT_UNIT * F.sum("weight") / F.expr("sum(words + texts)")
    return (
        reduce(DataFrame.union, pass_dfs)
        .groupBy("doc_id")
        .agg(
            F.sum("words").alias("n_words"),
            F.when(F.sum("words") > 0, F.exp(cross_entropy)).alias("perplexity"),
        )
    )


def _load_common_weights(parcels: pa.Table, order: int, bits: int) -> SuffixWeightTrie:
    empty_table = np.empty((max(order, 2) + 1, 0), np.int64)
    return SuffixWeightTrie.of(
        np.hstack([empty_table, *deserialize_tables(parcels.to_batches())]), bits
    )


def _score_pass(
    texts_df: DataFrame,
    model: LanguageModel,
    builder: _PayloadBuilder,
    num_replicas: int,
    turn: int,
) -> DataFrame:
    """Compute per-document sums for one pass, joining each text partition to one model replica."""
    shards = builder.shards

    def route_to_replica(replica: Column, parcels: DataFrame) -> DataFrame:
        shard = F.col("copy") * shards + F.col("shard")
        return (
            parcels.withColumn("copy", replica).withColumn("shard", shard).drop("copy")
        )

    rare_df = model.parcels.filter(F.col("kind") == RARE)
    model_payloads_df = rare_df.mapInArrow(
        partial(builder.model_parcels, turn=turn), PAYLOAD_SCHEMA
    )
    text_payloads_df = texts_df.mapInArrow(
        partial(builder.text_parcels, turn=turn), _TEXT_PAYLOAD_SCHEMA
    )
    payloads_df = route_to_replica(
        F.spark_partition_id() % num_replicas, text_payloads_df
    ).unionByName(
        route_to_replica(
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))), model_payloads_df
        ),
        allowMissingColumns=True,
    )
    return (
        shuffle_payloads(payloads_df, num_replicas * shards)
        .mapInArrow(
            partial(_join_shards, bits=model.vocabulary.bits),
            "doc_id long, weight long, words long, texts long",
        )
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ["weight", "words", "texts"]))
    )


@dataclass(frozen=True)
class _PayloadBuilder:
    """Builds payloads for a pass. An occurrence is an n-gram plus its text's index in the block."""

    vocabulary: LazyBroadcast[Vocabulary]
    common: LazyBroadcast[SuffixWeightTrie]
    order: int
    token_weight: int
    unknown_weight: int
    shards: int
    passes: int

    def model_parcels(
        self, batches: Iterable[pa.RecordBatch], turn: int
    ) -> Iterator[pa.RecordBatch]:
        for stored_table in deserialize_tables(batches):
            table = stored_table.compress(stored_table[0] % self.passes == turn, axis=1)
            ngrams = table[:-1]
            _, depths = self.common.value.look_up(ngrams[:-1])
            yield serialize_shards(
                partition_by_shard(
                    table, _assign_ngram_shards(ngrams, depths, self.shards)
                ),
                _MODEL,
                len(ngrams),
            )

    def text_parcels(
        self, batches: Iterable[pa.RecordBatch], turn: int
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = self.vocabulary.value
        for block in iter_text_blocks(batches, self.passes * BLOCK_BYTES, _BLOCK_ROWS):
            doc_ids = block["doc_id"]
            tokens, bounds = vocabulary.encode_block(block)
            sums, occurrences, occurrence_shards = self._look_up_common(
                tokens, bounds, turn
            )
            yield _serialize_with_doc_ids(
                occurrences, occurrence_shards, doc_ids, _OCCURRENCES, sorted_columns=2
            )

            # Count words and texts in the first pass only.
            word_counts, text_counts = np.zeros((2, len(block)), np.int64)
            if turn == 0:
                word_counts = np.diff(bounds) - 2
                text_counts = text_counts + 1
                unknown_counts = np.diff(sizes_to_offsets(is_unknown(tokens))[bounds])
                sums += (
                    word_counts + 1
                ) * self.token_weight + unknown_counts * self.unknown_weight
                sums += np.diff(
                    sizes_to_offsets(self._single_weights.take(tokens, mode="clip"))[
                        bounds
                    ]
                )
            # Sharding never depends on position in the block, so a retry can safely form different blocks.
            doc_shards = assign_shards(
                doc_ids.fill_null(0).to_numpy()[None], self.shards
            )
            partial_sums = np.vstack(
                [sums, word_counts, text_counts, np.arange(len(block))]
            )
            yield _serialize_with_doc_ids(
                partial_sums, doc_shards, doc_ids, _SETTLED, sorted_columns=0
            )

    @cached_property
    def _single_weights(self) -> np.ndarray:
        """The unigram weight of each common token, followed by a single 0 for all rare words."""
        tokens = np.arange(self.vocabulary.value.first_rare + 1)
        return self.common.value.look_up(np.vstack([tokens, np.zeros_like(tokens)]))[0]

    def _look_up_common(
        self, tokens: np.ndarray, bounds: np.ndarray, turn: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text common n-gram weight sums, unresolved occurrences, and their shards."""
        common_trie = self.common.value
        ngram_length = max(self.order, 2)
        num_texts = len(bounds) - 1
        doc_indices = np.repeat(np.arange(num_texts), np.diff(bounds))
        table = np.vstack([extract_ngrams(tokens, bounds, ngram_length), doc_indices])
        table = table.compress(tokens % self.passes == turn, axis=1)
        rare_words = table.compress(
            table[0] >= self.vocabulary.value.first_rare, axis=1
        )
        rare_words[1:-1] = 0
        table = np.hstack([rare_words, table]) if self.order > 1 else rare_words

        table = sort_by_tokens(table, 2, common_trie.bits)
        weights, depths = common_trie.look_up(table[:-1])
        sums = _sum_by_document(table[-1], weights, num_texts)
        table = table.compress(depths < ngram_length, axis=1)
        depths = depths[depths < ngram_length]
        return sums, table, _assign_ngram_shards(table[:-1], depths, self.shards)


def _assign_ngram_shards(
    ngrams: np.ndarray, common_depths: np.ndarray, shards: int
) -> np.ndarray:
    """Assign each n-gram a shard by its shortest non-common suffix of at least two tokens."""
    suffixes = ngrams.copy()
    for depth in range(2, len(ngrams)):
        suffixes[depth] *= common_depths >= depth
    return assign_shards(suffixes, shards)


def _serialize_with_doc_ids(
    table: np.ndarray,
    shards: np.ndarray,
    doc_ids: pa.Array,
    kind: int,
    sorted_columns: int,
) -> pa.RecordBatch:
    """Serialize rows whose last column indexes ``doc_ids``. Each payload lists only ids it uses."""
    sharded = partition_by_shard(table, shards)
    referenced_indices = [np.empty(0, np.int64)]
    for start, stop in zip(sharded.bounds, sharded.bounds[1:]):
        doc_indices = sharded.table[-1, start:stop]
        is_referenced = np.bincount(doc_indices) > 0
        doc_indices[:] = sizes_to_offsets(is_referenced)[doc_indices]
        referenced_indices.append(np.flatnonzero(is_referenced))
    offsets = np.cumsum(
        [len(indices) for indices in referenced_indices], dtype=np.int32
    )
    id_lists = pa.ListArray.from_arrays(
        offsets, doc_ids.take(np.concatenate(referenced_indices))
    )
    return serialize_shards(sharded, kind, sorted_columns).append_column(
        "doc_ids", id_lists
    )


def _join_shards(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Load one model shard at a time and join the streamed occurrences against it."""
    for shard in group_by_shard(batches):
        model = None
        for kind, payloads in shard:
            if kind == _MODEL:
                model = SuffixWeightTrie.of(
                    np.hstack(list(deserialize_tables(payloads))), bits
                )
            elif kind == _SETTLED:
                for doc_ids, table in _deserialize_with_doc_ids(payloads):
                    yield _build_sums_batch(doc_ids, *table[:-1])
            elif model:
                for doc_ids, table in _deserialize_with_doc_ids(payloads):
                    table = sort_by_tokens(table, 2, bits)
                    weights = _sum_by_document(
                        table[-1], model.look_up(table[:-1])[0], len(doc_ids)
                    )
                    zeros = np.zeros_like(weights)
                    yield _build_sums_batch(doc_ids, weights, zeros, zeros).filter(
                        weights != 0
                    )


def _deserialize_with_doc_ids(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Decode ``_serialize_with_doc_ids`` payloads in batches, yielding (ids, table) pairs.

    The table's last column indexes into the ids.
    """
    for batch in batches:
        for batch_slice in split_by_size(
            pc.binary_length(batch["rows"]).to_numpy(), _LOOKUP_BYTES
        ):
            id_lists = batch["doc_ids"][batch_slice]
            tables = list(deserialize_tables([batch[batch_slice]]))
            for table, offset in zip(
                tables, sizes_to_offsets(id_lists.value_lengths().to_numpy())
            ):
                table[-1] += offset
            yield id_lists.flatten(), np.hstack(tables)


def _sum_by_document(
    doc_indices: np.ndarray, weights: np.ndarray, documents: int
) -> np.ndarray:
    return np.bincount(doc_indices, weights, documents).astype(np.int64)


def _build_sums_batch(doc_ids: pa.Array, *sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([doc_ids, *sums], ["doc_id", "weight", "words", "texts"])
