"""Tests for the n-gram quality classifier. The low-quality texts are synthetic."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_multiset, track_materializations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    numbered,
    split_on_whitespace,
    generate_prose,
    table,
)
from threadtrace.llm import kneser_ney, ngrams, parcels
from threadtrace.llm.kneser_ney import (
    COMMON_NGRAMS,
    COMMON_WORDS,
    discounts,
    train_language_model,
)
from threadtrace.llm.perplexity import (
    SCORING_PASSES,
    TASK_TEXT_BYTES,
    classify_quality,
    compute_perplexities,
    remove_low_quality,
)
from threadtrace.session import overridden


class ReferenceKneserNey:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(
        self, texts: list[str], vocabulary: ngrams.Vocabulary, order: int
    ) -> None:
        self.vocabulary, self.order = vocabulary, order
        self.left_out = len(
            {w for text in texts for w in split_on_whitespace(text)}
        ) - len(vocabulary.words)
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens, _ = self.vocabulary.encode(pa.array([(text or "").encode()]))
        padded = [ngrams.START] * (self.order - 1) + tokens.tolist()[1:]
        return list(zip(*(padded[n:] for n in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.vocabulary.size
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_counts[ngram[-1]]
        backoff_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / next_counts.total()

    def perplexity(self, text: str | None) -> float:
        ngram_counts = Counter(self.grams(text))
        neg_log_likelihood = sum(
            count
            * (
                ngrams.is_unknown(ngram[-1]) * math.log(self.left_out + 1)
                - math.log(self.probability(ngram))
            )
            for ngram, count in ngram_counts.items()
        )
        return math.exp(neg_log_likelihood / ngram_counts.total())


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], doc_id=pa.int64())


def test_discounts_follow_chen_and_goodman():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 100}) == discounts({1: 1, 2: 1, 3: 99, 4: 1}) == (0.5, 1.0, 1.5)
    )


def test_encodes_unknown_words_by_shape():
    vocabulary = ngrams.Vocabulary(pa.array([b"the"]))
    tokens, bounds = vocabulary.encode(
        pa.array([b"", b"cat dog BUY!! the the", b" the"])
    )
    start, end, cat, dog, buy = *tokens[:2], *tokens[3:6]
    assert (start, end) == (ngrams.START, ngrams.END) and cat == dog != buy
    assert list(tokens[6:]) == [
        ngrams.FIRST_WORD_TOKEN,
        ngrams.STUTTER,
        end,
        start,
        ngrams.FIRST_WORD_TOKEN,
        end,
    ]
    assert list(bounds) == [0, 2, 9, 12]


@pytest.mark.parametrize("order", [1, 3])
def test_sharded_perplexity_matches_reference(spark, order):
    rng = Random(order)
    trusted_texts = [generate_prose(rng, rng.randint(0, 80)) for _ in range(120)]
    texts = [
        *trusted_texts[:10],
        *(generate_prose(rng, 40) for _ in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    with overridden(spark, {COMMON_NGRAMS.key: 100}):
        model = train_language_model(
            numbered(spark, trusted_texts), order, vocabulary_size=60
        )
    reference = ReferenceKneserNey(trusted_texts, model.vocabulary, order)
    context = reference.grams(trusted_texts[0])[2][:-1]
    tokens = range(ngrams.END, ngrams.END + model.vocabulary.size)
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)
    assert model.weights.filter("NOT common").isEmpty() == (order == 1)

    results = collect_by_id(
        compute_perplexities(numbered(spark, texts), model, shards=3)
    )
    for doc_id, text in enumerate(texts):
        expected = (
            pytest.approx(reference.perplexity(text), rel=2e-4)
            if split_on_whitespace(text)
            else None
        )
        assert (results[doc_id]["n_words"], results[doc_id]["perplexity"]) == (
            len(split_on_whitespace(text)),
            expected,
        )


def test_vocabulary_includes_all_words_seen_twice(spark):
    texts = [" ".join(f"w{n}" for n in range(start, 20_000, 50)) for start in range(50)]
    model = train_language_model(numbered(spark, [*texts, *texts, "once"]), order=1)
    assert model.vocabulary.size == ngrams.FIRST_WORD_TOKEN - ngrams.END + 20_000
    results = collect_by_id(
        compute_perplexities(
            numbered(spark, ["w0", "w9999", "w20000"]), model, shards=2
        )
    )
    assert (
        results[0]["perplexity"] == results[1]["perplexity"] < results[2]["perplexity"]
    )


@pytest.mark.parametrize("bits", [20, 31])
def test_perplexity_matches_reference_with_rare_words_and_wide_token_ids(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(ngrams.Vocabulary, "bits", bits)
    rng = Random(bits)
    trusted_texts = [generate_prose(rng, rng.randint(0, 80)) for _ in range(120)]
    texts = [
        *trusted_texts[:10],
        *(generate_prose(rng, 40) for _ in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    with overridden(spark, {COMMON_NGRAMS.key: 100, COMMON_WORDS.key: 20}):
        model = train_language_model(numbered(spark, trusted_texts))
    word_counts = Counter(
        word.encode() for text in trusted_texts for word in split_on_whitespace(text)
    )
    full_vocabulary = ngrams.Vocabulary(
        pa.array([word for word, count in word_counts.items() if count > 1])
    )
    assert (
        len(model.vocabulary.words) == 20
        and model.vocabulary.size == full_vocabulary.size
    )
    assert model.weights.filter("common").count() < len(full_vocabulary.words)

    reference = ReferenceKneserNey(trusted_texts, full_vocabulary, 3)
    results = collect_by_id(
        compute_perplexities(numbered(spark, texts), model, shards=3)
    )
    for doc_id, text in enumerate(texts):
        expected = (
            pytest.approx(reference.perplexity(text), rel=2e-4)
            if split_on_whitespace(text)
            else None
        )
        assert results[doc_id]["perplexity"] == expected


def test_partition_count_scales_with_text_size_without_changing_scores(
    spark, monkeypatch
):
    rng = Random(0)
    docs = numbered(
        spark, [generate_prose(rng, 80)[:300] for _ in range(100)]
    ).repartition(5, "doc_id")
    with overridden(spark, {COMMON_NGRAMS.key: 100}):
        model = train_language_model(docs, order=2, vocabulary_size=60)
    partition_counts = []
    repartition_by_id = type(docs).repartitionById
    monkeypatch.setattr(
        type(docs),
        "repartitionById",
        lambda *args: partition_counts.append(args[1]) or repartition_by_id(*args),
    )
    with overridden(spark, {SCORING_PASSES.key: 1}):
        baseline_scores = collect_by_id(compute_perplexities(docs, model, shards=2))
        with overridden(spark, {TASK_TEXT_BYTES.key: 6000}):
            replicated_scores = collect_by_id(
                compute_perplexities(docs, model, shards=2)
            )
    assert (
        partition_counts == [2, 6] and not model.weights.filter("NOT common").isEmpty()
    )
    assert replicated_scores == baseline_scores and len(baseline_scores) == 100


def test_training_materializes_ngrams_in_compact_batches(spark, monkeypatch):
    rng = Random(0)
    table_stats = track_materializations(kneser_ney, monkeypatch)
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(3000)) for _ in range(100)
    ]
    model = train_language_model(numbered(spark, texts))
    assert max(row_count for _, row_count, _ in table_stats) < model.ngram_count / 1000
    assert sum(size_bytes for *_, size_bytes in table_stats) < 12 * model.ngram_count


def test_multi_pass_high_order_training_matches_reference(spark):
    rng = Random(0)
    texts = [generate_prose(rng, 30) for _ in range(30)]
    with overridden(spark, {COMMON_NGRAMS.key: 100, kneser_ney.SHARD_NGRAMS.key: 300}):
        model = train_language_model(numbered(spark, texts[:20]), order=4)
    reference = ReferenceKneserNey(texts[:20], model.vocabulary, 4)
    results = collect_by_id(
        compute_perplexities(numbered(spark, texts), model, shards=3)
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id]["perplexity"] == pytest.approx(
            reference.perplexity(text), rel=2e-4
        )


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_shard_serialization_round_trip(rows):
    ranges = [(1, 9), (0, 1 << 31), (-(1 << 60), 1 << 60)]
    data = np.array(
        [np.random.default_rng(0).integers(*bounds, rows) for bounds in ranges]
    )
    data = ngrams.sort_by_tokens(data, 2, bits=40)
    shards = parcels.assign_shards(data[:2], 7)
    serialized = parcels.serialize_shards(
        parcels.partition_by_shard(data, shards), kind=0, sorted_columns=2
    )
    assert serialized["shard"].to_pylist() == sorted(set(shards))
    for shard, shard_data in zip(
        serialized["shard"].to_pylist(), parcels.deserialize_tables([serialized])
    ):
        assert np.array_equal(shard_data, data[:, shards == shard])


def test_keeps_clean_documents_and_rejects_low_quality(spark):
    rng = Random(0)
    languages = ["north", "south"] * 200
    rows = [
        (n, generate_prose(rng, rng.randint(1, 150), lang), lang)
        for n, lang in enumerate(languages)
    ]
    text = generate_prose(rng, 200)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        None,
    ]
    mixed_text = f"{text} {generate_prose(rng, 200, 'south')}"
    rows += [
        (-n, low_quality_text, "north")
        for n, low_quality_text in enumerate(low_quality_texts, 1)
    ]
    rows += [
        (500, text, "north"),
        (501, text, "south"),
        (None, mixed_text),
        (None, mixed_text),
    ]
    results = collect_by_id(
        classify_quality(
            make_documents_df(spark, rows), ids(spark, [*range(350), 0, None, 999])
        )
    )
    assert {n for n, row in results.items() if not row["kept"]} == {-1, -2, -3}
    assert results.keys() == {row[0] for row in rows}
    assert results[500]["perplexity"] == results[501]["perplexity"]
    assert results[500]["max_perplexity"] != results[501]["max_perplexity"]


@pytest.mark.parametrize(
    "rows", [[], [(1, "any"), (1, "any"), (None, "text"), (2, " ")]]
)
def test_removes_only_blank_documents_when_trusted_set_is_empty(spark, rows):
    result_df = remove_low_quality(
        make_documents_df(spark, rows), ids(spark, []), order=2
    )
    assert to_multiset(result_df) == to_multiset(make_documents_df(spark, rows[:-1]))
