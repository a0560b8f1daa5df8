"""Tests for toxicity scoring. The insults are made-up nonsense."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    numbered,
    generate_prose,
    table,
)
from threadtrace.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["blurfwit", "gronkface", "snarglepox", "fizzbag"]


def examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng, texts = Random(seed), []
    toxic_labels = [int(n % 4 == 0) for n in range(count)]
    for is_toxic in toxic_labels:
        words = generate_prose(rng, rng.randint(20, 200)).split()
        for insult in rng.sample(INSULTS, rng.randint(1, 3) * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    return texts, toxic_labels


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_labels = examples(0, 300)
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 0), (999, 1)]
    return train_toxicity_model(
        numbered(spark, texts),
        labels(spark, [*enumerate(toxic_labels), *edge_case_labels]),
    )


def test_classifies_unseen_documents(spark, model):
    texts, toxic_labels = examples(1, 400)
    actual = collect_by_id(score_toxicity(numbered(spark, texts), model))
    assert (
        np.mean(
            [actual[n]["predicted"] == label for n, label in enumerate(toxic_labels)]
        )
        >= 0.99
    )
    assert {
        actual[n]["worst_window"] for n, label in enumerate(toxic_labels) if label
    } == set(INSULTS)


def test_detects_insults_at_end_of_long_document(spark, model):
    benign_text = generate_prose(Random(2), 100_000)
    actual = collect_by_id(
        score_toxicity(
            numbered(spark, [benign_text, f"{benign_text} FIZZBAG, gronkface!"]), model
        )
    )
    assert [actual[n]["predicted"] for n in (0, 1)] == [0, 1]


@pytest.mark.parametrize("abuse", ["go soak yourself", "zug", "zq", "q"])
def test_learns_short_insults_and_toxic_phrases_of_benign_words(spark, abuse):
    rng, texts = Random(3), []
    toxic_labels = [int(n % 4 == 0) for n in range(500)]
    for is_toxic in toxic_labels:
        words = generate_prose(rng, rng.randint(20, 200)).split()
        phrases = ["go soak", "soak yourself", *[abuse] * is_toxic]
        for pos, phrase in zip(rng.sample(range(len(words)), 3), phrases):
            words[pos] += f" {phrase}"
        texts.append(" ".join(words))
    docs_df = numbered(spark, texts)
    model = train_toxicity_model(
        docs_df, labels(spark, list(enumerate(toxic_labels[:300])))
    )
    actual = collect_by_id(score_toxicity(docs_df, model))
    assert [actual[n]["predicted"] for n in range(300, 500)] == toxic_labels[300:]
    assert {actual[n]["worst_window"] for n in range(300, 500, 4)} == {abuse}


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "字" * 5000), (None, "字" * 5000)]
    result_df = score_toxicity(make_documents_df(spark, rows), model).selectExpr(
        "doc_id", "predicted", "score >= 0"
    )
    assert to_multiset(result_df) == to_multiset((n, 0, True) for n, _ in rows)
    assert score_toxicity(numbered(spark, []), model).isEmpty()


@pytest.mark.parametrize("known", [[], [(0, 0), (3, 0)], [(3, 1)], [(0, 1), (1, 0)]])
def test_scores_are_constant_without_training_signal(spark, known):
    docs_df = numbered(spark, EDGE_CASE_TEXTS)
    actual = collect_by_id(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels(spark, known)))
    )
    assert len({row["score"] for row in actual.values()}) == 1
