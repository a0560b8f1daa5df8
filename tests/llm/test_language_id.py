from random import Random

import numpy as np
import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    numbered,
    generate_prose,
)
from threadtrace.llm.language_id import (
    identify_languages,
    detect_language_spans,
    train_language_identifier,
)
from threadtrace.llm.recurrent import PADDING, Network


def generate_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (n, generate_prose(rng, rng.randint(4, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, None, "void"),
        (None, "123", "digits"),
        (None, "ra ven", None),
    ]
    return train_language_identifier(
        make_documents_df(spark, generate_labelled_rows(0, 200) + invalid_rows),
        steps=60,
    )


@pytest.fixture
def network():
    return Network(
        *(
            weights.astype(float)
            for weights in Network.random(3, 2, np.random.default_rng(0))
        )
    )


def test_backpropagation_agrees_with_finite_differences(network):
    windows = np.array([[1, 2, 0], [2, 2, 1], [0, 1, PADDING], [1, PADDING, PADDING]])
    labels = np.array([0, 1, 1])
    rng = np.random.default_rng(1)
    _, gradient = network.gradient(windows, labels)
    for name, weights in network._asdict().items():
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + s}).gradient(windows, labels)[0]
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict_proba(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[0, :3, 0]

    assert predict_proba(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_proba(1, 2, 3)
    )
    assert (predict_proba(1, 2, 3) != predict_proba(1, 2, 9)).all()
    assert (predict_proba(1, 2, 3) != predict_proba(9, 2, 3)).all()


def test_predicts_language_of_unseen_documents(spark, identifier):
    assert identifier.languages == tuple(sorted(SYLLABLES))
    rows = generate_labelled_rows(1, 300)
    results = collect_by_id(
        identify_languages(
            make_documents_df(spark, [row[:2] for row in rows]), identifier
        )
    )
    assert (
        np.mean([results[n]["lang_pred"] == language for n, _, language in rows])
        >= 0.99
    )
    for row in results.values():
        probabilities = dict(row["probabilities"])
        assert sum(probabilities.values()) == pytest.approx(1, abs=1e-5)
        assert row["score"] == pytest.approx(probabilities[row["lang_pred"]])


def test_detects_dominant_language_and_spans_in_mixed_text(spark, identifier):
    prefix = generate_prose(Random(2), 3000, "north")
    body = generate_prose(Random(3), 20_000, "east")
    docs = numbered(spark, [f"{prefix} {body}", None])
    assert collect_by_id(identify_languages(docs, identifier))[0]["lang_pred"] == "east"
    spans = {
        n: row["spans"]
        for n, row in collect_by_id(detect_language_spans(docs, identifier)).items()
    }
    labels = np.repeat(
        [s["lang"] for s in spans[0]], [s["end"] - s["start"] for s in spans[0]]
    )
    expected = np.repeat(["north", "east"], [len(prefix) + 1, len(body.encode())])
    assert np.mean(labels == expected) > 0.99 and spans[1] == []


def test_edge_case_rows(spark, identifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "12 😀!"), (None, "12 😀!")]
    result_df = identify_languages(make_documents_df(spark, rows), identifier)
    undetermined_df = result_df.selectExpr("doc_id", "lang_pred = 'und' AND score = 0")
    assert to_multiset(undetermined_df) == to_multiset(
        (n, not any(map(str.isalpha, t or ""))) for n, t in rows
    )


def test_empty_tables(spark):
    untrained = train_language_identifier(numbered(spark, []))
    assert (
        collect_by_id(identify_languages(numbered(spark, ["word"]), untrained))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert identify_languages(numbered(spark, []), untrained).isEmpty()
