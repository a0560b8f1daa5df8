"""Tests for the quality rules. The low-quality texts are synthetic."""

import math
from collections import Counter
from random import Random

import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    numbered,
    split_on_whitespace,
    generate_prose,
)
from threadtrace.llm.quality_rules import QualityRules, evaluate_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(0)
    parts = ["a ", "b ", "É ", "a\n", "😀#<", "7,", *" \t\n\r\x0b\x0c\u00a0\x1c&|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 200))) for _ in range(400)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "x y"),
        (None, "x y"),
        (0, "1 2 3", "wordless"),
    ]
    result_df = evaluate_quality(make_documents_df(spark, rows))
    assert to_multiset(result_df.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (n, *reference_metrics(t)) for n, t, *_ in rows
    )
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_word_distance_is_jensen_shannon_distance(spark):
    rows = [(1, "a a a b"), (2, "a b c c"), (3, "a 1 2 3"), (4, " ")]
    actual = collect_by_id(
        evaluate_quality(make_documents_df(spark, rows), QualityRules(common_words=1))
    )
    doc_probs = (3 / 4, 1 / 4)
    corpus_probs = (5 / 12, 7 / 12)
    divergence = sum(
        x * math.log2(2 * x / (p + q)) / 2
        for p, q in zip(doc_probs, corpus_probs)
        for x in (p, q)
    )
    assert actual[1]["word_distance"] == pytest.approx(divergence**0.5)
    assert actual[4]["word_distance"] is actual[4]["character_distance"] is None


def test_keeps_prose_and_rejects_per_language_outliers(spark):
    rng = Random(0)
    prose_rows = [
        (n, generate_prose(rng, rng.randint(50, 400), language or "east"), language)
        for n, language in enumerate(["north", "south", None] * 40)
    ]
    text = generate_prose(rng, 300)
    numbers = " ".join(map(str, range(300)))
    outliers = [
        text.upper(),
        text.replace(" ", "### "),
        numbers,
        generate_prose(rng, 300, "south"),
    ]
    actual = collect_by_id(
        evaluate_quality(
            make_documents_df(
                spark,
                prose_rows + [(-n, t, "north") for n, t in enumerate(outliers, 1)],
            )
        )
    )
    assert not any(row["base_failed"] for row in actual.values())
    assert {n for n, row in actual.items() if not row["kept"]} == {-1, -2, -3, -4}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(numbered(spark, [])).isEmpty()
