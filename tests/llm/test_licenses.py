"""Tests for license notice detection. All texts, including corrupted ones, are synthetic."""

from random import Random

import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    folded_words,
    numbered,
    generate_prose,
)
from threadtrace.llm.licenses import Notice, scan_licenses


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_best_match_agrees_with_brute_force(spark):
    rng = Random(0)
    notice = Notice("gpl", "general public license", 3)
    texts = []
    for _ in range(250):
        corrupted = notice.phrase
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(corrupted) + 1)
            corrupted = (
                corrupted[:position]
                + rng.choice(["", *"xé e"])
                + corrupted[position + rng.randint(0, 1) :]
            )
        texts.append(
            f"{generate_prose(rng, rng.randint(0, 1))} {corrupted} {generate_prose(rng, 1)}"
        )
    results = collect_by_id(scan_licenses(numbered(spark, texts), [notice]))
    for doc_id, words in enumerate(map(folded_words, texts)):
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(span, notice.phrase) for span in spans)
        assert [match["edits"] for match in results[doc_id]["notices"]] == [
            min_edits
        ] * (min_edits <= 3), words


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 é -- ALL rihgts\n reserved! (CC-BY, cc_by) acc by"
    (row,) = collect_by_id(scan_licenses(numbered(spark, [text]))).values()
    assert [
        (n["label"], n["word"], n["edits"], text[n["start"] : n["end"]])
        for n in row["notices"]
    ] == [
        ("reserved", 2, 2, "ALL rihgts\n reserved"),
        ("cc-by", 5, 0, "CC-BY"),
        ("cc-by", 7, 0, "cc_by"),
    ]


def test_reports_all_overlapping_exact_matches(spark):
    (row,) = collect_by_id(
        scan_licenses(numbered(spark, ["ha ha ha ha"]), [Notice("x", "ha ha", 1)])
    ).values()
    assert [match["word"] for match in row["notices"]] == [0, 1, 2]


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "cc by"),
        (None, "cc by"),
        (9, "word " * 300_000 + "cc by"),
    ]
    result_df = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(notices)"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, len(folded_words(t)), int("cc" in (t or ""))) for n, t in rows
    )
    assert scan_licenses(numbered(spark, [])).isEmpty()


@pytest.mark.parametrize(("phrase", "edits"), [("CC-BY", 0), ("", 0), ("mit", 2)])
def test_rejects_invalid_notices(phrase, edits):
    with pytest.raises(ValueError):
        Notice("x", phrase, edits)
