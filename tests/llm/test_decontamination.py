from itertools import product, takewhile
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    folded_words,
    numbered,
    table,
)
from threadtrace.llm import decontamination
from threadtrace.llm.decontamination import find_contamination, remove_contaminated
from threadtrace.llm.suffix_array import sort_suffixes
from threadtrace.session import overridden

SMALL_BLOCK_CONF = {
    decontamination.SHARD_BYTES.key: 300,
    decontamination.BENCHMARK_BLOCK_BYTES.key: 300,
}


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force_matches(
    text: str | None, items: list[tuple], window: int
) -> tuple[list, list]:
    words = folded_words(text)
    hit_positions = set()
    matches = []
    for item_id, item_words in (
        (item_id, folded_words(text)) for item_id, text in items
    ):
        candidates = []
        for start, item_start in product(range(len(words)), range(len(item_words))):
            pairs = zip(words[start:], item_words[item_start:])
            length = len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
            if length >= min(window, len(item_words)):
                hit_positions.update(range(start, start + length))
                candidates.append((-length, start, item_start))
        matches += [
            (item_id, start, item_start, -neg_length)
            for neg_length, start, item_start in sorted(candidates)[:1]
        ]
    return sorted(hit_positions), matches


@given(st.lists(st.integers(0, 2)), st.sampled_from([3, 2**30]))
def test_suffixes_are_sorted(tokens, sentinel):
    tokens = [*tokens, *tokens, sentinel]
    assert list(sort_suffixes(np.array(tokens))) == sorted(
        range(len(tokens)), key=lambda n: tokens[n:]
    )


@pytest.mark.parametrize("tuning", [{}, SMALL_BLOCK_CONF])
def test_find_contamination_matches_brute_force(spark, tuning):
    rng = Random(1)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_"]) for _ in range(length)
        )

    items = list(
        enumerate(
            [
                *map(generate_text, [3, 5, 6, 7, 12, 20, 25, 30]),
                "a " * 12,
                "one",
                None,
                "...",
            ]
        )
    )
    texts = [
        *(generate_text(rng.randint(0, 60)) for _ in range(80)),
        "a " * 30,
        items[6][1],
        *EDGE_CASE_TEXTS[:-1],
    ]
    with overridden(spark, tuning):
        results = collect_by_id(
            find_contamination(
                numbered(spark, texts), make_benchmark_df(spark, items * 2), 6
            )
        )
    assert len(results) == len(texts)
    for doc_id, row in results.items():
        matches = [tuple(match.values()) for match in row["matches"]]
        assert (row["hit_words"], matches) == brute_force_matches(
            texts[doc_id], items, 6
        )
        assert row["n_words"] == len(folded_words(texts[doc_id]))


def test_matches_do_not_cross_document_boundaries(spark):
    result_df = find_contamination(
        numbered(spark, ["a b", "c d"] * 4), make_benchmark_df(spark, [(1, "a b c d")])
    )
    assert not any(row["matches"] for row in collect_by_id(result_df).values())


def test_flags_every_word_of_long_repetitive_text(spark):
    (row,) = collect_by_id(
        find_contamination(
            numbered(spark, EDGE_CASE_TEXTS[-1:]),
            make_benchmark_df(spark, [(None, "ha " * 200)]),
        )
    ).values()
    assert len(row["hit_words"]) == 50_000
    assert row["matches"] == [
        {"item_id": None, "start": 0, "item_start": 0, "length": 200}
    ]


def test_removes_only_contaminated_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs = make_documents_df(
        spark, [*clean_rows, (1, "the ANSWER!"), (None, "answer"), (None, "answer")]
    )
    result_df = remove_contaminated(docs, make_benchmark_df(spark, [(1, "Answer")]))
    assert to_multiset(result_df) == to_multiset(make_documents_df(spark, clean_rows))


def test_empty_tables(spark):
    assert find_contamination(
        numbered(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        remove_contaminated(
            numbered(spark, ["a", None]), make_benchmark_df(spark, [])
        ).count()
        == 2
    )
