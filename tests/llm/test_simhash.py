from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    numbered,
    split_on_whitespace,
    generate_prose,
    table,
)
from threadtrace.llm import simhash
from threadtrace.llm.bit_slices import find_pairs_within_radius
from threadtrace.session import overridden


def fingerprint_by_hand(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones."""
    rng = Random(0)
    values = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(values) < count:
        values.append(
            rng.choice(values) ^ 1 << rng.randrange(64) ^ rng.choice([0, 1, 6, 2**63])
        )
    return sorted(set(np.array(values, np.uint64).view(np.int64).tolist()))


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_matches_popcount(radius):
    values = generate_clustered_fingerprints(200) * 2
    starts, stops = np.sort(
        np.random.default_rng(0).integers(len(values) + 1, size=(2, len(values))),
        axis=0,
    )
    pair_batches = find_pairs_within_radius(
        np.array(values).view(np.uint64), starts, stops, radius
    )
    assert [pair for left, right in pair_batches for pair in zip(left, right)] == [
        (i, j)
        for i in range(len(values))
        for j in range(starts[i], stops[i])
        if distance(values[i], values[j]) <= radius
    ]


@pytest.mark.parametrize(("radius", "tile"), [(2, 1000), (2, 5), (4, 16)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, tile):
    values = generate_clustered_fingerprints(500)
    conf_overrides = {
        simhash.FINGERPRINTS_PER_TILE.key: tile,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with overridden(spark, conf_overrides):
        fingerprints_df = table(
            spark, [(value,) for value in values], fingerprint=pa.int64()
        )
        actual = to_multiset(simhash.find_similar_pairs(fingerprints_df, radius))
    assert actual == to_multiset(
        pair for pair in combinations(values, 2) if distance(*pair) <= radius
    )


def test_groups_match_connected_components(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "Two Words", "two\twords", "a b c d"]
    for _ in range(3):
        words = generate_prose(rng, 900).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints, labels = list(map(fingerprint_by_hand, texts)), list(
        range(len(texts))
    )
    for _ in texts:
        labels = [
            min(n for n, b in zip(labels, fingerprints) if distance(a, b) <= 2)
            for a in fingerprints
        ]
    assert any(
        distance(value, fingerprints[label]) > 2
        for value, label in zip(fingerprints, labels)
    )

    groups_df = simhash.group_near_duplicates(numbered(spark, texts))
    result_df = groups_df.selectExpr(
        "doc_id", "hex(fingerprint)", "component_id", "representative"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, f"{fingerprints[n]:X}", label, label == n) for n, label in enumerate(labels)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    retained_rows = [
        (3, "same text"),
        (3, "same id but another text"),
        (None, "nameless"),
        (1, None),
    ]
    duplicate_rows = [
        (3, "same text"),
        (None, "same text"),
        (4, "SAME text"),
        (None, "nameless"),
        (2, ""),
    ]
    assert to_multiset(
        simhash.remove_near_duplicates(
            make_documents_df(spark, duplicate_rows + retained_rows)
        )
    ) == to_multiset(make_documents_df(spark, retained_rows))


def test_empty_input_returns_no_rows(spark):
    assert simhash.remove_near_duplicates(numbered(spark, [])).isEmpty()
