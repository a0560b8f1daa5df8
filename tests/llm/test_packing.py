import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, numbered, generate_prose, table
from threadtrace.llm import tokens
from threadtrace.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from threadtrace.llm.tokens import (
    TOKEN_DTYPE,
    default_tokenizer_file,
    tokenize_into_pieces,
)

needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabularies",
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def validate_sequence_fills(placements) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def make_pieces_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int64())


@given(st.lists(st.integers(1, 20), max_size=150))
def test_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            slots.first_sequence + sequence_index,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_best_fit(Counter(lengths), 20)
        for rank in range(slots.end_rank - slots.first_rank)
        for sequence_index, slot_index in [divmod(rank, slots.per_sequence)]
    ]
    assert validate_sequence_fills(placements) == reference_best_fit(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    rng = Random(0)
    assert (
        len(plan_best_fit({n: rng.randrange(10**12) for n in range(1, 2049)}, 2048))
        < 20_000
    )


def test_assigns_unique_slot_to_each_piece(spark, either_tuning):
    rng = Random(0)
    rows = [(n, 0, 7 if n % 2 else rng.randint(1, 32)) for n in range(400)]
    rows += [(None, None, 5), (1, 0, 7)] * 3
    pieces = make_pieces_df(spark, rows).selectExpr(
        "*", "1 AS rank", "2 AS salt", "3 AS row"
    )
    packed_df = pack_pieces(pieces.selectExpr("*", "'stale' AS offset"), 32)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(pieces)
    fills = validate_sequence_fills(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert fills == reference_best_fit([length for *_, length in rows], 32)
    assert to_multiset(pack_pieces(pieces.repartition(3), 32)) == to_multiset(packed_df)


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_pieces_df(spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]), 8
        )


@needs_vocabulary
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    rng = Random(0)
    tokenizer_file = str(Path(default_tokenizer_file()).with_name(name))
    fragments = [
        *" \n\t\u00a0\u3000\x1c\x85'sé7.,ж😀",
        " ",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [generate_prose(rng, 9000, "east"), *EDGE_CASE_TEXTS]
    tokens_by_doc = defaultdict(list)
    pieces = tokenize_into_pieces(numbered(spark, texts), tokenizer_file, capacity=16)
    for doc_id, piece, start, length, ids in sorted(collect_rows(pieces)):
        assert start == len(tokens_by_doc[doc_id]) and 4 * length == len(ids)
        assert length == 16 if piece else 1 <= length <= 16
        tokens_by_doc[doc_id] += np.frombuffer(ids, TOKEN_DTYPE).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_index, text in enumerate(texts):
        assert tokens_by_doc[doc_index] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


@needs_vocabulary
def test_assemble_sequences_concatenates_pieces(spark):
    texts = [generate_prose(Random(n), n) for n in range(20)]
    packed_df = pack_pieces(
        tokenize_into_pieces(numbered(spark, texts), default_tokenizer_file(), 24), 24
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


@needs_vocabulary
def test_empty_input(spark):
    assert pack_pieces(
        tokenize_into_pieces(numbered(spark, []), default_tokenizer_file())
    ).isEmpty()
