"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from threadtrace.llm.blocks import (
    sizes_to_offsets,
    expand_ranges,
    split_by_size,
    iter_text_blocks,
    text_bytes,
)

TOKEN_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 4 << 20
_REMEMBERED_WORDS = 600_000
# The tokenizer is fastest when its working set fits in the CPU cache.
_BYTES_PER_CALL = 1 << 10


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) into rows of ``piece``, ``start``, ``length``, ``ids``.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only
    documents longer than ``capacity`` are split: the first piece may be shorter, and the rest are
    full. ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian
    32-bit integers. Every row is tokenized regardless of its id. The tokenizer definition is
    broadcast, so executors do not need access to the file.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or _select_encoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(block["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            yield _split_into_pieces(
                block["doc_id"],
                ids_with_eos,
                offsets + np.arange(len(offsets)),
                capacity,
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_bytes()).mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    row, piece = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": _to_binary_array(ids, sizes_to_offsets(end - start)),
        }
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _select_encoder(tokenizer_json: str) -> _TextEncoder | _WordEncoder:
    """Select the faster word encoder if words tokenize independently, else the text encoder."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    splits_at_words = (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" .,")
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", ())
        )
    )
    return _WordEncoder(tokenizer) if splits_at_words else _TextEncoder(tokenizer)


class _TextEncoder:
    """Passes each full text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        ids = [self.ids_of(text) for text in texts.to_pylist()]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def ids_of(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)


class _WordEncoder:
    """Tokenizes each distinct word once and caches the result, which is several times faster.

    Texts are split only at byte-level pre-tokenizer boundaries, so concatenating the ids of the
    words gives the same result as tokenizing the full text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._plain = _TextEncoder(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        utf8_texts = [
            text.decode(errors="replace").encode() for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        delimiter_offsets = np.flatnonzero(
            (data == ord(" ")) | (data == ord(".")) | (data == ord(","))
        )
        is_boundary[delimiter_offsets] = _is_pretoken_boundary(data, delimiter_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy().astype(TOKEN_DTYPE, copy=False), token_offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, tokenizing any cache misses.

        The cache keeps the words seen first, which tend to be the most frequent.
        """
        cache_indices = np.full(len(words), -1)
        hits = pc.index_in(self._words, words)
        cache_indices[hits.drop_null()] = pc.indices_nonzero(hits.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:_REMEMBERED_WORDS]
        self._ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching words that stay separable when concatenated."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
            0
        ].as_py()
        data = np.frombuffer(joined, np.uint8)
        sizes = pc.binary_length(words).to_numpy()
        word_offsets = sizes_to_offsets(sizes)
        is_batch_start = np.ones(len(word_offsets), bool)
        is_batch_start[1:-1] = ~_is_pretoken_boundary(data, word_offsets[1:-1])
        is_batch_start[
            [batch.start for batch in split_by_size(sizes, _BYTES_PER_CALL)]
        ] = True
        batch_offsets = word_offsets[is_batch_start].tolist()
        id_batches = [
            self._plain.ids_of(joined[start:end])
            for start, end in zip(batch_offsets, batch_offsets[1:])
        ]
        ids = np.concatenate([np.empty(0, TOKEN_DTYPE), *id_batches])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _is_pretoken_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return True at a period or comma after a-z, and at a space after known non-whitespace.

    Only visible ASCII and the characters U+00C0 to U+07FF count as known non-whitespace.
    """
    current, previous, lead_byte = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    after_visible = (previous > ord(" ")) & (previous < 127) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return (current == ord(" ")) & after_visible | is_punctuation & (
        previous >= ord("a")
    ) & (previous <= ord("z"))
