"""Encode texts as n-grams of exact, collision-free token ids.

N-gram arrays store tokens in reverse order: ``ngrams[0]`` holds the last tokens, ``ngrams[1]`` the
preceding ones, and so on. Shorter n-grams are padded with 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.llm.blocks import sizes_to_offsets, split_words, iter_text_blocks

# A word's shape is a bitmask of the character classes it contains, with one bit for anything else.
_CHARACTER_CLASSES = (
    *(
        chars.encode()
        for chars in (ascii_lowercase, ascii_uppercase, digits, ".,;:", "!?", "'\"()-")
    ),
    bytes(range(128, 256)),
)
_SHAPE_BIT = np.array(
    [
        next(
            (1 << n for n, chars in enumerate(_CHARACTER_CLASSES) if byte in chars), 128
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Token id 0 is reserved for padding, so n-grams of different orders are never equal.
START, END, STUTTER, FIRST_SHAPE = 1, 2, 3, 4
FIRST_WORD_TOKEN = FIRST_SHAPE + 256


@dataclass(frozen=True)
class Vocabulary:
    """Maps known words to unique token ids and out-of-vocabulary words to word shape tokens.

    Shapes keep an unknown name, ``BUY!!`` and ``|`` distinct. A word that repeats the previous word
    is also treated as unknown and encoded as ``STUTTER``; otherwise a frequent word repeated a
    thousand times would score as fluent text.

    Only the common ``words`` are held in memory. The other ``rare_count`` known words are stored in
    a lookup table, which ``with_rare_words`` joins to the texts that contain them.
    """

    words: pa.Array
    rare_count: int = 0

    @property
    def first_rare(self) -> int:
        return FIRST_WORD_TOKEN + len(self.words)

    @property
    def size(self) -> int:
        """The number of tokens that can be predicted."""
        return self.first_rare + self.rare_count - END

    @property
    def bits(self) -> int:
        return (self.first_rare + self.rare_count - 1).bit_length()

    def tokens_of(
        self, distinct_words: pa.Array, rare_words: pa.Array | None = None
    ) -> np.ndarray:
        """Return the token id of each word in ``distinct_words``."""
        tokens = FIRST_SHAPE + _word_shapes(distinct_words)
        lookups = [(self.words, np.arange(FIRST_WORD_TOKEN, self.first_rare))]
        if rare_words is not None:
            lookups.append(
                (rare_words.field("word"), rare_words.field("token").to_numpy())
            )
        for words, token_ids in lookups:
            indices = pc.index_in(words, distinct_words).fill_null(-1).to_numpy()
            tokens[indices[indices >= 0]] = token_ids[indices >= 0]
        return tokens

    def encode_block(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``encode`` to a block of rows produced by ``with_rare_words``."""
        return self.encode(
            block["text"], block["rare"].flatten() if self.rare_count else None
        )

    def encode(
        self, texts: pa.Array, rare_words: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all tokens, with each text wrapped in ``START`` and ``END``, and text offsets."""
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        token_lookup = self.tokens_of(encoded.dictionary, rare_words)
        indices = encoded.indices.to_numpy()
        is_repeat = np.diff(indices, prepend=-1, append=-1) == 0
        is_repeat[words.bounds] = False
        tokens = np.where(is_repeat[:-1], STUTTER, token_lookup[indices])
        boundaries = np.repeat(words.bounds, 2)[1:-1]
        delimited_tokens = np.insert(
            tokens, boundaries, np.tile([START, END], len(texts))
        )
        return delimited_tokens, words.bounds + 2 * np.arange(len(words.bounds))


def with_rare_words(
    texts: DataFrame, vocabulary: Vocabulary, rare_words: DataFrame
) -> DataFrame:
    """Add a ``rare`` column listing the (``word``, ``token``) of each UTF-8 ``text``'s rare words.

    The join shuffles the texts, so it is skipped if all known words are common.
    """
    if not vocabulary.rare_count:
        return texts
    # Hash collisions on the join key are harmless: rows share a list, and extra words are ignored.
    keyed_texts = texts.withColumn("key", F.xxhash64(*texts.columns))
    rare_words_by_key = (
        keyed_texts.mapInArrow(
            partial(_extract_uncommon_words, vocabulary=vocabulary),
            "key long, word binary",
        )
        .join(rare_words, "word")
        .groupBy("key")
        .agg(F.collect_set(F.struct("word", "token")).alias("rare"))
    )
    return keyed_texts.join(rare_words_by_key, "key", "left").drop("key")


def _extract_uncommon_words(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        encoded = words.values.dictionary_encode()
        is_uncommon = is_unknown(vocabulary.tokens_of(encoded.dictionary))
        keys = np.repeat(block["key"].to_numpy(), np.diff(words.bounds))
        pairs = pa.table({"key": keys, "word": words.values})
        pairs = pairs.filter(is_uncommon[encoded.indices.to_numpy()])
        yield from pairs.group_by(["key", "word"], use_threads=False).aggregate(
            []
        ).to_batches()


def extract_ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram that ends at each token, padded with ``START``."""
    ngrams = np.empty((order, len(tokens)), np.int64)
    ngrams[0] = tokens
    for current, lagged in zip(ngrams, ngrams[1:]):
        lagged[1:] = current[:-1]
        lagged[offsets[:-1]] = START
    return ngrams


def to_sort_keys(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Pack n-grams of ``bits``-bit tokens into integer sort keys, comparable only within a call."""
    keys, used_bits = ngrams[0], bits
    for tokens in ngrams[1:]:
        if used_bits + bits > 63:
            distinct_keys, keys = np.unique(keys, return_inverse=True)
            used_bits = len(distinct_keys).bit_length()
        keys = keys << bits | tokens
        used_bits = used_bits + bits
    return keys


def sort_by_tokens(table: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Return the table sorted by the tokens in its first ``length`` columns."""
    return table.take(np.argsort(to_sort_keys(table[:length], bits)), axis=1)


@dataclass(frozen=True)
class SuffixWeightTrie:
    """A trie of weighted n-grams, keyed by their tokens from last to first.

    Each depth has sorted ``nodes``, which pack a parent index and a token, and their ``weights``.
    A unigram's weight is stored in its child for token 0, which longer n-grams never visit.
    """

    bits: int
    nodes: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def of(cls, table: np.ndarray, bits: int) -> SuffixWeightTrie:
        """Build a trie from distinct n-grams: two or more token columns, then a weight column."""
        rows = np.argsort(to_sort_keys(table[:-1], bits))
        trie, node_indices = cls(bits, [], []), 0
        for depth, tokens in enumerate(table[:-1], 1):
            keys = node_indices << bits | tokens[rows]
            is_new = np.diff(keys, prepend=-1) != 0
            node_indices = is_new.cumsum() - 1
            # Append a sentinel so that binary search results are always in bounds.
            trie.nodes.append(np.append(keys[is_new], np.iinfo(np.int64).max))
            trie.weights.append(np.zeros(len(trie.nodes[-1]), np.int32))
            if depth > 1:
                is_terminal = (table[depth, rows] == 0) | (depth == len(table) - 1)
                trie.weights[-1][node_indices[is_terminal]] = table[
                    -1, rows[is_terminal]
                ]
                rows = rows[~is_terminal]
                node_indices = node_indices[~is_terminal]
        return trie

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of suffix weights and the matched depth for each n-gram."""
        sums = np.zeros(ngrams.shape[1], np.int64)
        depths = np.zeros(ngrams.shape[1], np.int16)
        rows, node_indices = np.arange(ngrams.shape[1]), 0
        for depth, (tokens, nodes, weights) in enumerate(
            zip(ngrams, self.nodes, self.weights), 1
        ):
            keys = node_indices << self.bits | tokens[rows]
            node_indices = np.searchsorted(nodes, keys)
            matched = np.flatnonzero(nodes[node_indices] == keys)
            rows = rows[matched]
            node_indices = node_indices[matched]
            sums[rows] += weights[node_indices]
            depths[rows] = depth
        return sums, depths


def is_unknown(tokens: np.ndarray) -> np.ndarray:
    return (tokens >= STUTTER) & (tokens < FIRST_WORD_TOKEN)


def _word_shapes(words: pa.Array) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), b""
    )[0]
    bits = _SHAPE_BIT[np.frombuffer(concatenated.as_py(), np.uint8)]
    starts = sizes_to_offsets(pc.binary_length(words).to_numpy())[:-1]
    return np.bitwise_or.reduceat(bits, starts).astype(np.int64)
