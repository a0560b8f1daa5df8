"""Score toxicity by comparing how well text compresses with toxic and non-toxic dictionaries.

Two zstandard dictionaries are trained, and each document is compressed one window at a time. A
window's margin is the number of bytes the toxic dictionary saves over the non-toxic one. Labels are
per document, but most of a toxic document is non-toxic, so the toxic dictionary is trained only on
discriminative windows. Windows are word-sized so that the surrounding text does not dilute a few
toxic words. Substring matching also covers unseen inflections and compounds. Scoring requires no
shuffle.

Abuse can also consist of individually harmless words, so overlapping phrases (word n-grams) are
used as windows too, with their own dictionary pair and weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.llm.blocks import (
    sizes_to_offsets,
    expand_ranges,
    split_normalized_words,
    map_texts,
    text_bytes,
)
from threadtrace.sources.workspace import materialize, scratch

# Longer words, e.g. in scripts without spaces, are split into windows with 50% overlap.
WINDOW_BYTES = 24
# Maximum words per phrase (the minimum is two). Longer phrases are covered by overlapping n-grams.
PHRASE_WORDS = 3
# (Maximum compressed size with the toxic dictionary, minimum margin) pairs, in bytes. The number
# of a document's windows that meet each pair is a feature, weighted during calibration.
THRESHOLDS = tuple(product((3, 4, 6), (1, 2, 3, 4, 6)))

_BLOCK_BYTES = 8 << 20
# zstandard does not look for matches in the last bytes of its input, nor in very short input.
_FILLER = bytes(24)
_FRAGMENT_BYTES = (6, 8)
# Pads a short window to one fragment, which is also long enough to match. Never occurs in a word.
_PADDING = b"#$%"
_MIN_LIFT = 8
_MAX_P_VALUE = 1e-3
_MAX_FALSE_DISCOVERIES = 0.5
_NUM_FOLDS = 3
_WINDOWS_PER_SAMPLE = 64
_SAMPLE_END = bytes(range(1, 9))


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def compare(self, windows: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's toxic-dictionary cost and its margin (0 if the cost is too high)."""
        costs = _compressed_sizes(self.toxic, windows)
        candidates = np.flatnonzero(costs <= max(THRESHOLDS)[0])
        margins = np.zeros_like(costs)
        nontoxic_costs = _compressed_sizes(
            self.ordinary, [windows[i] for i in candidates]
        )
        margins[candidates] = nontoxic_costs - costs[candidates]
        return costs, margins


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, and ``weights`` that map document features to toxicity log odds."""

    dictionaries: Dictionaries
    phrase_dictionaries: Dictionaries
    weights: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 2000,
    bytes_per_class: int = 8 << 20,
    dictionary_bytes: int = 64 << 10,
) -> ToxicityModel:
    """Train the dictionaries and calibrate scores on a bounded sample of labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic`` (1 or 0). Whole documents are sampled by hash
    from each class, up to ``documents_per_class`` and ``bytes_per_class``. Documents that take a
    quarter of the byte limit or more are excluded. Calibration uses only margins from dictionaries
    trained without the document or its near-duplicates, and corrects for the true class priors.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. If the
    labels cover fewer than two classes, all documents get the same score.
    """
    deduped_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch(documents.sparkSession):
        deduped_labels = materialize(deduped_labels)
        class_sizes = dict(deduped_labels.groupBy("toxic").count().collect())
        sample = _draw_sample(
            documents, deduped_labels, documents_per_class, bytes_per_class
        )
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    return fit(sample["text"], is_toxic, class_sizes, dictionary_bytes)


def _draw_sample(
    documents: DataFrame, labels: DataFrame, limit: int, max_bytes: int
) -> pa.Table:
    hashed = labels.withColumn("draw", F.xxhash64("doc_id")).orderBy("draw")
    candidates = (
        hashed.filter("toxic")
        .limit(limit)
        .union(hashed.filter("NOT toxic").limit(limit))
    )
    texts = materialize(
        documents.select("doc_id", text_bytes()).join(F.broadcast(candidates), "doc_id")
    )
    running_bytes = (
        "sum(sum(length(text) + 1)) OVER (PARTITION BY toxic ORDER BY draw) AS so_far"
    )
    within_budget = (
        texts.filter(F.length("text") < max_bytes // 4)
        .groupBy("toxic", "draw")
        .agg(F.expr(running_bytes))
        .filter(F.col("so_far") <= max_bytes)
    )
    sample = texts.join(F.broadcast(within_budget), ["toxic", "draw"], "left_semi")
    return (
        sample.select("toxic", "draw", "text")
        .toArrow()
        .sort_by([("draw", "ascending")])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each (``doc_id``, ``text``) row from 0 to 1; ``predicted`` is 1 if ``score`` >= 0.5.

    ``worst_window`` is the window with the highest positive margin, with ties broken by code point
    order, and ``worst_margin`` is that margin. Both are null for a null or empty text, which gets
    the baseline score. Null and duplicate ids pass through.
    """
    output_schema = "score double, worst_window string, worst_margin int"
    score_fn = partial(_score_block, model=model)
    scored = map_texts(
        documents.select("doc_id", "text"), score_fn, output_schema, _BLOCK_BYTES
    )
    return scored.selectExpr(
        "doc_id",
        "score",
        "int(score >= 0.5) AS predicted",
        "worst_window",
        "worst_margin",
    )


class _Windows(NamedTuple):
    """The ``distinct`` windows in a batch of texts, with (``text``, ``window``) index pairs."""

    distinct: list[bytes]
    text: np.ndarray
    window: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> _Windows:
        words = split_normalized_words(texts)
        encoded = words.values.dictionary_encode()
        vocab_size = len(encoded.dictionary) or 1
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        text, word = np.divmod(
            _distinct(text_ids * vocab_size + encoded.indices.to_numpy()), vocab_size
        )

        padded = pc.binary_join_element_wise(b" ", b" ", encoded.dictionary)
        stride = WINDOW_BYTES // 2
        counts = np.maximum((pc.binary_length(padded).to_numpy() - 1) // stride, 1)
        word_ids, positions = expand_ranges(np.zeros_like(counts), counts)
        distinct = (
            pc.binary_slice(padded, 0, WINDOW_BYTES)
            .take(word_ids)
            .to_numpy(False, True)
        )
        for i in np.flatnonzero(positions):
            start = positions[i] * stride
            distinct[i] = (
                padded[word_ids[i]].as_buffer()[start:][:WINDOW_BYTES].to_pybytes()
            )
        offsets = sizes_to_offsets(counts)
        min_bytes = min(_FRAGMENT_BYTES)
        for short_idx in offsets[:-1][pc.binary_length(padded).to_numpy() < min_bytes]:
            distinct[short_idx] = (distinct[short_idx] + _PADDING)[:min_bytes]
        pair_idx, window = expand_ranges(offsets[word], offsets[word + 1])
        return cls(distinct.tolist(), text[pair_idx], window, len(texts))

    @classmethod
    def of_phrases(cls, texts: pa.Array, dictionary: bytes | None = None) -> _Windows:
        """Extract phrases ``dictionary`` could match across spaces, or repeated ones if omitted."""
        words = split_normalized_words(texts)
        encoded = words.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        joins_next = np.diff(text_ids, append=-1) == 0
        if dictionary is not None:
            joins_next &= _is_boundary_in_dictionary(encoded, dictionary)

        starts, ngram_ids, distinct, pairs = np.arange(len(codes)), codes, [], []
        for last in range(1, PHRASE_WORDS):
            can_extend = joins_next[starts + last - 1]
            starts = starts[can_extend]
            keys = ngram_ids[can_extend].astype(np.int64) << 32 | codes[starts + last]
            if dictionary is None:
                is_repeated = _is_duplicated(keys)
                starts, keys = starts[is_repeated], keys[is_repeated]
            _, first_idx, ngram_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            text, phrase = np.divmod(
                _distinct(text_ids[starts] << 32 | ngram_ids), 1 << 32
            )
            pairs.append((text, len(distinct) + phrase))
            parts = (words.values.take(starts[first_idx] + i) for i in range(last + 1))
            distinct += pc.binary_join_element_wise(b"", *parts, b"", b" ").to_pylist()
        return cls(distinct, *map(np.concatenate, zip(*pairs)), len(texts))

    def texts_holding(self, chosen: np.ndarray) -> np.ndarray:
        """Return each distinct window's document frequency among the ``chosen`` texts."""
        return np.bincount(self.window[chosen[self.text]], minlength=len(self.distinct))

    def suspects(self, dictionaries: Dictionaries) -> tuple[np.ndarray, ...]:
        """Return the text index, window index, cost and margin of pairs with a positive margin."""
        costs, margins = dictionaries.compare(self.distinct)
        is_positive = (margins > 0)[self.window]
        window = self.window[is_positive]
        return self.text[is_positive], window, costs[window], margins[window]

    def evidence(self, matches: tuple[np.ndarray, ...]) -> np.ndarray:
        """Build a feature row per text: intercept, length and window count for each threshold."""
        text, _, costs, margins = matches
        counts = [
            np.bincount(
                text[(costs <= max_cost) & (margins >= min_margin)],
                minlength=self.texts,
            )
            for max_cost, min_margin in THRESHOLDS
        ]
        length = np.bincount(self.text, minlength=self.texts)
        # Random matches increase with length, but being short must not itself signal toxicity.
        return np.column_stack(
            [np.ones(self.texts), np.log1p(length / 100), *np.log1p(counts)]
        )


def _is_boundary_in_dictionary(
    words: pa.DictionaryArray, dictionary: bytes
) -> np.ndarray:
    """Check if ``dictionary`` contains the space after each word plus two bytes on either side."""

    def read_byte_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return data[offsets].astype(np.uint32) << 8 | data[offsets + 1]

    content = np.frombuffer(dictionary, np.uint8)
    spaces = np.flatnonzero(content[2:-2] == ord(" ")) + 2
    boundaries = read_byte_pairs(content, spaces - 2) << 16 | read_byte_pairs(
        content, spaces + 1
    )
    vocab = np.frombuffer(
        b" ".join([b"", *words.dictionary.to_pylist(), b""]), np.uint8
    )
    spaces = np.flatnonzero(vocab == ord(" "))
    codes = words.indices.to_numpy()
    prefixes = read_byte_pairs(vocab, spaces[:-1] + 1)
    suffixes = read_byte_pairs(vocab, spaces[1:] - 2)
    return _is_in(suffixes[codes] << 16 | np.roll(prefixes[codes], -1), boundaries)


def _extract_features(
    texts: pa.Array, word_dicts: Dictionaries, phrase_dicts: Dictionaries
) -> tuple[np.ndarray, ...]:
    """Return the feature matrix, and the text, window and margin of each word or phrase match."""
    words = _Windows.of(texts)
    phrases = _Windows.of_phrases(texts, phrase_dicts.toxic)
    features, all_matches = [], []
    for windows, dictionaries in ((words, word_dicts), (phrases, phrase_dicts)):
        text, window, _, margin = matches = windows.suspects(dictionaries)
        features.append(windows.evidence(matches))
        all_matches.append((text, np.array(windows.distinct, object)[window], margin))
    combined = np.hstack([features[0], features[1][:, -len(THRESHOLDS) :]])
    return combined, *map(np.concatenate, zip(*all_matches))


def _score_block(texts: pa.Array, model: ToxicityModel) -> dict[str, object]:
    features, text, window, margin = _extract_features(
        texts, model.dictionaries, model.phrase_dictionaries
    )
    max_margins = np.zeros(len(texts), np.int32)
    np.maximum.at(max_margins, text, margin)
    worst_windows: list[str | None] = [None] * len(texts)
    for i in np.flatnonzero(margin == max_margins[text]):
        decoded = window[i].rstrip(_PADDING).decode(errors="ignore").strip()
        worst_windows[text[i]] = min(decoded, worst_windows[text[i]] or decoded)
    return {
        "score": _logistic((features * model.weights).sum(axis=1)),
        "worst_window": worst_windows,
        "worst_margin": np.ma.masked_equal(max_margins, 0),
    }


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    class_sizes: dict[bool, int],
    dictionary_bytes: int,
) -> ToxicityModel:
    """Fit a model to a sample, given the full dataset's document counts in ``class_sizes``."""
    is_first = _first_occurrence_mask(texts)
    texts, is_toxic = texts.filter(is_first), is_toxic[is_first]
    windows = _Windows.of(texts)
    phrases = _Windows.of_phrases(texts)
    fragments = _extract_fragments(windows.distinct)

    def train(chosen: np.ndarray) -> tuple[Dictionaries, Dictionaries]:
        masks = is_toxic & chosen, ~is_toxic & chosen
        word_dicts, toxic_words = _train_word_dictionaries(
            windows, fragments, *masks, dictionary_bytes
        )
        return word_dicts, _train_phrase_dictionaries(
            texts, phrases, toxic_words, *masks, dictionary_bytes
        )

    fold_ids = np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) % _NUM_FOLDS
    features = np.empty((len(is_toxic), 2 + 2 * len(THRESHOLDS)))
    for held_out in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        features[held_out], *_ = _extract_features(
            texts.filter(held_out), *train(~held_out)
        )

    weights = np.zeros(features.shape[1])
    if is_toxic.any() and not is_toxic.all():
        weights = _calibrate(features, is_toxic)
        weights[0] -= np.log(is_toxic.sum() / (~is_toxic).sum())
    weights[0] += np.log(
        (class_sizes.get(True, 0) + 0.5) / (class_sizes.get(False, 0) + 1)
    )
    return ToxicityModel(*train(np.ones_like(is_toxic)), weights)


def _first_occurrence_mask(texts: pa.Array) -> np.ndarray:
    """Return False for near-duplicates of earlier texts, whose rare words would look significant.

    Uses MinHash: near-duplicates are likely to share the minimum hash of their word trigrams.
    """
    words = split_normalized_words(texts)
    codes = words.values.dictionary_encode().indices.to_numpy()
    is_first = np.ones(len(texts), bool)
    for factors in np.random.default_rng(0).integers(1 << 63, size=(3, 3)):
        hashes = sum(
            np.roll(codes, -shift) * factor for shift, factor in enumerate(factors)
        )
        min_hashes = [
            hashes[start : end - 2].min() if end - start > 2 else i
            for i, (start, end) in enumerate(pairwise(words.bounds))
        ]
        is_first &= np.isin(
            np.arange(len(texts)), np.unique(min_hashes, return_index=True)[1]
        )
    return is_first


def _extract_fragments(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and fragment id of each fragment (byte n-gram) in ``windows``."""
    data = np.frombuffer(b"".join(windows) + bytes(8), np.uint8)
    byte_ngrams = np.lib.stride_tricks.sliding_window_view(data, 8)
    bounds = sizes_to_offsets([len(window) for window in windows])
    window_ids, values = [], []
    for size in _FRAGMENT_BYTES:
        ids, start = expand_ranges(
            bounds[:-1], np.maximum(bounds[1:] - size + 1, bounds[:-1])
        )
        window_ids.append(ids.astype(np.int32))
        values.append(
            byte_ngrams[start].view("<u8").ravel() << np.uint64(64 - 8 * size)
        )
    encoded = pa.array(np.concatenate(values)).dictionary_encode()
    return np.concatenate(window_ids), encoded.indices.to_numpy()


def _train_word_dictionaries(
    windows: _Windows,
    fragments: tuple[np.ndarray, np.ndarray],
    is_toxic: np.ndarray,
    is_nontoxic: np.ndarray,
    size: int,
) -> tuple[Dictionaries, set[bytes]]:
    """Train word dictionaries on the masked texts and return them with the discriminative words.

    A window is discriminative if one of its fragments is several times as frequent in toxic texts,
    and the difference is statistically significant. The non-toxic dictionary cannot hold every
    window, so it prioritizes those that the toxic dictionary also compresses well, since they would
    cause false positives.
    """
    toxic_freq = windows.texts_holding(is_toxic)
    nontoxic_freq = windows.texts_holding(is_nontoxic)
    window_ids, fragment_ids = fragments
    is_significant = _is_overrepresented(
        np.bincount(fragment_ids, toxic_freq[window_ids]),
        np.bincount(fragment_ids, nontoxic_freq[window_ids]),
        share=(toxic_freq.sum() + 1) / (toxic_freq.sum() + nontoxic_freq.sum() + 2),
    )
    is_discriminative = (
        np.bincount(window_ids[is_significant[fragment_ids]], minlength=len(toxic_freq))
        > 0
    )
    is_discriminative &= (
        toxic_freq * nontoxic_freq.sum() > _MIN_LIFT * nontoxic_freq * toxic_freq.sum()
    )
    toxic_dict = _train_dictionary(
        windows.distinct, toxic_freq * is_discriminative, size
    )
    nontoxic_dict = _train_nontoxic_dictionary(
        windows.distinct, nontoxic_freq, toxic_dict, size
    )
    words = {
        windows.distinct[i].rstrip(_PADDING).strip()
        for i in np.flatnonzero(is_discriminative)
    }
    return Dictionaries(toxic_dict, nontoxic_dict), words


def _train_phrase_dictionaries(
    texts: pa.Array,
    phrases: _Windows,
    toxic_words: set[bytes],
    is_toxic: np.ndarray,
    is_nontoxic: np.ndarray,
    size: int,
) -> Dictionaries:
    """Train dictionaries for discriminative phrases that contain none of the ``toxic_words``."""
    toxic_freq = phrases.texts_holding(is_toxic)
    nontoxic_freq = phrases.texts_holding(is_nontoxic)
    share = (toxic_freq.sum() + 1) / (toxic_freq.sum() + nontoxic_freq.sum() + 2)
    for i in np.flatnonzero(toxic_freq):
        if not toxic_words.isdisjoint(phrases.distinct[i].split()):
            toxic_freq[i] = 0
    is_discriminative = _is_overrepresented(toxic_freq, nontoxic_freq, share)
    toxic_dict = _train_dictionary(
        phrases.distinct, toxic_freq * is_discriminative, size
    )
    negatives = _Windows.of_phrases(texts.filter(is_nontoxic), toxic_dict)
    counts = np.bincount(negatives.window)
    return Dictionaries(
        toxic_dict,
        _train_nontoxic_dictionary(negatives.distinct, counts, toxic_dict, size),
    )


def _train_nontoxic_dictionary(
    windows: list[bytes], nontoxic_freq: np.ndarray, toxic_dict: bytes, size: int
) -> bytes:
    observed = np.flatnonzero(nontoxic_freq)
    nontoxic_windows = [windows[i] for i in observed]
    costs = _compressed_sizes(toxic_dict, nontoxic_windows)
    return _train_dictionary(
        nontoxic_windows, nontoxic_freq[observed] * 8.0**-costs, size
    )


def _is_overrepresented(
    toxic_freq: np.ndarray, nontoxic_freq: np.ndarray, share: float
) -> np.ndarray:
    """Test whether toxic counts far exceed their expected ``share``, using the Chernoff bound."""
    total = np.maximum(toxic_freq + nontoxic_freq, 1)
    neg_log_p = sum(
        count * np.log(np.maximum(count, 1) / (total * expected))
        for count, expected in ((toxic_freq, share), (nontoxic_freq, 1 - share))
    )
    has_min_lift = toxic_freq * (1 - share) > _MIN_LIFT * nontoxic_freq * share
    # Benjamini-Hochberg correction, counting only fragments frequent enough to reach significance.
    num_tests = np.count_nonzero(total * np.log(share) < np.log(_MAX_P_VALUE))
    p_values = np.sort(np.exp(-neg_log_p[has_min_lift]))
    passing = p_values[
        p_values * num_tests <= _MAX_FALSE_DISCOVERIES * np.arange(1, len(p_values) + 1)
    ]
    return has_min_lift & (
        np.exp(-neg_log_p) <= min(passing.max(initial=0), _MAX_P_VALUE)
    )


def _train_dictionary(windows: list[bytes], priority: np.ndarray, size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes on the top windows with positive priority."""
    ranked = np.argsort(-priority, kind="stable")[: np.count_nonzero(priority)]
    cutoff = np.searchsorted(np.cumsum([len(windows[i]) for i in ranked]), size // 2)
    selected = [windows[i] for i in ranked[:cutoff][::-1]]
    samples = [b"".join(batch) for batch in batched(selected, _WINDOWS_PER_SAMPLE)]
    if not samples:
        return b""
    # The trainer needs several samples and keeps repeated content, but ignores their last bytes.
    samples = [sample + _SAMPLE_END for sample in samples] * 8
    trained = zstandard.train_dictionary(
        size, samples, k=1024, d=6, split_point=1.0, dict_id=1
    )
    return trained.as_bytes()


def _compressed_sizes(dictionary: bytes, windows: Sequence[bytes]) -> np.ndarray:
    """Return the number of bytes each window adds to a compressed frame."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=6,
        min_match=4,
        write_content_size=False,
    )
    # Use only the raw content. With separate entropy tables, two dictionaries would differ by a
    # byte or two on windows that neither contains.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=params
    ).compress
    sizes = np.array(
        [len(compress(window + _FILLER)) for window in chain([b""], windows)]
    )
    return sizes[1:] - sizes[0]


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a small ridge penalty using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([0.01] + [0.3] * (features.shape[1] - 1))
    for _ in range(200):
        scores = _logistic(features @ weights)
        hessian = (features.T * (scores * (1 - scores))) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - scores) - ridge @ weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return weights
    raise ArithmeticError("The calibration of toxicity scores did not converge")


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=-1) != 0]


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return _is_in(values, _distinct(ordered[1:][ordered[1:] == ordered[:-1]]))


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
