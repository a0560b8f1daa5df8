"""Predict the language of each byte of a document and aggregate to a document-level label.

A small recurrent network reads raw bytes, so it needs no tokenizer and works for any script. Each
text is split into consecutive windows that are processed in batches, as in training; every byte is
labelled, and memory does not depend on the text's length. Prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.llm.blocks import (
    sizes_to_offsets,
    expand_ranges,
    map_texts,
    text_bytes,
)
from threadtrace.llm.recurrent import PADDING, Network, train
from threadtrace.sources.workspace import materialize, scratch

UNDETERMINED = "und"
WINDOW_BYTES = 64

_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"
_WINDOWS_PER_DOCUMENT = 8
_WINDOWS_PER_STEP = 48
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier whose ``network`` has one output class per entry in ``languages``."""

    languages: tuple[str, ...]
    network: Network


def train_language_identifier(
    labelled_df: DataFrame,
    documents_per_language: int = 1000,
    max_documents: int = 50_000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train the network on a bounded sample of (``text``, ``lang``) rows.

    Texts are sampled by hash: up to ``documents_per_language`` distinct texts per language and
    ``max_documents`` in total, with eight evenly spaced windows from each. Training batches sample
    languages uniformly. Rows with a null language or no letters are dropped; if none remain, the
    only language is ``und``.
    """
    with scratch(labelled_df.sparkSession):
        sample = _sample_windows(
            labelled_df, documents_per_language, max_documents, seed
        ).collect()
    languages = tuple(sorted({row["lang"] for row in sample})) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    network = Network.random(units, len(languages), rng)
    if len(languages) > 1:
        examples = sorted(
            (row["lang"], bytes(text)) for row in sample for text in row["windows"]
        )
        _, counts = np.unique(
            [language for language, _ in examples], return_counts=True
        )
        windows = np.hstack(
            [batch for _, batch in _iter_windows([text for _, text in examples])]
        )

        def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            while True:
                labels = rng.integers(len(languages), size=_WINDOWS_PER_STEP)
                yield windows[
                    :, sizes_to_offsets(counts)[labels] + rng.integers(counts[labels])
                ], labels

        train(network, generate_batches(), steps)
    return LanguageIdentifier(languages, network)


def _sample_windows(
    labelled_df: DataFrame, max_per_language: int, max_documents: int, seed: int
) -> DataFrame:
    max_offset_expr = f"greatest(length(text) - {WINDOW_BYTES}, 0L)"
    window_expr = f"substring(text, 1 + int(n * {max_offset_expr} div {_WINDOWS_PER_DOCUMENT}), {WINDOW_BYTES})"
    valid_df = (
        labelled_df.select("text", "lang")
        .filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
        .select("lang", text_bytes())
        .withColumn(
            "draw",
            F.expr(f"shiftrightunsigned(xxhash64({seed}, text), 11) / pow(2, 53)"),
        )
    )
    # Downsample to about twice the target before ranking so a large language is not a hot key.
    language_counts = materialize(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    windows_expr = f"array_distinct(transform(sequence(0, {_WINDOWS_PER_DOCUMENT - 1}), n -> {window_expr}))"
    return (
        valid_df.join(language_counts, "lang")
        .filter(F.col("draw") * F.col("texts") <= 2 * max_per_language + 20)
        .selectExpr("lang", "draw", f"{windows_expr} AS windows")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= max_per_language)
        .orderBy("rank", "lang")
        .limit(max_documents)
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``lang_pred``, ``score`` and ``probabilities`` for each (``doc_id``, ``text``) row.

    Each language's probability is averaged over all bytes, and the score is the highest average;
    ties go to the first language. A text that is null or has no letters is labelled ``und``, with
    score 0 and null probabilities. Null and duplicate ids pass through.
    """
    rows = documents.selectExpr("doc_id", f"{_HAS_LETTER} AS has_letter", "text")
    pooled = map_texts(
        rows, partial(_mean_pool, network=identifier.network), "means array<double>"
    )
    languages = F.lit(list(identifier.languages))
    max_probability = F.array_max("means")
    has_letter = F.col("has_letter")
    return pooled.select(
        "doc_id",
        F.when(has_letter, languages[F.array_position("means", max_probability) - 1])
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(has_letter, F.least(max_probability, F.lit(1.0)))
        .otherwise(0.0)
        .alias("score"),
        F.when(has_letter, F.map_from_arrays(languages, "means")).alias(
            "probabilities"
        ),
    )


def detect_language_spans(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return the ``spans`` of consecutive same-language bytes for each (``doc_id``, ``text``) row.

    A span has a ``lang`` and ``start`` and ``end`` byte offsets. Null or empty texts have no spans.
    """

    def predict_spans(texts: pa.Array) -> dict[str, list]:
        values = texts.to_pylist()
        label_batches = (
            identifier.network.probabilities(windows)
            .argmax(axis=0)
            .T[windows.T != PADDING]
            for _, windows in _iter_windows(values)
        )
        labels = np.concatenate([np.empty(0, np.int64), *label_batches])
        labels_per_text = np.split(
            labels, sizes_to_offsets([len(value) for value in values])[1:-1]
        )
        return {
            "spans": [
                _labels_to_spans(text_labels, identifier.languages)
                for text_labels in labels_per_text
            ]
        }

    schema = "spans array<struct<lang: string, start: long, end: long>>"
    return map_texts(documents.select("doc_id", "text"), predict_spans, schema)


def _labels_to_spans(
    labels: np.ndarray, languages: tuple[str, ...]
) -> list[tuple[str, int, int]]:
    boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1)).tolist()
    return [
        (languages[labels[start]], start, end)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _mean_pool(texts: pa.Array, network: Network) -> dict[str, list]:
    values = texts.to_pylist()
    sums = np.zeros((len(values), len(network.bias)))
    for text_indices, windows in _iter_windows(values):
        np.add.at(
            sums,
            text_indices,
            (network.probabilities(windows) * (windows != PADDING)).sum(axis=1).T,
        )
    return {"means": (sums / [[len(value) or 1] for value in values]).tolist()}


def _iter_windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of padded windows: their text indices and symbols shaped (position, window)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([len(t) for t in texts])
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    all_text_indices, window_indices = expand_ranges(
        np.zeros_like(window_counts), window_counts
    )
    for start in range(0, len(window_indices), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        text_indices = all_text_indices[batch_slice]
        positions = (
            offsets[text_indices]
            + window_indices[batch_slice] * WINDOW_BYTES
            + np.arange(WINDOW_BYTES)[:, None]
        )
        symbols = data.take(positions, mode="clip").astype(np.int64)
        yield text_indices, np.where(
            positions < offsets[text_indices + 1], symbols, PADDING
        )
