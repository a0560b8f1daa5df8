"""Test the reports and the pipeline on the sample corpus against pure Python references."""

import hashlib
import re
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    folded_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_sequence_fills, needs_vocabulary
from tests.llm.test_quality_rules import METRIC_COLUMNS, reference_metrics
from threadtrace.llm import queries
from threadtrace.llm.simhash import compute_simhash
from threadtrace.llm.tables import read_corpus_table
from threadtrace.llm.tokens import TOKEN_DTYPE, default_tokenizer_file
from threadtrace.sources.workspace import materialize


@pytest.fixture(scope="module")
def column(sample_case):
    """Return a function that reads one column of a sample table into a dict keyed by ID."""

    def read_column(table_name: str, column_name: str) -> dict:
        arrow_table = pq.read_table(Path(sample_case, f"{table_name}.parquet"))
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ten_word_windows(text: str) -> list[tuple]:
    words = folded_words(text)
    return list(zip(*(words[n:] for n in range(10))))


def test_license_report(spark, sample_case, column):
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    actual = collect_by_id(queries.license_report(spark, sample_case))
    for doc_id, text in column("documents", "text").items():
        words, row = folded_words(text), actual[doc_id]
        ngrams = {
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        }
        matches = {pos: labels[ngram] for pos, ngram in ngrams if ngram in labels}
        assert list(row.values())[1:6] == [
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(row["labels"].split(","))
        assert row["score"] == bool(row["labels"])


def test_contamination_report(spark, sample_case, column):
    windows_by_item = {
        n: set(ten_word_windows(text))
        for n, text in column("benchmark", "text").items()
    }
    benchmark_windows = set().union(*windows_by_item.values())
    actual = collect_by_id(queries.contamination_report(spark, sample_case))
    for doc_id, text in column("documents", "text").items():
        matches = {
            pos: window
            for pos, window in enumerate(ten_word_windows(text))
            if window in benchmark_windows
        }
        matched_positions = {pos + n for pos in matches for n in range(10)}
        item_ids = sorted(
            str(n)
            for n, windows in windows_by_item.items()
            if not windows.isdisjoint(matches.values())
        )
        expected = [
            len(folded_words(text)),
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(matched_positions),
        ]
        assert list(actual[doc_id].values())[1:6] == expected
    assert any(row["contaminated"] for row in actual.values())


def test_packing_report(spark, sample_case, column):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text in column("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], TOKEN_DTYPE
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual = collect_rows(queries.packing_report(spark, sample_case))
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    sequence_lengths = validate_sequence_fills((*row[5:], row[3]) for row in actual)
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )


def test_language_report(spark, sample_case, column):
    actual = collect_by_id(queries.language_report(spark, sample_case))
    languages = column("documents", "lang")
    held_out = {n for n in languages if zlib.crc32(b"%d" % n) % 4 == 2}
    assert held_out == {n for n, row in actual.items() if row["held_out"]}
    assert np.mean([actual[n]["lang_pred"] == languages[n] for n in held_out]) > 0.97


def test_secret_report(spark, sample_case, column):
    rules = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    actual = collect_by_id(queries.secret_report(spark, sample_case))
    for doc_id, text in column("documents", "text").items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match.groups()[-1]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        assert list(actual[doc_id].values())[1:6] == [
            *counts,
            sha256(serialized),
            serialized,
        ]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    rows = [
        (1, '😀 Token = "0123456789abcdef" passwd=short ftp://me:madeup12@host'),
        (2, None),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.secret_report(spark, str(tmp_path)))
    base_spans = "assign:2:27,hex:11:27"
    assert list(actual[1].values())[1:6] == [
        1,
        0,
        1,
        sha256(base_spans),
        f"{base_spans},url_password:51:59",
    ]
    assert actual[1]["live_spans"] == "assign:11:27,hex:11:27,url_password:51:59"
    assert list(actual[2].values())[1:6] == [0, 0, 0, sha256(""), ""]


def test_archive_report(spark, sample_case, column):
    payloads = {n: html.encode() for n, html in column("pages", "html").items()}
    assert to_multiset(queries.archive_report(spark, sample_case)) == to_multiset(
        (n, len(data), hashlib.sha1(data).hexdigest(), "response", None)
        for n, data in payloads.items()
    )


def test_near_duplicate_report(spark, sample_case, column):
    fingerprints = {
        n: compute_simhash(text.encode())
        for n, text in column("documents", "text").items()
    }
    neighbors = {
        a: [
            b
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ]
        for a in fingerprints
    }
    labels = {n: n for n in fingerprints}
    while (
        next_labels := {a: min(labels[b] for b in neighbors[a]) for a in fingerprints}
    ) != labels:
        labels = next_labels
    expected = [(n, f"{fingerprints[n]:016x}", labels[n]) for n in fingerprints]
    assert to_multiset(
        queries.near_duplicate_report(spark, sample_case)
    ) == to_multiset(expected)


def test_toxicity_report(spark, sample_case, column):
    actual = collect_by_id(queries.toxicity_report(spark, sample_case))
    labels = column("labels", "toxic")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in actual.items()
    )
    held_out = [
        (label, actual[n]["score"])
        for n, label in labels.items()
        if actual[n]["held_out"]
    ]
    positive_scores, negative_scores = (
        np.array([score for label, score in held_out if label == target])
        for target in (1, 0)
    )
    assert (
        np.mean(positive_scores[:, None] > negative_scores) > 0.85
        and np.mean(negative_scores >= 0.5) < 0.03
    )


def test_quality_rule_report(spark, sample_case, column):
    actual = collect_by_id(queries.quality_rule_report(spark, sample_case))
    for doc_id, text in column("documents", "text").items():
        assert tuple(
            actual[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text)
    eval_labels = {
        n: label
        for n, label in column("labels", "quality").items()
        if not actual[n]["base_failed"]
    }
    assert (
        np.mean([actual[n]["kept"] == label for n, label in eval_labels.items()]) > 0.98
    )


def test_pipeline_applies_every_stage(spark, sample_case, column, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, corpus_dir):
            docs_df = (
                docs_df
                if stage_inputs
                else materialize(with_conflicting_columns(docs_df))
            )
            stage_inputs.append(collect_by_id(docs_df))
            return stage(session, docs_df, corpus_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = (
        corpus_pipeline.run(spark, sample_case).orderBy("doc_id", "piece").collect()
    )
    raw, filtered, deduplicated, decontaminated, redacted = stage_inputs
    columns = with_conflicting_columns(
        read_corpus_table(spark, sample_case, "documents")
    ).columns
    assert all(list(row) == columns for rows in stage_inputs for row in rows.values())

    quality = column("labels", "quality")
    assert np.mean([n in filtered for n in quality if quality[n]]) > 0.99
    assert np.mean([n in filtered for n in quality if not quality[n]]) < 0.15

    fingerprints = {
        n: compute_simhash(row["text"].encode()) for n, row in deduplicated.items()
    }
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for a in fingerprints
        for b in fingerprints
        if a < b
    )
    assert 0.8 * len(filtered) < len(deduplicated) < len(filtered)

    benchmark_windows = {
        w
        for text in column("benchmark", "text").values()
        for w in ten_word_windows(text)
    }
    assert decontaminated == {
        n: raw[n]
        for n in deduplicated
        if benchmark_windows.isdisjoint(ten_word_windows(raw[n]["text"]))
    }

    find_secret = re.compile("AKIA[A-Z0-9]{14}|[0-9a-f]{16}").search
    assert (
        {n for n in decontaminated if decontaminated[n] != redacted[n]}
        >= {n for n in decontaminated if find_secret(decontaminated[n]["text"])}
        > set()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())

    ids = np.frombuffer(b"".join(piece.ids for piece in packed), TOKEN_DTYPE).tolist()
    decoded = Tokenizer.from_file(default_tokenizer_file()).decode(ids)
    assert decoded == "".join(redacted[n]["text"] + "!" for n in sorted(redacted))


@needs_vocabulary
@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, empty):
    # All of these texts are synthetic, including the password.
    retained_texts = {
        None: "nameless",
        1: "twice",
        2: "key password=madeup123456",
        3: generate_prose(Random(0), 60_000),
    }
    dropped_rows = [
        (1, "twice"),
        (4, "TWICE"),
        (5, None),
        (6, ""),
        (7, "the Answer is 42"),
    ]
    tables = {
        "documents": make_documents_df(spark, [*retained_texts.items(), *dropped_rows]),
        "labels": table(
            spark, [(None, 1), (1, None), (6, 0)], doc_id=pa.int64(), quality=pa.int32()
        ),
        "benchmark": table(
            spark,
            [(None, "answer is"), (1, None)],
            item_id=pa.int64(),
            text=pa.string(),
        ),
    }
    for name, df in tables.items():
        df.filter(F.lit(not empty)).write.parquet(str(tmp_path / f"{name}.parquet"))

    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    expected = {} if empty else retained_texts | {2: "key password=[REDACTED]"}
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected
