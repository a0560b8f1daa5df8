"""Tests for reading delivered CSV files. All test data, including malformed files, is synthetic."""

import bz2
import gzip
import io
import lzma
import os
import zipfile
from datetime import datetime
from random import Random

import pandas as pd
import pytest

from tests.helpers import (
    to_multiset,
    make_delivery,
    make_df,
    write_landing_files,
    collect_rows,
    select,
)
from threadtrace.session import overridden
from threadtrace.settings import CHUNK_BYTES, WHOLE_FILE_BYTES
from threadtrace.sources.deliveries import (
    file_verdicts,
    validate_files,
    get_malformed_files,
    read_deliveries,
    read_records,
)

INSPECTION_COLUMNS = ["file_id", "verdict", "first_bad_record", "record_count"]


def read_by_hand(content: str) -> tuple[tuple, list[tuple]]:
    """Return a file's validation result and records using a character-level reference parser."""
    records, fields, line, state = [], [""], "", "start"
    for character in content.removeprefix("\ufeff") + "\n":
        line += character
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character in "\r\n":
            records += [fields] if line.strip(" \t\r\n") else []
            fields, line, state = [""], "", "start"
        else:
            fields[-1] += character
            state = "plain"
    for row_num, record in enumerate(records, 1):
        if len(record) > 2:
            return ("extra_fields", row_num, None), []
    if state == "quoted":
        return ("unclosed_quote", len(records) + 1, None), []
    padded = [(n, r[0] or None, [*r, ""][1] or None) for n, r in enumerate(records, 1)]
    return ("accepted" if records else "empty", None, len(records)), padded


def random_files(count: int, max_tokens: int) -> list[str]:
    rng = Random(max_tokens)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "a",
        "😀\\",
        "\ufeff",
        '\n"x\n\n,\n"',
    ]
    weights = [1, 1, 1, 5, 1, 1, 1, 0.3, 3, 1, 0.2, 1]
    return [
        rng.choice(["", "", "\ufeff"])
        + "".join(rng.choices(tokens, weights, k=rng.randint(1, max_tokens)))
        for _ in range(count)
    ]


def assert_matches_reference_parser(chunks_df, contents: list[str]) -> None:
    expected = list(enumerate(map(read_by_hand, contents)))
    assert len({validation[0] for _, (validation, _) in expected}) == 4
    assert to_multiset(
        file_verdicts(chunks_df).select(INSPECTION_COLUMNS)
    ) == to_multiset((n, *v) for n, (v, _) in expected)
    records = [(n, *record) for n, (_, records) in expected for record in records]
    assert to_multiset(read_records(chunks_df)) == to_multiset(records)


def make_file_chunks(spark, *contents: str):
    files = [
        make_delivery(file_id, content) for file_id, content in enumerate(contents)
    ]
    return validate_files(make_df(spark, "export_files", files))


def test_random_files_match_reference_parser(spark):
    contents = random_files(4000, 25)
    assert_matches_reference_parser(make_file_chunks(spark, *contents), contents)


@pytest.mark.parametrize("stretch_bytes", [1, 9])
def test_chunked_large_files_match_reference_parser(spark, tmp_path, stretch_bytes):
    contents = random_files(120, 60)
    for file_id, content in enumerate(contents):
        (tmp_path / f"file_id={file_id}").mkdir()
        (tmp_path / f"file_id={file_id}" / "chat 1+%.csv").write_bytes(content.encode())
    with overridden(spark, {WHOLE_FILE_BYTES.key: 10, CHUNK_BYTES.key: stretch_bytes}):
        chunks_df = read_deliveries(spark, tmp_path)
        assert_matches_reference_parser(chunks_df, contents)
        chunk_rows = sorted(
            collect_rows(chunks_df.select("file_id", "piece", "content", "file_name"))
        )
    assert len(chunk_rows) > 2 * len(contents)
    reassembled = [""] * len(contents)
    for file_id, _, content, name in chunk_rows:
        reassembled[file_id] += content
        assert name.endswith("/chat 1+%.csv")
    assert reassembled == contents


def test_sample_files_match_pandas_read_csv(spark, sample_case):
    actual = collect_rows(
        read_records(read_deliveries(spark, f"{sample_case}/export_files.parquet"))
    )
    expected = []
    for file_id, content in select(
        sample_case, "SELECT file_id, content FROM export_files"
    ):
        if read_by_hand(content)[1]:
            pdf = pd.read_csv(
                io.BytesIO(content.encode()), names=["a", "b"], dtype=object
            )
            rows = pdf.where(pdf.notna(), None).itertuples()
            expected += [(file_id, index + 1, col1, col2) for index, col1, col2 in rows]
    assert to_multiset(actual) == to_multiset(expected)


def test_null_tokens_are_configurable(spark):
    chunks_df = make_file_chunks(spark, 'a,NA\nb,"null"\nc, NA\nd,""\ne,-')

    def read_col2_values(*null_tokens):
        return [
            value
            for *_, value in sorted(collect_rows(read_records(chunks_df, *null_tokens)))
        ]

    assert read_col2_values() == [None, None, " NA", None, "-"]
    assert read_col2_values(()) == ["NA", "null", " NA", None, "-"]
    assert read_col2_values(["-"]) == ["NA", "null", " NA", None, None]


def test_long_fields_and_files_do_not_overflow_stack(spark):
    text = 'x"\n' * 200_000
    quoted = '"' + text.replace('"', '""') + '"'
    records_df = read_records(
        make_file_chunks(spark, f"a,{quoted}\n" + "\n" * 100_000 + "b,c\n" * 100_000)
    )
    assert records_df.count() == 100_001
    assert collect_rows(records_df.where("row_num = 1").select("col2")) == [(text,)]


def test_files_with_invalid_encoding_are_quarantined_unchanged(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b"a@b.test,caf\xe9\n")
    chunks_df = read_deliveries(spark, tmp_path)
    assert read_records(chunks_df).isEmpty()
    quarantine_df = get_malformed_files(chunks_df).selectExpr(
        "verdict", "binary(content)"
    )
    assert collect_rows(quarantine_df) == [("invalid_encoding", b"a@b.test,caf\xe9\n")]


def test_derives_ids_from_path_and_received_at_from_mtime(spark, tmp_path):
    for name in (
        "export_id=7/first.csv",
        "export_id=7/file_id=3/second.csv",
        "loose.csv",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("APD1\n")
        os.utime(tmp_path / name, (0, 86_400))
    files = file_verdicts(read_deliveries(spark, tmp_path)).toArrow().to_pylist()
    first, unpartitioned, second = sorted(
        files, key=lambda file: os.path.basename(file["file_name"])
    )
    assert (first["export_id"], second["export_id"], second["file_id"]) == (7, 7, 3)
    assert unpartitioned["export_id"] != 7 and unpartitioned["file_id"] not in (
        3,
        first["file_id"],
    )
    assert unpartitioned["received_at"] == datetime(1970, 1, 2)


def make_zip(*members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{index}.csv", member)
    return buffer.getvalue()


def test_validation_result_is_independent_of_chunking(spark, tmp_path, either_tuning):
    csv_text = "".join(f"a@b.test,message {Random(n).random()}\n" for n in range(100))
    gzipped = gzip.compress(csv_text.encode())
    files = {
        "_x.csv": (csv_text, "accepted", 100),
        ".x.csv": (csv_text, "accepted", 100),
        "_folder/x.csv": (csv_text, "accepted", 100),
        "old mac.csv": (csv_text.replace("\n", "\r"), "accepted", 100),
        "not packed.csv.gz": (csv_text, "accepted", 100),
        "empty.csv": ("", "empty", 0),
        "packed.csv.gz": (gzipped, "accepted", 100),
        "packed.csv.BZ2": (bz2.compress(csv_text.encode()), "accepted", 100),
        "packed.xz": (lzma.compress(csv_text.encode()), "accepted", 100),
        "packed.zip": (make_zip(csv_text), "accepted", 100),
        "two.zip": (make_zip(csv_text, csv_text), "invalid_encoding", None),
        "open.csv": ('"' + csv_text.replace(",", ",,"), "unclosed_quote", None),
        "cut.csv.gz": (gzipped[:-50], "invalid_encoding", None),
    }
    chunks_df = read_deliveries(
        spark,
        write_landing_files(tmp_path, {name: file[0] for name, file in files.items()}),
    )
    validation_df = file_verdicts(chunks_df).select(
        "file_name", "verdict", "record_count"
    )
    assert to_multiset(validation_df) == to_multiset(
        (f"file:{tmp_path}/{name}", *file[1:]) for name, file in files.items()
    )

    chunk_rows = sorted(
        collect_rows(chunks_df.selectExpr("piece", "file_name", "binary(content)"))
    )
    for name in files:
        file_chunks = [
            content
            for _, path, content in chunk_rows
            if path == f"file:{tmp_path}/{name}"
        ]
        expected_bytes = (
            csv_text.encode()
            if name.startswith("packed")
            else (tmp_path / name).read_bytes()
        )
        assert b"".join(file_chunks) == expected_bytes
        if name in ("old mac.csv", "open.csv", "packed.xz"):
            assert max(map(len, file_chunks)) <= WHOLE_FILE_BYTES.get(spark)


def test_hadoop_metadata_files_are_not_assigned_to_export(spark, tmp_path):
    spark.sql("SELECT 'a@b.test,hi'").write.text(
        str(tmp_path / "export_id=7" / "file_id=1")
    )
    validation_df = file_verdicts(read_deliveries(spark, f"{tmp_path}/export_id=*"))
    assert to_multiset(
        validation_df.selectExpr("export_id = 7", "verdict")
    ) == to_multiset([(True, "accepted"), (False, "empty")])
