"""Tests for reading and writing WARC archives. All pages and corrupt files are synthetic."""

import gzip
from random import Random

import pyarrow as pa
import pytest

from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import table, with_conflicting_columns
from threadtrace.llm.warc_format import encode
from threadtrace.llm.warc_reader import SPLIT_BYTES, read_warc, resolve_revisits
from threadtrace.llm.warc_writer import ARCHIVE_BYTES, write_warc
from threadtrace.session import overridden


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string(), url=pa.string())
    )


def make_warc_record(block: bytes, compressed: bool = False) -> bytes:
    """Build a WARC record. Gzip uses level 0 so records nested in ``block`` appear verbatim."""
    record = encode({"WARC-Type": "resource"}, block, compressed=False)
    return gzip.compress(record, 0) if compressed else record


@pytest.mark.parametrize("compressed", [True, False])
def test_pages_round_trip(spark, tmp_path, compressed):
    large = "é" * 500
    small = "x" * 999
    nested = make_warc_record(b"inner").decode() * 2
    rows = [
        (1, large),
        (9, large),
        (None, large),
        (4, large),
        (4, large),
        (5, small),
        (6, small),
    ]
    rows += [
        (7, None),
        (8, ""),
        (10, nested, "http://a.test/é \r\nWARC-Type: x"),
        (11, "long " * 400_000),
    ]
    output_dir = tmp_path / "my 100% archives"
    with overridden(spark, {ARCHIVE_BYTES.key: 2000}):
        files = write_warc(
            make_pages_df(spark, rows), output_dir, compressed=compressed
        ).collect()
    assert len(files) > 1 and sum(file.records for file in files) == len(rows)
    records_df = read_warc(spark, output_dir).selectExpr(
        "*", "bigint(fields['page-id']) AS page_id"
    )
    result_df = resolve_revisits(records_df, "page_id", "payload").selectExpr(
        "page_id",
        "string(nvl(original.payload, payload))",
        "record_type",
        "original.page_id",
    )
    assert to_multiset(result_df) == to_multiset(
        (
            n,
            html or "",
            *(("revisit", 9) if html == large and n != 9 else ("response", None)),
        )
        for n, html, *_ in rows
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), output_dir)


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_ignores_records_nested_in_payloads(spark, tmp_path, split_bytes):
    rng, expected = Random(0), []
    for compressed in (False, True):
        nested = make_warc_record(b"decoy", compressed)
        # The last part ends exactly where the enclosing record ends, so a real record follows it.
        parts = [
            b"text",
            nested,
            nested * 3,
            b"WARC/1.1\r\n",
            b"\x1f\x8b\x08",
            make_warc_record(b"decoy")[:-4],
        ]
        blocks = [b"".join(rng.choices(parts, k=rng.randint(0, 3))) for _ in range(12)]
        content = b""
        for block in blocks:
            expected.append((len(content), "resource", block))
            content += make_warc_record(block, compressed)
        (tmp_path / f"{compressed}.warc").write_bytes(content)
    with overridden(spark, {SPLIT_BYTES.key: split_bytes}):
        assert to_multiset(
            read_warc(spark, tmp_path).select("offset", "record_type", "payload")
        ) == to_multiset(expected)


def test_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    plain = make_warc_record(b"one")
    gzipped = make_warc_record(b"two", compressed=True)
    contents = {
        "cut": plain + plain[:-9],
        "cut.gz": gzipped + gzipped[:-9],
        "other": b"text",
        "empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert to_multiset(
        read_warc(spark, tmp_path).select("record_type", "offset", "length")
    ) == to_multiset(
        [("damaged", 0, 4)]
        + [("resource", 0, len(record)) for record in (plain, gzipped)]
        + [("damaged", len(record), len(record) - 9) for record in (plain, gzipped)]
    )


def test_empty_input_returns_no_files_or_records(spark, tmp_path):
    assert collect_rows(write_warc(make_pages_df(spark, []), tmp_path / "none")) == []
    assert collect_rows(read_warc(spark, tmp_path / "none")) == []
