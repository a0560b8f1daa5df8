"""Tests for reading and writing CSV tables. All texts, including malformed ones, are synthetic."""

import csv
from datetime import datetime
from random import Random

import pandas as pd
import pytest

from tests.helpers import timestamp_at, to_multiset, make_df, make_message, collect_rows
from threadtrace.jobs.message_import import IMPORTED_MESSAGES_FILE, run_message_import
from threadtrace.schemas import LONG, REAL, message_schema, schema
from threadtrace.session import overridden
from threadtrace.settings import CSV_FILE_ROWS
from threadtrace.sources import csv_tables
from threadtrace.sources.message_files import load_messages


def generate_fuzzed_messages() -> list[dict]:
    rng = Random(0)
    alphabet = [*'",\\\n\r \t#\0\ufeff\u2028a😀', "\r\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)]
    texts += ["NA", "null", "007", "1e5", '""', "\\N", "x" * 100_000]
    timestamps = [
        None,
        timestamp_at(0.000001),
        datetime(2024, 3, 10, 2, 30),
        datetime.min,
        datetime.max,
    ]
    timestamps.append(datetime(1582, 10, 10))
    return [
        make_message(
            n,
            text=text,
            time=rng.choice(timestamps),
            platform_call_id=rng.choice(texts[:99]),
        )
        for n, text in enumerate(texts)
    ]


def test_messages_round_trip_through_spark_and_stdlib_readers(spark, tmp_path):
    rows = generate_fuzzed_messages()
    messages_df = make_df(spark, "stored_messages", rows)
    csv_tables.write_messages(messages_df, tmp_path / "table")
    loaded = to_multiset(load_messages(spark, tmp_path / "table"))
    written = to_multiset(messages_df)
    assert (loaded - written, written - loaded) == ({}, {})

    texts = []
    for path in sorted((tmp_path / "table").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            texts += [record["message_text"] for record in csv.DictReader(file)]
    assert texts == [row["message_text"] for row in rows]


def test_empty_text_loads_as_null(spark, tmp_path):
    messages_df = make_df(spark, "stored_messages", [make_message(1, text="")])
    csv_tables.write_messages(messages_df, tmp_path / "t")
    loaded_df = load_messages(spark, tmp_path / "t")
    assert collect_rows(loaded_df.select("message_text", "message_len")) == [(None, 0)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "time", [timestamp_at(5), timestamp_at(0.25), datetime(2024, 1, 8)]
)
def test_loads_single_export_written_by_pandas(spark, tmp_path, time, line_end):
    rows = [make_message(1, text='two\r\nlines, "quoted"', time=time, export_id=0)]
    messages_pdf = pd.DataFrame(rows)[message_schema().names]
    messages_pdf.to_csv(tmp_path / "messages.csv", index=False, lineterminator=line_end)
    loaded_df = load_messages(spark, tmp_path / "messages.csv")
    assert loaded_df.toArrow().to_pylist() == rows


@pytest.mark.parametrize("content", ["a,b\n1,many\n", "b,a\n1,2\n"])
def test_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_tables.read_csv(spark, str(tmp_path), schema(a=LONG, b=LONG)).collect()


def test_rejects_csv_that_is_not_a_message_table(spark, tmp_path):
    (tmp_path / "export.csv").write_text("APD1,\n")
    with pytest.raises(ValueError, match="not a message table"):
        load_messages(spark, tmp_path)


def test_resolves_columns_by_header_name_per_file(spark, tmp_path):
    rows = [make_message(n, text=f'"{n}",\n') for n in range(3)]
    messages_pdf = pd.DataFrame(rows)
    source = tmp_path / "in"
    source.mkdir()
    messages_pdf[:1].iloc[:, ::-1].to_csv(
        source / "reversed [1].csv", index=False, encoding="utf-8-sig"
    )
    messages_pdf[1:2].assign(note="seen, kept", Row_Num=7).to_csv(
        source / "more.csv.gz"
    )
    messages_pdf[2:].drop(columns="message_len").to_csv(
        source / "fewer", index=False, quoting=csv.QUOTE_ALL
    )
    run_message_import(spark, source, tmp_path / "out")
    loaded_df = load_messages(spark, tmp_path / "out" / IMPORTED_MESSAGES_FILE).orderBy(
        "row_num"
    )
    assert loaded_df.toArrow().to_pylist() == [
        *rows[:2],
        rows[2] | {"message_len": None},
    ]


@pytest.mark.parametrize(
    ("name", "dropped", "error"),
    [
        (
            "a.csv",
            ["sender_email", "message_text"],
            r"\['message_text', 'sender_email'\]",
        ),
        ("_a.csv", [], "because of its name"),
    ],
)
def test_rejects_missing_required_columns_and_hidden_files(
    spark, tmp_path, name, dropped, error
):
    pd.DataFrame([make_message(1)]).drop(columns=dropped).to_csv(
        tmp_path / name, index=False
    )
    with pytest.raises(ValueError, match=error):
        load_messages(spark, tmp_path)


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    csv_tables.write_csv(spark.range(1), tmp_path / "t")
    with pytest.raises(Exception, match="unreadable"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('unreadable')) AS id"
        )
        csv_tables.write_csv(failing_df, tmp_path / "t")
    assert collect_rows(
        csv_tables.read_csv(spark, str(tmp_path / "t"), schema(id=LONG))
    ) == [(0,)]


def test_infinite_ratio_round_trips(spark, tmp_path):
    ratios = [(1, float("inf")), (2, None), (3, 1 / 3), (4, 1e-7)]
    ratio_schema = schema(key=LONG, ratio=REAL)
    csv_tables.write_csv(spark.createDataFrame(ratios, ratio_schema), tmp_path / "t")
    assert to_multiset(
        csv_tables.read_csv(spark, str(tmp_path / "t"), ratio_schema)
    ) == to_multiset(ratios)


def test_recovers_row_order_across_part_files(spark, tmp_path):
    small_files_conf = {
        CSV_FILE_ROWS.key: 7,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, small_files_conf):
        csv_tables.write_csv(spark.range(200).repartition(5), tmp_path / "t", ["id"])
    assert len(list((tmp_path / "t").glob("*.csv"))) > 25
    loaded_df = csv_tables.read_csv(spark, str(tmp_path / "t"), schema(id=LONG))
    file_positions_df = csv_tables.with_file_position(loaded_df).selectExpr(
        "*", "'t' AS name"
    )
    row_positions_df = csv_tables.add_row_position(file_positions_df, ["name"]).select(
        "id", "position"
    )
    assert sorted(collect_rows(row_positions_df)) == [(n, n + 1) for n in range(200)]
