"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import os
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from threadtrace import settings
from threadtrace.schemas import CASE_TABLES

SMALL_DATA_CONF = {
    settings.LARGE_GROUP_ROWS.key: 6,
    settings.SLICE_ROWS.key: 4,
    settings.TILE_MEMBERS.key: 2,
    settings.WHOLE_FILE_BYTES.key: 400,
    settings.CHUNK_BYTES.key: 100,
    settings.CSV_FILE_ROWS.key: 40,
    settings.TERMS_PER_PASS.key: 5,
    settings.EDGES_IN_MEMORY.key: 16,
}

MONDAY_NOON = datetime(2024, 1, 8, 12)


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return MONDAY_NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_message(
    row_num: int,
    sender="ann@a.test",
    text="hello",
    time=MONDAY_NOON,
    block=1,
    **overrides,
):
    """Build an internally consistent message row. All names and texts are synthetic."""
    is_deleted = text == settings.DELETED_MARKER
    return {
        "export_id": 1,
        "extraction_group_id": "APD1" if block else None,
        "conversation_uid": f"APD1-{block}" if block else None,
        "conversation_block_id": block,
        "conversation_id": None,
        "conversation_id_is_uuid": False,
        "platform_call_id": None,
        "conversation_datetime": time,
        "sender_email": sender,
        "message_text": text,
        "message_len": len(text or ""),
        "message_status": "deleted" if is_deleted else "normal",
        "has_deleted_in_conversation": is_deleted,
        "message_sequence": row_num,
        "row_num": row_num,
        "conv_seq": block,
    } | overrides


def make_delivery(
    file_id: int, content: str, export_id: int | None = None, day: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "export_id": file_id if export_id is None else export_id,
        "file_name": f"chat {file_id}.csv",
        "received_at": timestamp_at(days=day),
        "content": content,
    }


def export_records(fields: list[tuple], export_id: int = 1) -> list[dict]:
    return [
        {"export_id": export_id, "file_offset": 40 * index, "col1": col1, "col2": col2}
        for index, (col1, col2) in enumerate(fields)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(CASE_TABLES[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), CASE_TABLES[name])


def write_rows(path: Path, name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)
    return str(path)


def write_case(folder: Path, **tables: list[dict]) -> str:
    for name in CASE_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def connect_duckdb(case_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the case tables registered as views."""
    connection = duckdb.connect()
    for name in CASE_TABLES:
        connection.read_parquet(f"{case_dir}/{name}.parquet").create_view(name)
    return connection


def select(case_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(case_dir) as connection:
        return connection.sql(sql).fetchall()


def write_landing_files(
    folder: Path, files: dict[str, str | bytes], day: int | None = None
) -> Path:
    """Write files, optionally setting their mtime to ``day`` days after the Unix epoch."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        if day is not None:
            os.utime(folder / name, (0, day * 86_400))
    return folder


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def track_materializations(module, monkeypatch) -> list[tuple[list, int, int]]:
    """Return a list that records (column types, rows, bytes) per ``module.materialize`` call."""
    table_stats, materialize = [], module.materialize

    def materialize_spy(df, **options):
        table = materialize(df, **options)
        size_bytes = sum(
            Path(uri.removeprefix("file:")).stat().st_size for uri in table.inputFiles()
        )
        table_stats.append(
            ([dtype for _, dtype in table.dtypes], table.count(), size_bytes)
        )
        return table

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return table_stats
