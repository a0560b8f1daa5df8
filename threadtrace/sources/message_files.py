"""Load a message table from Parquet, or from CSV files whose headers may differ."""

from __future__ import annotations

import csv
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from threadtrace.functions.csv_text import BYTE_ORDER_MARK
from threadtrace.schemas import LONG, REQUIRED_COLUMNS, TEXT, message_schema
from threadtrace.sources.batch_store import resolve_readable_paths
from threadtrace.sources.csv_tables import csv_reader
from threadtrace.sources.raw_files import list_files, read_first_lines
from threadtrace.sources.tables import is_parquet, empty_df, read_existing_columns

_TYPES = {
    field.name: field.dataType for field in message_schema(export_id=LONG, file_id=LONG)
}
# Each distinct header adds a union branch to the query plan.
_MAX_LAYOUTS = 1000


class MessageTable(NamedTuple):
    """Loaded messages. ``single_export`` is true if no source column identifies the export."""

    rows: DataFrame
    single_export: bool


def load_messages(spark: SparkSession, path: str) -> DataFrame:
    """Load the message table at ``path`` for analysis.

    CSV columns are matched by exact name against each file's header, in any order. Unknown columns
    are dropped and missing optional columns are null; a missing required column raises an error.
    If ``export_id`` is absent, it falls back to ``file_id`` and then to 0. For a batch store table,
    only committed batches are read.
    """
    return open_messages(spark, path).rows


def open_messages(spark: SparkSession, path: str) -> MessageTable:
    """Like ``load_messages``, but also return ``single_export``, inferred from the headers."""
    paths = resolve_readable_paths(spark, path)
    if paths and is_parquet(spark, paths[0]):
        return MessageTable(
            read_existing_columns(spark, paths, "stored_messages"), False
        )
    files_by_header = _group_files_by_header(spark, paths)
    layout_dfs = (
        _read_layout(spark, header, files) for header, files in files_by_header.items()
    )
    messages = reduce(
        DataFrame.union, layout_dfs, empty_df(spark, message_schema(export_id=LONG))
    )
    column_names = {
        name for header in files_by_header for name in _parse_header(header)
    }
    return MessageTable(
        messages,
        bool(column_names) and column_names.isdisjoint(["export_id", "file_id"]),
    )


def _group_files_by_header(
    spark: SparkSession, paths: list[str]
) -> dict[str, list[str]]:
    """Group file paths by header, reading only the first line of each file.

    The paths are collected to the driver, as they are for any file scan.
    """
    headers = read_first_lines(
        list_files(spark, *paths, hidden_folders=False).filter("length > 0")
    )
    layouts = headers.groupBy("line").agg(F.collect_list("path")).take(_MAX_LAYOUTS + 1)
    if len(layouts) > _MAX_LAYOUTS:
        raise ValueError(
            f"{paths[0]} is not a message table: it has over {_MAX_LAYOUTS} headers"
        )
    return {header: sorted(files) for header, files in sorted(layouts)}


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))


def _read_layout(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    names = _parse_header(header)
    if missing := sorted(set(REQUIRED_COLUMNS) - set(names)):
        raise ValueError(
            f"{files[0]} is not a message table. Missing required columns: {missing}"
        )
    if duplicates := sorted(name for name in _TYPES if names.count(name) > 1):
        raise ValueError(
            f"{files[0]} is not a message table. Repeated columns: {duplicates}"
        )
    if hidden := [
        file for file in files if file.rpartition("/")[2].startswith(("_", "."))
    ]:
        raise ValueError(
            f"Spark would pass over {hidden[0]} because of its name; rename it"
        )

    positional_schema = StructType(
        [StructField(f"c{i}", _TYPES.get(name, TEXT)) for i, name in enumerate(names)]
    )
    reader = csv_reader(
        spark, positional_schema, line_end=header[len(header.rstrip("\r\n")) :] or "\n"
    )
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    columns = {name: F.col(f"c{i}") for i, name in enumerate(names)}
    columns.setdefault("export_id", columns.get("file_id", F.lit(0)))
    return reader.csv(escaped_paths).select(
        *(
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in message_schema(export_id=LONG)
        )
    )
