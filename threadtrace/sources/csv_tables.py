"""Write and read CSV tables, preserving values across a round trip.

A table is a folder of files, each with a header; reading them in name order preserves row order.
Quotes are escaped by doubling and whitespace is not trimmed. CSV cannot distinguish ``''`` from
null, so both load as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from threadtrace.functions.text import format_address_list
from threadtrace.operators.running import cumulative, with_running
from threadtrace.operators.slices import SliceSpec
from threadtrace.schemas import TEXT, TIME, summary_schema
from threadtrace.settings import CSV_FILE_ROWS
from threadtrace.sources.folders import replacing

_TIMESTAMP_TYPE_NAME = TIME.simpleString()
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator preserves CR and CRLF inside fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write ``df`` as CSV, replacing any existing table at ``path``."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    # Cast timestamps to strings so fractional seconds are only written when nonzero.
    timestamp_casts = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == _TIMESTAMP_TYPE_NAME
    }
    rows_per_file = CSV_FILE_ROWS.get(df.sparkSession)
    writer = sorted_df.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    with replacing(df.sparkSession, path) as target:
        writer.csv(target, emptyValue="")


def csv_reader(
    spark: SparkSession, schema: StructType, line_end: str = "\n"
) -> DataFrameReader:
    """Build a reader that maps columns by position and fails on values that violate ``schema``."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
    return reader.options(mode="FAILFAST", lineSep=line_end)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read a CSV table. Headers or values that violate ``schema`` fail rather than yield nulls."""
    return csv_reader(spark, schema).csv(path, enforceSchema=False)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_line`` for ``add_row_position``. Call directly after ``read_csv``."""
    task_index = r"regexp_extract(_metadata.file_name, '^part-([0-9]+)-', 1)"
    file_index = r"regexp_extract(_metadata.file_name, '-c([0-9]+)[.]csv', 1)"
    return df.selectExpr(
        "*",
        f"shiftleft(bigint({task_index}), 32) + bigint({file_index}) AS _file",
        "monotonically_increasing_id() AS _line",
    )


def add_row_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position`` in write order within each table identified by ``keys``."""
    file_slices = SliceSpec(large=F.lit(True), number=F.col("_file"))
    return with_running(
        df, keys, ["_line"], file_slices, position=cumulative(F.sum, "1")
    )


def write_messages(
    messages: DataFrame, path: str, keys: Sequence[str] = ("export_id",)
) -> None:
    """Write a message table in source order."""
    write_csv(messages, path, [*keys, "row_num"])


def write_summary(
    summary: DataFrame, path: str, keys: Sequence[str] = ("export_id",)
) -> None:
    """Write a conversation summary in block order, with participants formatted as one string."""
    formatted_df = summary.withColumn(
        "participants", format_address_list(F.col("participants"))
    )
    write_csv(formatted_df, path, [*keys, "conv_seq"])


def summary_csv_schema(**source_fields: DataType) -> StructType:
    """Return the schema of the CSV files written by ``write_summary``."""
    participants_field = StructField("participants", TEXT)
    fields = summary_schema(**source_fields)
    return StructType(
        [
            participants_field if field.name == participants_field.name else field
            for field in fields
        ]
    )
