"""Read delivered CSV exports, validate their structure and number their records.

Deliveries arrive as CSV files, or as a Parquet table with one file per row (``export_files``). Both
are read into *chunks* aligned to record boundaries. A typical file fits in one chunk, and is
validated and parsed in the task that reads it, with no shuffle. The columns are:

* File metadata: ``file_id``, ``export_id``, ``file_name``, ``received_at`` and ``size_bytes``
* File-level validation: ``well_formed``, ``verdict``, ``first_bad_record`` and ``record_count``
* Chunk data: ``piece`` (0-based index), raw ``content`` and ``records_before`` (record offset)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadtrace.functions import csv_text
from threadtrace.settings import MISSING_TOKENS
from threadtrace.sources.csv_files import assign_file_ids, read_files
from threadtrace.sources.raw_files import list_files
from threadtrace.sources.tables import is_parquet, read_existing_columns
from threadtrace.sources.workspace import materialize

FILE_COLUMNS = ["file_id", "export_id", "file_name", "received_at"]
_VALIDATION_COLUMNS = ["well_formed", "verdict", "first_bad_record", "record_count"]


def read_deliveries(spark: SparkSession, path: str, unpack: bool = True) -> DataFrame:
    """Read validated chunks from a Parquet table of files, a CSV file, a folder or a glob.

    If ``unpack`` is false, a compressed file's content and size refer to its compressed bytes.
    """
    if is_parquet(spark, path):
        return validate_files(read_existing_columns(spark, path, "export_files"))
    return read_listed(materialize(assign_file_ids(list_files(spark, path))), unpack)


def read_listed(files: DataFrame, unpack: bool = True) -> DataFrame:
    """Read validated chunks for the files in a materialized ``assign_file_ids`` result."""
    whole_files, large_file_chunks = read_files(files, unpack)
    chunks = validate_files(whole_files)
    return (
        chunks
        if large_file_chunks is None
        else chunks.unionByName(validate_chunks(large_file_chunks))
    )


def filter_new_files(files: DataFrame, ingested_files: DataFrame) -> DataFrame:
    """Materialize and return the ``files`` whose ``file_id`` is not in ``ingested_files``.

    Raises ``ValueError`` if an id was already ingested with a different ``received_at``, since
    that means it is being reused for a different file.
    """
    ingested_ids = ingested_files.selectExpr("file_id", "received_at AS taken_at")
    new_files = materialize(
        files.join(ingested_ids, "file_id", "left").filter(
            "taken_at IS DISTINCT FROM received_at"
        )
    )
    if conflict := new_files.filter("taken_at IS NOT NULL").first():
        raise ValueError(
            f"file_id {conflict.file_id} already stands for an earlier delivery"
        )
    return new_files.select(*files.columns)


def validate_files(files: DataFrame) -> DataFrame:
    """Validate files stored one per row, as in ``export_files``, and return one chunk per file."""
    if "size_bytes" not in files.columns:
        files = files.withColumn("size_bytes", F.expr("bigint(octet_length(content))"))
    chunks = files.withColumns({"piece": F.lit(0), "records_before": F.expr("0L")})
    return _with_verdict(_with_validation_checks(chunks, _content_without_bom()))


def validate_chunks(chunks: DataFrame) -> DataFrame:
    """Like ``validate_files``, for multi-chunk files. Only check results are grouped by file."""
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    check_results = (
        _with_validation_checks(
            chunks, F.when(F.col("never_closed"), '"').otherwise(_content_without_bom())
        )
        .withColumn(
            "records_before",
            F.coalesce(F.sum("records").over(preceding_window), F.lit(0)),
        )
        .select(
            "file_id",
            "piece",
            "records_before",
            F.sum("records").over(file_window).alias("records"),
            F.expr("min(records_before + first_extra)")
            .over(file_window)
            .alias("first_extra"),
            F.bool_and("is_text").over(file_window).alias("is_text"),
            F.bool_and("well_formed").over(file_window).alias("well_formed"),
        )
    )
    return _with_verdict(chunks.join(materialize(check_results), ["file_id", "piece"]))


def _content_without_bom() -> Column:
    content = F.col("content")
    return F.when(
        F.col("piece") == 0, csv_text.strip_byte_order_mark(content)
    ).otherwise(content)


def _with_validation_checks(chunks: DataFrame, text_to_validate: Column) -> DataFrame:
    text = F.col("text")
    extra_field_flags = F.transform("complete", csv_text.has_extra_fields)
    return (
        chunks.withColumns(
            {"text": text_to_validate, "is_text": F.is_valid_utf8("content")}
        )
        .withColumns(
            {
                "well_formed": F.col("is_text") & csv_text.is_well_formed(text),
                "complete": csv_text.extract_complete_records(text),
            }
        )
        .withColumns(
            {
                "records": F.expr("bigint(size(complete))"),
                "first_extra": F.when(
                    ~F.col("well_formed"),
                    F.nullifzero(F.array_position(extra_field_flags, True)),
                ),
            }
        )
    )


def _with_verdict(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        *FILE_COLUMNS,
        "size_bytes",
        "well_formed",
        """CASE WHEN well_formed THEN if(records = 0, 'empty', 'accepted')
                WHEN NOT is_text THEN 'invalid_encoding'
                WHEN first_extra IS NOT NULL THEN 'extra_fields'
                ELSE 'unclosed_quote' END AS verdict""",
        "if(is_text AND NOT well_formed, nvl(first_extra, records + 1), NULL) AS first_bad_record",
        "if(well_formed, records, NULL) AS record_count",
        "piece",
        "records_before",
        "content",
    )


def file_verdicts(chunks: DataFrame) -> DataFrame:
    """Return one row per file with its metadata and validation results."""
    return chunks.filter("piece = 0").select(
        *FILE_COLUMNS, "size_bytes", *_VALIDATION_COLUMNS
    )


def get_malformed_files(chunks: DataFrame) -> DataFrame:
    """Return quarantine rows with the raw content and rejection reason of each malformed file."""
    return chunks.filter("NOT well_formed").select(
        *FILE_COLUMNS, "verdict", "first_bad_record", "piece", "content"
    )


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Deliveries with materialized ``file_verdicts``, so downstream steps do not revalidate files.

    ``accepted`` holds the chunks of well-formed files, and ``quarantine`` holds the output of
    ``get_malformed_files``.
    """

    files: DataFrame
    accepted: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, chunks: DataFrame) -> ValidatedDeliveries:
        files = materialize(file_verdicts(chunks))
        # Materialize rejected files separately so the optimizer knows this join side is small.
        rejected = materialize(
            files.filter("NOT well_formed").select("file_id", *_VALIDATION_COLUMNS)
        )
        contents = chunks.drop(*_VALIDATION_COLUMNS)
        accepted = contents.join(rejected, "file_id", "left_anti")
        quarantine = get_malformed_files(contents.join(rejected, "file_id"))
        return cls(files, accepted.withColumn("well_formed", F.lit(True)), quarantine)


def read_records(
    chunks: DataFrame,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    keys: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse well-formed files into records: ``keys``, 1-based ``row_num``, ``col1`` and ``col2``.

    Fields that are absent, empty or in ``missing_tokens`` become null.
    """
    fields = ("col1", "col2")
    return (
        chunks.filter("well_formed")
        .select(
            *keys,
            "records_before",
            F.posexplode(
                csv_text.extract_complete_records(_content_without_bom())
            ).alias("place", "record"),
        )
        .withColumn("col1", csv_text.extract_first_field(F.col("record")))
        .withColumn("col2", F.expr("substr(record, length(col1) + 2)"))
        .withColumns({name: csv_text.unquote_field(F.col(name)) for name in fields})
        .select(
            *keys,
            F.expr("records_before + place + 1 AS row_num"),
            *(
                csv_text.null_if_missing(F.col(name), missing_tokens).alias(name)
                for name in fields
            ),
        )
    )
