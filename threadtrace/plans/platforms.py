"""Reconstruct exports from multiple platforms in one run, using per-export register settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.dates import (
    build_date_parser,
    build_fixed_date_parser,
    is_supported_format,
    parse_datetime,
    validate_datetime_format,
)
from threadtrace.functions.records import DATE_LABEL
from threadtrace.operators.slices import join_sliced
from threadtrace.plans.reconstruction import (
    RawExports,
    assemble_blocks,
    summarize_blocks,
    with_parsed_values,
)
from threadtrace.settings import (
    CANDIDATE_FORMATS,
    DEFAULT_EXPORT_SETTINGS,
    ExportSettings,
)


def unsupported_date_formats(register: DataFrame) -> DataFrame:
    """Return exports that ``configured_summary`` skips because their date format is unsupported."""
    is_unsupported = ~is_supported_format(F.col("datetime_format"))
    return register.filter(is_unsupported).select("export_id", "datetime_format")


def configured_summary(
    exports: RawExports,
    register: DataFrame,
    defaults: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Build the conversation summary using each export's date format and deleted marker.

    ``defaults`` apply where the register has no row or a null value. Settings are carried as
    columns, so any number of distinct configurations is supported. Only register rows that override
    the defaults are joined.
    """
    format_col = F.col("datetime_format")
    marker_col = F.col("deleted_marker")
    overrides = register.filter(
        (format_col != defaults.datetime_format)
        | (marker_col != defaults.deleted_marker)
    ).select(
        "export_id",
        "deleted_marker",
        is_supported_format(format_col).alias("supported"),
        F.when(is_supported_format(format_col), build_date_parser(format_col)).alias(
            "date_reader"
        ),
    )
    records = (
        join_sliced(exports.records, overrides, ["export_id"], exports.slices, "left")
        .filter("supported IS NOT FALSE")
        .withColumns(
            {
                "date_reader": F.coalesce(
                    "date_reader", build_fixed_date_parser(defaults.datetime_format)
                ),
                "deleted_marker": F.coalesce(
                    marker_col, F.lit(defaults.deleted_marker)
                ),
            }
        )
    )
    blocks = assemble_blocks(exports.with_records(with_parsed_values(records)))
    return summarize_blocks(blocks, exports.keys)


def date_format_audit(
    records: DataFrame,
    register: DataFrame,
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Report the count and range of parseable dates per candidate format and export with dates.

    A registered format that parses fewer dates than another is probably wrong. If two formats parse
    every date but give different ranges, the day/month order is ambiguous.
    """
    candidates = list(dict.fromkeys(candidates))
    dates = records.filter((F.col("col1") == DATE_LABEL) & F.col("col2").isNotNull())
    format_stats = []
    for index, candidate in enumerate(candidates):
        validate_datetime_format(candidate)
        parsed_col = f"time_{index}"
        dates = dates.withColumn("reader", build_fixed_date_parser(candidate))
        dates = dates.withColumn(parsed_col, parse_datetime("col2", "reader"))
        format_stats.append(
            F.struct(
                F.lit(candidate).alias("datetime_format"),
                F.count("*").alias("date_count"),
                F.count(parsed_col).alias("readable_count"),
                F.min(parsed_col).alias("first_time"),
                F.max(parsed_col).alias("last_time"),
            )
        )
    registered_format = F.coalesce(
        "registered", F.lit(DEFAULT_EXPORT_SETTINGS.datetime_format)
    )
    return (
        dates.groupBy("export_id")
        .agg(F.array(*format_stats).alias("findings"))
        .join(
            register.selectExpr("export_id", "datetime_format AS registered"),
            "export_id",
            "left",
        )
        .select("export_id", "registered", F.inline("findings"))
        .withColumn("is_registered", F.col("datetime_format") == registered_format)
        .drop("registered")
    )
