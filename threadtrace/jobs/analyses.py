"""Analysis jobs that derive investigation reports and temporal features from a message table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.concurrency import run_concurrently
from threadtrace.operators.bursts import validate_threshold
from threadtrace.plans import temporal
from threadtrace.plans.reports import REPORTS
from threadtrace.schemas import ANALYSIS_TABLES, CONVERSATION_KEY
from threadtrace.settings import BURST_THRESHOLD_SECONDS
from threadtrace.sources.csv_tables import (
    add_row_position,
    read_csv,
    with_file_position,
    write_csv,
)
from threadtrace.sources.folders import child, require_disjoint_paths
from threadtrace.sources.message_files import open_messages
from threadtrace.sources.tables import is_parquet
from threadtrace.sources.workspace import cached, scratch

# Writes a DataFrame to the named table, preserving row order.
TableWriter = Callable[[str, DataFrame], None]


class Analysis(NamedTuple):
    """An analysis whose ``run`` derives ``tables`` from messages and passes each to a writer."""

    tables: Sequence[str]
    run: Callable[[DataFrame, TableWriter], None]


def run_investigation_job(
    spark: SparkSession, messages_path: str, output_dir: str
) -> None:
    """Write the four full reports as CSV in rank order, overwriting existing output."""
    write_analyses(spark, messages_path, output_dir, *build_report_analyses())


def run_features_job(
    spark: SparkSession,
    messages_path: str,
    output_dir: str,
    burst_threshold_seconds: int = BURST_THRESHOLD_SECONDS,
) -> None:
    """Write gaps, durations and bursts as CSV in conversation order, overwriting existing output."""
    write_analyses(
        spark,
        messages_path,
        output_dir,
        build_temporal_analysis(burst_threshold_seconds),
    )


def build_report_analyses() -> list[Analysis]:
    """Build a separate analysis for each of the four reports, since they share no computation."""

    def run(name: str, messages: DataFrame, writer: TableWriter) -> None:
        writer(name, REPORTS[name].ranked(messages))

    return [Analysis([name], partial(run, name)) for name in REPORTS]


def build_temporal_analysis(
    threshold_seconds: int = BURST_THRESHOLD_SECONDS,
) -> Analysis:
    """Build the gap, duration and burst analysis, sizing and sorting conversations only once.

    Gap rows are range-partitioned by conversation, so the other two tables aggregate without a
    shuffle. If a conversation is split into slices, only its partial aggregates are shuffled.
    """
    validate_threshold(threshold_seconds)
    aggregators = {
        "conversation_duration": temporal.durations_in_gaps,
        "burst_activity": partial(
            temporal.bursts_in_gaps, threshold_seconds=threshold_seconds
        ),
    }

    def run(messages: DataFrame, writer: TableWriter) -> None:
        def write_summary(name: str) -> None:
            writer(
                name,
                aggregators[name](gaps).orderBy(
                    *map(F.asc_nulls_last, CONVERSATION_KEY)
                ),
            )

        with cached(temporal.flagged_gaps(messages)) as gaps:
            writer(
                "message_time_gaps",
                gaps.select(ANALYSIS_TABLES["message_time_gaps"].names),
            )
            run_concurrently(
                gaps.sparkSession,
                *(partial(write_summary, name) for name in aggregators),
            )

    return Analysis(["message_time_gaps", *aggregators], run)


def write_analyses(
    spark: SparkSession, messages_path: str, output_dir: str, *analyses: Analysis
) -> None:
    """Load the message table once and run all ``analyses`` on it concurrently.

    If the input is a single export without a source column, the output omits ``export_id``.
    """
    table_names = [name for analysis in analyses for name in analysis.tables]
    require_disjoint_paths(spark, messages_path, output_dir, table_names)
    messages, is_single_export = open_messages(spark, messages_path)
    columns_to_drop = ["export_id"] if is_single_export else []

    def write(name: str, df: DataFrame) -> None:
        write_csv(df.drop(*columns_to_drop), child(output_dir, name))

    # Cache CSV so it is parsed only once; leave Parquet uncached to benefit from column pruning.
    with scratch(spark), (
        nullcontext() if is_parquet(spark, messages_path) else cached(messages)
    ):
        run_concurrently(
            spark, *(partial(analysis.run, messages, write) for analysis in analyses)
        )


def read_analysis(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the ``ANALYSIS_TABLES`` back from ``output_dir``."""
    df = read_csv(spark, child(output_dir, name), ANALYSIS_TABLES[name])
    # String columns in the other tables are non-null grouping keys, so restore empty fields to ''.
    return df if name == "message_time_gaps" else df.fillna("")


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the reports, tagging each row with its ``report`` and ``position`` in it."""
    report_dfs = (
        with_file_position(read_analysis(spark, output_dir, name)).withColumn(
            "report", F.lit(name)
        )
        for name in REPORTS
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return add_row_position(combined, ["report"]).select(
        "report",
        "position",
        *CONVERSATION_KEY,
        "sender_email",
        "hour",
        "message_count",
        "deleted_message_count",
        "total_messages",
        "conversations_involved",
        "participant_count",
        "has_deleted",
    )


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the feature tables and join them into one row per conversation."""
    durations = read_analysis(spark, output_dir, "conversation_duration")
    bursts = read_analysis(spark, output_dir, "burst_activity").drop("total_messages")
    gaps = (
        read_analysis(spark, output_dir, "message_time_gaps")
        .fillna("", ["conversation_uid"])
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.count("time_gap_seconds").alias("gap_count"),
            F.max("time_gap_seconds").alias("longest_gap_seconds"),
        )
    )
    return durations.join(bursts, CONVERSATION_KEY).join(gaps, CONVERSATION_KEY)
