"""Queries that scope, prioritize and prepare a legal review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.jobs import review_delivery
from threadtrace.plans import holds, matters, review
from threadtrace.queries import inputs
from threadtrace.sources.tables import read_table, write_table
from threadtrace.sources.workspace import new_work_folder, output_path


def triage_queue(spark: SparkSession, case_dir: str) -> DataFrame:
    """Return each matter's top 20 conversations by review priority."""
    register = inputs.register(spark, case_dir)
    return matters.triage_queue(inputs.messages(spark, case_dir), register)


def matter_rollup(spark: SparkSession, case_dir: str) -> DataFrame:
    """Aggregate volumes and deletions by matter, custodian and month, with subtotals."""
    register = inputs.register(spark, case_dir)
    return matters.matter_rollup(inputs.messages(spark, case_dir), register)


def matter_timeline(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each matter's hourly activity on its active days."""
    register = inputs.register(spark, case_dir)
    return matters.matter_timeline(inputs.messages(spark, case_dir), register)


def hold_scope(spark: SparkSession, case_dir: str) -> DataFrame:
    """Summarize the messages in scope for each legal hold."""
    return holds.hold_scope(
        inputs.messages(spark, case_dir), inputs.holds(spark, case_dir)
    )


def scoped_review_set(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every conversation matching a legal hold, with one directory per matter."""
    return review_delivery.write_review_set(
        inputs.messages(spark, case_dir),
        inputs.holds(spark, case_dir),
        inputs.register(spark, case_dir),
        output_dir or new_work_folder(spark, "review"),
    )


def search_term_hits(spark: SparkSession, case_dir: str) -> DataFrame:
    """Report the hits that each agreed search term would add to the review."""
    terms = read_table(spark, case_dir, "search_terms")
    return review.search_term_hits(inputs.messages(spark, case_dir), terms)


def conversation_transcripts(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one transcript per conversation for downstream review tools."""
    transcripts = review.conversation_transcripts(inputs.messages(spark, case_dir))
    return write_table(transcripts, output_path(spark, output_dir, "transcripts"))


def transcript_volumes(spark: SparkSession, case_dir: str) -> DataFrame:
    """Split the transcripts into volumes of up to 100 messages."""
    return review.transcript_volumes(inputs.messages(spark, case_dir))
