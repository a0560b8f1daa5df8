"""Queries that use approximate aggregations or statistical models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtrace.jobs import review_delivery
from threadtrace.models import anomalies, change_points, clusters, regression
from threadtrace.plans import estimates
from threadtrace.queries import inputs
from threadtrace.sources.tables import read_table
from threadtrace.sources.workspace import new_work_folder


def approx_participant_reach(spark: SparkSession, case_dir: str) -> DataFrame:
    """Estimate the number of distinct conversations and exports per sender."""
    return estimates.approx_participant_reach(inputs.messages(spark, case_dir))


def approx_gap_quantiles(spark: SparkSession, case_dir: str) -> DataFrame:
    """Estimate quantiles of the time gaps between messages in each matter."""
    register = inputs.register(spark, case_dir)
    return estimates.approx_gap_quantiles(inputs.messages(spark, case_dir), register)


def approx_heavy_senders(spark: SparkSession, case_dir: str) -> DataFrame:
    """Estimate each matter's highest-volume senders (heavy hitters)."""
    register = inputs.register(spark, case_dir)
    return estimates.approx_heavy_senders(inputs.messages(spark, case_dir), register)


def approx_active_senders(spark: SparkSession, case_dir: str) -> DataFrame:
    """Estimate each matter's daily and 30-day active sender counts."""
    register = inputs.register(spark, case_dir)
    return estimates.approx_active_senders(inputs.messages(spark, case_dir), register)


def review_priority_model(
    spark: SparkSession, case_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each conversation's relevance probability and write the holdout metrics."""
    scores, _ = review_delivery.write_review_priorities(
        inputs.messages(spark, case_dir),
        read_table(spark, case_dir, "review_labels"),
        output_dir or new_work_folder(spark, "review"),
    )
    return scores


def deletion_risk_factors(spark: SparkSession, case_dir: str) -> DataFrame:
    """Estimate how size, participants, message rate and timing are associated with deletions."""
    return regression.deletion_risk_factors(inputs.messages(spark, case_dir))


def conversation_behavior_clusters(spark: SparkSession, case_dir: str) -> DataFrame:
    """Group conversations into five clusters by size, message rate and deletions."""
    return clusters.behavior_clusters(inputs.messages(spark, case_dir))


def conversation_anomaly_scores(spark: SparkSession, case_dir: str) -> DataFrame:
    """Compute each conversation's anomaly score relative to its participants' usual behavior."""
    return anomalies.anomaly_scores(inputs.messages(spark, case_dir))


def behavior_change_points(spark: SparkSession, case_dir: str) -> DataFrame:
    """Detect the dates of sustained changes in a sender's volume, active hours or deletion rate."""
    return change_points.behavior_change_points(inputs.read_activity(spark, case_dir))
