"""Write the review team's outputs: review sets by matter and conversation priority scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.models.regression import (
    RankingQuality,
    evaluate_holdout,
    review_priorities,
)
from threadtrace.plans.holds import scoped_review_set
from threadtrace.sources.folders import child
from threadtrace.sources.tables import single_row_df, write_table

log = logging.getLogger(__name__)


def write_review_set(
    messages: DataFrame, holds: DataFrame, register: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``review_set``, with one partition per matter and one for null matters."""
    review_set = scoped_review_set(messages, holds, register)
    return write_table(
        review_set, child(output_dir, "review_set"), folder_by="matter_id"
    )


def write_review_priorities(
    messages: DataFrame, labels: DataFrame, output_dir: str
) -> tuple[DataFrame, RankingQuality]:
    """Write ``review_priorities`` and the ``ranking_quality`` metrics for held-out exports."""
    scores = write_table(
        review_priorities(messages, labels), child(output_dir, "review_priorities")
    )
    quality = evaluate_holdout(scores)
    log.info("Ranking quality on held-out conversations: %s", quality)
    metrics = single_row_df(scores.sparkSession).select(
        F.lit(quality.relevant).cast("long").alias("relevant"),
        F.lit(quality.irrelevant).cast("long").alias("irrelevant"),
        F.lit(quality.auc).cast("double").alias("auc"),
    )
    write_table(metrics, child(output_dir, "ranking_quality"))
    return scores, quality
