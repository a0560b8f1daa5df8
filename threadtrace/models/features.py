"""Build the numeric conversation features shared by all models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.messages import count_deleted, count_participants
from threadtrace.functions.times import is_off_hours, is_weekend, seconds_between
from threadtrace.plans.conversations import group_by_conversation
from threadtrace.plans.temporal import burst_activity
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.sources.workspace import materialize


def build_conversation_features(messages: DataFrame) -> DataFrame:
    """Return one row of non-null features per conversation, materialized for repeated reads."""
    start = F.min("conversation_datetime")
    end = F.max("conversation_datetime")
    conversation_stats = group_by_conversation(messages).agg(
        F.count("*").alias("total_messages"),
        count_participants().alias("participants"),
        count_deleted().alias("deleted"),
        seconds_between(start, end).alias("duration"),
        is_off_hours(start).alias("starts_off_hours"),
        is_weekend(start).alias("starts_at_weekend"),
    )
    bursts = burst_activity(messages).select(*CONVERSATION_KEY, "burst_message_count")
    return materialize(
        conversation_stats.join(bursts, CONVERSATION_KEY).selectExpr(
            *CONVERSATION_KEY,
            "total_messages",
            "log1p(total_messages) AS log_messages",
            "log1p(participants) AS log_participants",
            "log1p(nvl(duration, 0)) AS log_duration",
            "burst_message_count / total_messages AS burst_share",
            "deleted / total_messages AS deleted_share",
            "double(deleted > 0) AS has_deletion",
            "double(duration IS NOT NULL) AS has_time",
            "double(starts_off_hours IS TRUE) AS off_hours",
            "double(starts_at_weekend IS TRUE) AS weekend",
        )
    )


def round_for_determinism(value: float) -> float:
    """Round to 10 significant digits, as a distributed sum's last digits vary with task order."""
    return float(f"{value:.10g}")


def standardize_features(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` to mean 0 and population stddev 1; constant columns become 0."""
    moments_template = "array(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    moments = features.selectExpr(*map(moments_template.format, columns)).first()
    return features.withColumns(
        {
            name: (
                (F.col(name) - round_for_determinism(mean))
                / round_for_determinism(stddev)
                if stddev
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(columns, moments)
        }
    )


def as_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(F.array(*columns)).alias("features")
