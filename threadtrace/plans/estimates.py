"""Fast approximate aggregations for exploring very large collections.

Each uses a mergeable sketch of bounded size, so a task shuffles one sketch per key regardless of
how many rows the key has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.messages import (
    HAS_SENDER,
    HAS_TIME,
    IN_CONVERSATION,
    count_with_text,
)
from threadtrace.plans.matters import join_matters
from threadtrace.plans.temporal import TIME_ORDER, with_time_gaps
from threadtrace.schemas import CONVERSATION_KEY

# 2 ** 14 registers give a standard error of 0.8% in at most 16 kB. Small sets use far less memory.
_HLL_PRECISION = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _distinct_sketch(value_expr: str) -> Column:
    return F.expr(f"hll_sketch_agg({value_expr}, {_HLL_PRECISION})")


def approx_participant_reach(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct conversations and exports each sender appears in."""
    conversation_hash = (
        f"if({IN_CONVERSATION}, xxhash64(export_id, conversation_uid), NULL)"
    )
    return (
        messages.filter(HAS_SENDER)
        .groupBy("sender_email")
        .agg(
            count_with_text().alias("message_count"),
            F.hll_sketch_estimate(_distinct_sketch(conversation_hash)).alias(
                "approx_conversations"
            ),
            F.hll_sketch_estimate(_distinct_sketch("export_id")).alias(
                "approx_exports"
            ),
        )
    )


def approx_gap_quantiles(messages: DataFrame, register: DataFrame) -> DataFrame:
    """Estimate quantiles of message time gaps per matter, to help choose a burst threshold."""
    timestamped = messages.filter(f"{IN_CONVERSATION} AND {HAS_TIME}")
    gaps = with_time_gaps(timestamped.select(*CONVERSATION_KEY, *TIME_ORDER))
    quantiles = F.percentile_approx(
        "time_gap_seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        join_matters(gaps.filter("time_gap_seconds IS NOT NULL"), register)
        .groupBy("matter_id")
        .agg(F.count("*").alias("gap_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "matter_id",
            "gap_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def approx_heavy_senders(
    messages: DataFrame, register: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find heavy hitters, such as bots, that sent at least ``min_share`` of a matter's messages.

    The frequent-items sketch overestimates by at most ``0.1 * min_share``, so there are no false
    negatives, and no sender below ``0.9 * min_share`` is returned.
    """
    top_k = math.ceil(1 / (0.9 * min_share))
    max_items_tracked = math.ceil(27 / min_share)
    per_export = (
        messages.filter(HAS_SENDER)
        .groupBy("export_id")
        .agg(
            F.count("*").alias("sent"),
            F.expr(
                f"approx_top_k_accumulate(sender_email, {max_items_tracked}) AS sketch"
            ),
        )
    )
    return (
        join_matters(per_export, register)
        .groupBy("matter_id")
        .agg(
            F.sum("sent").alias("matter_messages"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "matter_id",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (sender_email, approx_messages)",
            "matter_messages",
        )
        .filter(F.expr("approx_messages / matter_messages") >= min_share)
    )


def approx_active_senders(messages: DataFrame, register: DataFrame) -> DataFrame:
    """Estimate the number of daily and rolling 30-day active senders per matter."""
    # Hash the address first, because the sketch ignores empty strings.
    sender_sketch = _distinct_sketch("xxhash64(sender_email)")
    per_export = (
        messages.filter(f"{HAS_SENDER} AND {HAS_TIME}")
        .groupBy("export_id", F.expr("date(conversation_datetime) AS day"))
        .agg(F.count("*").alias("sent"), sender_sketch.alias("senders"))
    )
    daily = (
        join_matters(per_export, register)
        .groupBy("matter_id", "day")
        .agg(
            F.sum("sent").alias("message_count"),
            F.hll_union_agg("senders").alias("senders"),
        )
    )
    rolling_window = (
        Window.partitionBy("matter_id").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    )
    return daily.select(
        "matter_id",
        "day",
        "message_count",
        F.hll_sketch_estimate("senders").alias("approx_day_senders"),
        F.hll_sketch_estimate(F.hll_union_agg("senders").over(rolling_window)).alias(
            "approx_30_day_senders"
        ),
    )
