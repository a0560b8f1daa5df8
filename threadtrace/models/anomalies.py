"""Score how far each conversation deviates from its participants' other conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.models.features import (
    build_conversation_features,
    standardize_features,
)
from threadtrace.operators.running import with_group_totals
from threadtrace.operators.slices import slice_by_hash
from threadtrace.plans.conversations import conversation_memberships
from threadtrace.schemas import CONVERSATION_KEY

# Maps each anomaly factor to its feature column.
ANOMALY_FEATURES = {
    "size": "log_messages",
    "duration": "log_duration",
    "pace": "burst_share",
    "hours": "off_hours",
    "deletions": "deleted_share",
}
# Weight of the global prior in a participant's baseline, as a pseudo-count of conversations.
_PRIOR_CONVERSATIONS = 3


def anomaly_scores(messages: DataFrame) -> DataFrame:
    """Return each conversation's z-score per factor, and their RMS as ``anomaly_score``.

    A participant's baseline is the leave-one-out mean and variance of their conversations, so an
    outlier cannot skew its own baseline. It is shrunk towards the global distribution, which
    stabilizes it for participants with little history. Each conversation is compared with the
    average baseline of its participants. ``main_factor`` is the factor with the largest absolute
    deviation, and ``baseline_size`` is the number of other conversations, summed over participants.
    """
    feature_cols = list(ANOMALY_FEATURES.values())
    features = standardize_features(build_conversation_features(messages), feature_cols)
    participant_stats = with_group_totals(
        conversation_memberships(messages).join(features, CONVERSATION_KEY),
        ["sender_email"],
        slice_by_hash(messages, ["sender_email"], *CONVERSATION_KEY),
        conversations=(F.sum, "1"),
        **{f"sum_{name}": (F.sum, name) for name in feature_cols},
        **{f"squares_{name}": (F.sum, f"{name} * {name}") for name in feature_cols},
    )
    # After standardization, the global mean is 0 and the global mean square is 1.
    weight = f"(conversations - 1 + {_PRIOR_CONVERSATIONS})"
    moments = []
    for name in feature_cols:
        mean = f"(sum_{name} - {name}) / {weight}"
        mean_sq = (
            f"(squares_{name} - {name} * {name} + {_PRIOR_CONVERSATIONS}) / {weight}"
        )
        moments += [
            f"avg({mean}) AS mean_{name}",
            f"avg({mean_sq} - pow({mean}, 2)) AS var_{name}",
        ]
    baselines = participant_stats.groupBy(*CONVERSATION_KEY).agg(
        F.expr("sum(conversations - 1) AS history"), *map(F.expr, moments)
    )

    def zscore_sql(name: str) -> str:
        return f"round(({name} - nvl(mean_{name}, 0)) / sqrt(nvl(var_{name}, 1)), 6)"

    deviations = features.join(baselines, CONVERSATION_KEY, "left").selectExpr(
        *CONVERSATION_KEY,
        "nvl(history, 0) AS baseline_size",
        *(
            f"{zscore_sql(name)} AS {factor}_deviation"
            for factor, name in ANOMALY_FEATURES.items()
        ),
    )
    sum_of_squares = " + ".join(
        f"pow({factor}_deviation, 2)" for factor in ANOMALY_FEATURES
    )
    magnitudes = ", ".join(
        f"struct(abs({name}_deviation), '{name}' AS aspect)"
        for name in ANOMALY_FEATURES
    )
    return deviations.selectExpr(
        "*",
        f"sqrt(({sum_of_squares}) / {len(ANOMALY_FEATURES)}) AS anomaly_score",
        f"greatest({magnitudes}).aspect AS main_factor",
    )
