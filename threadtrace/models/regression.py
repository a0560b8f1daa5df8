"""Logistic regression models for conversation relevance and deletion risk."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.models.convergence import MAX_ITERATIONS, require_converged
from threadtrace.models.features import as_vector, build_conversation_features
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.sources.tables import single_row_df
from threadtrace.sources.workspace import materialize, release

RISK_FEATURES = ("log_messages", "log_participants", "burst_share", "off_hours")
PRIORITY_FEATURES = (
    *RISK_FEATURES,
    "log_duration",
    "deleted_share",
    "has_deletion",
    "has_time",
    "weekend",
)
# Hold out entire exports to prevent label leakage between conversations in the same export.
_IS_HOLDOUT = "pmod(export_id, 5) = 0"
_L2_PENALTY = 0.01
# Coefficients are reproducible well beyond this precision, regardless of task completion order.
_COEFFICIENT_DIGITS = 5
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class LogisticFit:
    """Fitted ``coefficients`` by feature, plus ``intercept``; empty unless both classes occur."""

    examples: int
    positives: int
    coefficients: dict[str, float]

    def probability(self) -> Column:
        if not self.coefficients:
            return F.lit((self.positives + 1) / (self.examples + 2))
        terms = (
            f"{weight}D" if name == "intercept" else f"{weight}D * {name}"
            for name, weight in self.coefficients.items()
        )
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, standardize: bool
) -> LogisticFit:
    """Minimise mean log loss plus 0.005 times the squared weights; the intercept is unpenalized.

    Duplicate examples are first aggregated into weighted rows, so each iteration scans less data.
    """
    examples = materialize(
        df.groupBy(*feature_cols, F.expr(f"double({label_col}) AS label")).count()
    )
    class_counts = dict(examples.groupBy("label").sum("count").collect())
    coefficients = {}
    if len(class_counts) == 2:
        regression = LogisticRegression(
            weightCol="count",
            regParam=_L2_PENALTY,
            standardization=standardize,
            tol=1e-7,
            maxIter=MAX_ITERATIONS,
        )
        model = regression.fit(
            examples.select(as_vector(feature_cols), "label", "count")
        )
        require_converged("Logistic regression", model.summary.totalIterations)
        fitted = zip(
            [*feature_cols, "intercept"],
            [*model.coefficients.toArray(), model.intercept],
        )
        coefficients = {
            name: round(float(value), _COEFFICIENT_DIGITS) for name, value in fitted
        }
    release(examples)
    return LogisticFit(
        sum(class_counts.values()), class_counts.get(1.0, 0), coefficients
    )


def deletion_risk_factors(messages: DataFrame) -> DataFrame:
    """Regress whether a conversation has a deletion on its size, participants, pace and timing."""
    timestamped = build_conversation_features(messages).filter("has_time = 1")
    fit = fit_logistic(timestamped, RISK_FEATURES, "has_deletion", standardize=False)
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(fit.coefficients.get(term)).cast("double").alias("coefficient"),
        )
        for term in (*RISK_FEATURES, "intercept")
    ]
    return single_row_df(messages.sparkSession).select(
        F.inline(F.array(*terms)),
        F.lit(fit.examples).cast("long").alias("conversation_count"),
    )


def review_priorities(messages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Predict each conversation's probability of relevance from the existing review verdicts.

    A conversation's ``label`` is its latest non-null verdict. One export in five is ``held_out`` of
    training so that ``evaluate_holdout`` can measure ranking quality.
    """
    latest_labels = (
        verdicts.filter("relevant IS NOT NULL")
        .groupBy(*CONVERSATION_KEY)
        .agg(F.expr("max_by(relevant, struct(reviewed_at, review_id)) AS label"))
    )
    labelled = (
        build_conversation_features(messages)
        .join(latest_labels, CONVERSATION_KEY, "left")
        .withColumn("held_out", F.expr(_IS_HOLDOUT))
    )
    training = labelled.filter("label IS NOT NULL AND NOT held_out")
    fit = fit_logistic(training, PRIORITY_FEATURES, "label", standardize=True)
    score = fit.probability().alias("score")
    return labelled.select(*CONVERSATION_KEY, "label", "held_out", score)


@dataclass(frozen=True)
class RankingQuality:
    """``auc`` is the fraction of (relevant, irrelevant) pairs ranked correctly; ties count half."""

    relevant: int
    irrelevant: int
    auc: float | None


def evaluate_holdout(scores: DataFrame) -> RankingQuality:
    """Compute the AUC of ``review_priorities`` on the holdout set, using binned scores."""
    histogram = (
        scores.filter("held_out AND label IS NOT NULL")
        .groupBy(F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.expr("count_if(label)"), F.expr("count_if(NOT label)"))
    )
    relevant = irrelevant = concordant_pairs = 0
    for _, positives, negatives in sorted(histogram.collect()):
        concordant_pairs += positives * (irrelevant + negatives / 2)
        relevant = relevant + positives
        irrelevant = irrelevant + negatives
    pairs = relevant * irrelevant
    return RankingQuality(
        relevant, irrelevant, concordant_pairs / pairs if pairs else None
    )
