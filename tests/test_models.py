"""Tests for the models, using reference solutions, holdout metrics and injected effects."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    timestamp_at,
    to_multiset,
    connect_duckdb,
    make_df,
    make_message,
    collect_rows,
    select,
)
from threadtrace.jobs.review_delivery import write_review_priorities
from threadtrace.models import anomalies, change_points, clusters, regression
from threadtrace.queries import check_sql, inputs, statistics
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.settings import DELETED_MARKER
from threadtrace.sources.tables import read_table


def reference_features(case_dir: str):
    with connect_duckdb(case_dir) as connection:
        return connection.sql(
            f"""SELECT export_id, conversation_uid, count(*) AS total_messages,
                    ln(1 + count(*)) AS log_messages,
                    ln(1 + count(DISTINCT sender_email)) AS log_participants,
                    ln(1 + coalesce(sum(time_gap_seconds), 0)) AS log_duration,
                    count(*) FILTER (time_gap_seconds <= 60) / count(*) AS burst_share,
                    avg((message_status = 'deleted')::INT) AS deleted_share,
                    min(conversation_datetime) AS start,
                    (isodow(start) > 5 OR hour(start) NOT BETWEEN 8 AND 17)::DOUBLE AS off_hours
                FROM ({check_sql.load_sql("messages_with_gaps")})
                WHERE conversation_uid IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
        ).df()


@pytest.mark.parametrize("case", ["sample_case", "awkward_case"])
def test_risk_factors_match_newton_solution(spark, request, case):
    case_dir = request.getfixturevalue(case)
    features = reference_features(case_dir).dropna()
    design = np.c_[features[list(regression.RISK_FEATURES)], np.ones(len(features))]
    labels = (features.deleted_share > 0).to_numpy()
    weights, penalty = np.zeros(5), np.diag([0.01] * 4 + [0])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probabilities - labels) / len(features) + penalty @ weights
        )
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            features
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    assert collect_rows(statistics.deletion_risk_factors(spark, case_dir)) == [
        (term, pytest.approx(weight, abs=0.002), len(features))
        for term, weight in zip([*regression.RISK_FEATURES, "intercept"], weights)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_risk_factors_are_null_without_both_classes(spark, count):
    messages_df = make_df(
        spark, "stored_messages", [make_message(n, block=n + 1) for n in range(count)]
    )
    assert [
        row[1:] for row in collect_rows(regression.deletion_risk_factors(messages_df))
    ] == [(None, count)] * 5


def test_constant_features_yield_intercept_only_model(spark):
    rows = [
        make_message(n, text=text, block=n)
        for n, text in enumerate([DELETED_MARKER, *"abc"], 1)
    ]
    coefficients_df = regression.deletion_risk_factors(
        make_df(spark, "stored_messages", rows)
    )
    expected = [0, 0, 0, 0, np.log(1 / 3)]
    assert [row[1] for row in collect_rows(coefficients_df)] == pytest.approx(
        expected, abs=0.002
    )


def test_priorities_rank_holdout_set_without_label_leakage(
    spark, sample_case, tmp_path
):
    messages_df = inputs.messages(spark, sample_case)
    labels_df = read_table(spark, sample_case, "review_labels")
    scores_df, metrics = write_review_priorities(messages_df, labels_df, tmp_path)
    holdout_rows = collect_rows(scores_df.where("held_out").select("label", "score"))
    pos_scores, neg_scores = (
        np.array([s for label, s in holdout_rows if label is target])
        for target in (True, False)
    )
    auc = np.mean(
        (pos_scores[:, None] > neg_scores) + (pos_scores[:, None] == neg_scores) / 2
    )
    assert auc > 0.8
    assert (metrics.relevant, metrics.irrelevant) == (len(pos_scores), len(neg_scores))
    assert metrics.auc == pytest.approx(auc, abs=0.001)
    assert (
        spark.read.parquet(str(tmp_path / "ranking_quality")).first().auc == metrics.auc
    )

    flipped_labels_df = labels_df.withColumn(
        "relevant", F.expr("relevant != (export_id % 5 = 0)")
    )
    rerun_df = regression.review_priorities(
        messages_df.repartition(3), flipped_labels_df
    )
    assert to_multiset(rerun_df.drop("label")) == to_multiset(scores_df.drop("label"))


def test_priorities_use_latest_non_null_label(spark, any_case):
    expected = select(
        any_case,
        """SELECT export_id, conversation_uid,
               arg_max(relevant, (reviewed_at, review_id)) FILTER (relevant IS NOT NULL),
               export_id % 5 = 0
           FROM stored_messages LEFT JOIN review_labels USING (export_id, conversation_uid)
           WHERE conversation_uid IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_rows(statistics.review_priority_model(spark, any_case))
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)
    assert all(0 <= score <= 1 for *_, score in actual)


def test_priorities_are_equal_with_single_class_labels(spark, awkward_case):
    labels_df = read_table(spark, awkward_case, "review_labels").where("relevant")
    scores_df = regression.review_priorities(
        inputs.messages(spark, awkward_case), labels_df
    )
    assert len({score for *_, score in collect_rows(scores_df)}) == 1


@pytest.mark.parametrize("case", ["sample_case", "awkward_case"])
def test_clusters_are_compact_converged_and_deterministic(spark, request, case):
    case_dir = request.getfixturevalue(case)
    features = reference_features(case_dir)
    points = features[list(clusters.CLUSTER_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result_df = statistics.conversation_behavior_clusters(spark, case_dir)
    actual = result_df.orderBy(CONVERSATION_KEY).toPandas()
    assert list(actual.total_messages) == list(features.total_messages)
    assert set(actual.cluster) == set(range(5))
    centroids = np.array(
        [points[actual.cluster == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        distances[actual.index, actual.cluster], abs=1e-6
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.99
    assert np.mean(actual.distance**2) <= 2.4
    rerun_df = clusters.behavior_clusters(
        inputs.messages(spark, case_dir).repartition(3)
    )
    assert to_multiset(rerun_df) == to_multiset(result_df)


@pytest.mark.parametrize(
    "sizes", [[], [1], [2, 2, 2], [1, 2, 2, 3], [*[1] * 200, 2, 3, 4, 5]]
)
def test_cluster_count_matches_distinct_feature_vectors(spark, sizes):
    rows = [
        make_message(10 * n + m, block=n)
        for n, size in enumerate(sizes, 1)
        for m in range(size)
    ]
    actual = collect_rows(
        clusters.behavior_clusters(make_df(spark, "stored_messages", rows))
    )
    assert (
        len({row[3] for row in actual})
        == len({row[2:4] for row in actual})
        == len(set(sizes))
    )
    assert [row[4] for row in actual] == pytest.approx([0] * len(sizes), abs=1e-6)


def test_anomaly_scores_are_relative_to_participant_baseline(spark):
    def make_conversation(conv_seq, sender, suspicious):
        hours, text = (11, DELETED_MARKER) if suspicious else (0, "hello")
        return [
            make_message(
                10 * conv_seq + n, sender, text, timestamp_at(n, hours=hours), conv_seq
            )
            for n in range(3)
        ]

    conversations = [
        make_conversation(conv_seq, "day@a.test", suspicious=conv_seq == 1)
        for conv_seq in range(1, 21)
    ]
    conversations += [
        make_conversation(conv_seq, "night@a.test", suspicious=True)
        for conv_seq in range(21, 41)
    ]
    messages_df = make_df(
        spark, "stored_messages", [row for rows in conversations for row in rows]
    )
    first, second = (
        anomalies.anomaly_scores(messages_df).orderBy(F.desc("anomaly_score")).take(2)
    )
    assert (first.conversation_uid, first.baseline_size) == ("APD1-1", 19)
    assert first.main_factor in ("hours", "deletions") and first.deletions_deviation > 2
    assert first.anomaly_score > 5 * second.anomaly_score


def test_every_conversation_gets_a_finite_anomaly_score(spark, any_case):
    scores = statistics.conversation_anomaly_scores(spark, any_case).toPandas()
    assert len(scores) == len(reference_features(any_case))
    assert np.isfinite(scores.anomaly_score).all()


def test_detects_sustained_changes_and_ignores_transient_ones(spark):
    rng = Random(0)
    rows = [make_message(0, "steady", time=timestamp_at(days=-19_000))]
    for day in range(120):
        sender_profiles = {
            "steady": (3, 0, 0.1),
            "busier": (12 if day >= 50 else 2, 0, 0.1),
            "gone": (4 if day < 70 else 0, 0, 0.1),
            "episode": (15 if 20 <= day < 55 else 2, 0, 0.1),
            "night owl": (3, 10 if day >= 63 else 0, 0.1),
            "deleter": (8, 0, 0.9 if day >= 40 else 0.05),
        }
        for sender, (
            base_volume,
            hour_offset,
            deletion_rate,
        ) in sender_profiles.items():
            for _ in range(base_volume and base_volume + rng.randint(-1, 1)):
                text = DELETED_MARKER if rng.random() < deletion_rate else "hello"
                rows.append(
                    make_message(
                        len(rows),
                        sender,
                        text,
                        timestamp_at(days=day, hours=hour_offset),
                    )
                )
    changes_df = change_points.behavior_change_points(
        make_df(spark, "stored_messages", rows)
    )
    assert to_multiset(
        changes_df.select("sender_email", "metric", "change_date", "direction")
    ) == to_multiset(
        [
            ("busier", "volume", timestamp_at(days=50).date(), "up"),
            ("gone", "volume", timestamp_at(days=70).date(), "down"),
            # The shift starts on Monday (day 63), but the preceding weekend is also off-hours.
            ("night owl", "off_hours_share", timestamp_at(days=61).date(), "up"),
            ("deleter", "deletion_rate", timestamp_at(days=40).date(), "up"),
        ]
    )


def generate_daily_messages(spark, volumes: dict[str, list[int]]):
    """Generate messages at each sender's daily volumes, with pseudorandom hours and about 10% deleted."""
    return (
        spark.createDataFrame(
            pa.table({"sender_email": list(volumes), "days": list(volumes.values())})
        )
        .selectExpr("sender_email", "posexplode(days) AS (day, volume)")
        .selectExpr("*", "posexplode(array_repeat(0, int(volume)))")
        .selectExpr(
            "sender_email",
            f"""TIMESTAMP_NTZ '{timestamp_at(0).date()}'
                + make_dt_interval(day, pmod(hash(sender_email, day, pos), 24))
                AS conversation_datetime""",
            "if(xxhash64(sender_email, day, pos) % 10 = 0, 'deleted', 'normal') AS message_status",
        )
    )


def test_detects_multiple_change_points_with_segment_levels(spark):
    levels_by_sender = {"rising": (2, 10, 40), "settling": (5, 30, 12)}
    volumes = {
        sender: [n + (-1) ** day for n in levels for day in range(40)]
        for sender, levels in levels_by_sender.items()
    }
    changes_df = change_points.behavior_change_points(
        generate_daily_messages(spark, volumes)
    )
    assert to_multiset(
        changes_df.select("sender_email", "change_date", "level_before", "level_after")
    ) == to_multiset(
        (sender, timestamp_at(days=40 * n).date(), levels[n - 1], levels[n])
        for sender, levels in levels_by_sender.items()
        for n in (1, 2)
    )


def test_change_point_false_positives_are_rare_on_stationary_series(spark):
    rng = np.random.default_rng(0)
    volumes = {
        str(n): rng.poisson([0.3, 1, 3, 8][n % 4], 120).tolist() for n in range(1000)
    }
    assert (
        change_points.behavior_change_points(
            generate_daily_messages(spark, volumes)
        ).count()
        <= 1
    )


def test_change_points_respect_minimum_segment_length(spark, any_case):
    for change in statistics.behavior_change_points(spark, any_case).collect():
        assert min(change.days_before, change.days_after) >= 14
