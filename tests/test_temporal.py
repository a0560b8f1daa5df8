import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    timestamp_at,
    to_multiset,
    make_df,
    make_message,
    get_plan_text,
    collect_rows,
    select,
)
from threadtrace.jobs.analyses import build_temporal_analysis
from threadtrace.operators.slices import SkewedGroups
from threadtrace.plans import temporal
from threadtrace.plans.conversations import group_by_conversation
from threadtrace.queries import check_sql, inputs
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.session import overridden


def make_conversation_df(spark, *timestamps):
    return make_df(
        spark,
        "stored_messages",
        [make_message(n, time=t) for n, t in enumerate(timestamps, 1)],
    )


def test_burst_threshold_is_inclusive_with_microsecond_precision(spark):
    messages = make_conversation_df(
        spark, timestamp_at(120.000001), None, timestamp_at(0), timestamp_at(60)
    )
    gaps = temporal.ordered_time_gaps(messages).select(
        "message_sequence", "time_gap_seconds"
    )
    assert collect_rows(gaps) == [(3, None), (4, 60.0), (1, 60.000001), (2, None)]
    assert collect_rows(temporal.burst_activity(messages)) == [
        (1, "APD1-1", 1, 4, 0.25, 60)
    ]
    assert collect_rows(temporal.burst_episodes(messages)) == [
        (1, "APD1-1", timestamp_at(0), timestamp_at(60), 2, 1, 0)
    ]


def test_ordered_time_gaps_are_sorted_across_partitions(
    spark, awkward_case, either_tuning
):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        gaps = temporal.ordered_time_gaps(inputs.messages(spark, awkward_case))
        actual = collect_rows(gaps)
    assert actual == select(
        awkward_case,
        f"""SELECT {", ".join(gaps.columns)} FROM ({check_sql.load_sql("messages_with_gaps")})
            ORDER BY export_id, conversation_uid, conversation_datetime, message_sequence, row_num,
                time_gap_seconds DESC NULLS FIRST""",
    )


@pytest.mark.parametrize("threshold", [0, 1, 59, 61, 3600])
def test_bucketed_burst_counts_match_per_message_flags(spark, awkward_case, threshold):
    messages = inputs.messages(spark, awkward_case)
    flagged_df = temporal.with_burst_flag(temporal.with_time_gaps(messages), threshold)
    burst_counts = temporal.burst_activity(messages, threshold)
    assert to_multiset(
        burst_counts.select(*CONVERSATION_KEY, "burst_message_count")
    ) == to_multiset(
        group_by_conversation(flagged_df).agg(F.count_if("is_burst_message"))
    )


def test_skew_detection_runs_once_for_all_feature_tables(
    spark, awkward_case, either_tuning, monkeypatch
):
    calls = []
    original_counted_in = SkewedGroups.counted_in
    rows_by_table = {}
    monkeypatch.setattr(
        SkewedGroups,
        "counted_in",
        lambda *args: calls.append(args) or original_counted_in(*args),
    )

    def capture_rows(name, df):
        rows_by_table[name] = collect_rows(df)

    build_temporal_analysis().run(inputs.messages(spark, awkward_case), capture_rows)
    assert len(calls) == 1 and len(rows_by_table) == 3
    for name, rows in rows_by_table.items():
        assert to_multiset(rows) == to_multiset(
            select(awkward_case, check_sql.load_sql(name))
        )
        keys = [row[:2] for row in rows if row[1] is not None]
        assert keys == sorted(keys)


def test_durations_and_bursts_reuse_time_gap_partitioning(spark, awkward_case):
    shuffles = {}

    def capture_shuffles(name, df):
        shuffles[name] = re.findall(
            r"partitioning\(.*ENSURE_REQUIREMENTS", get_plan_text(df)
        )
        df.write.format("noop").mode("append").save()

    build_temporal_analysis().run(
        inputs.messages(spark, awkward_case), capture_shuffles
    )
    assert shuffles == dict.fromkeys(build_temporal_analysis().tables, [])


@pytest.mark.parametrize("threshold", [-1, 0.5])
def test_rejects_negative_or_fractional_threshold(spark, threshold):
    with pytest.raises(ValueError, match="whole number of seconds"):
        temporal.burst_activity(make_conversation_df(spark, timestamp_at(0)), threshold)
    with pytest.raises(ValueError, match="whole number of seconds"):
        build_temporal_analysis(threshold)
