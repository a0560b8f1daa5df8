"""Test the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_plan_text, collect_rows
from threadtrace.jobs.export import build_ordered_messages
from threadtrace.queries import inputs
from threadtrace.queries.catalog import QUERIES
from threadtrace.session import overridden
from threadtrace.settings import DEFAULT_EXPORT_SETTINGS
from threadtrace.sources.deliveries import ValidatedDeliveries

CORE_QUERIES = [
    "read_raw_export",
    "transform_export",
    "conversation_summary",
    "conversations_with_deleted_messages",
    "participant_activity",
    "conversation_volume",
    "timeline_activity",
    "message_time_gaps",
    "conversation_duration",
    "burst_activity",
    "sort_messages",
    "hold_scope",
    "search_term_hits",
]


@pytest.fixture
def plan_of(spark, awkward_case):
    def explain(name: str) -> str:
        large_input_conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
        with overridden(spark, large_input_conf):
            return get_plan_text(QUERIES[name](spark, awkward_case))

    return explain


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_core_queries_avoid_unscalable_operators(plan_of, either_tuning, name):
    disallowed_operators = "Python|MapIn|SinglePartition|Cartesian|NestedLoop|Broadcast"
    assert not re.search(disallowed_operators, plan_of(name))


def test_files_are_split_into_records_without_a_shuffle(plan_of):
    assert get_shuffled_columns(plan_of("read_raw_export")) == []


@pytest.mark.parametrize(
    ("name", "times"), [("transform_export", 1), ("conversation_summary", 0)]
)
def test_message_text_shuffle_count(plan_of, either_tuning, name, times):
    shuffles = get_shuffled_columns(plan_of(name))
    assert shuffles and sum("col2#" in columns for columns in shuffles) == times


@pytest.mark.parametrize("name", ["transform_export", "configured_transform"])
def test_sliced_records_use_one_full_scan_and_one_filtered_scan(
    plan_of, finely_sliced, name
):
    scan_filters = re.findall(
        r"export_records.parquet\]\n(PushedFilters.*)?", plan_of(name)
    )
    assert (
        len(scan_filters) == 2
        and sum("In(export_id" in filters for filters in scan_filters) == 1
    )


def test_export_job_validates_files_once_and_shuffles_text_once(
    spark, awkward_case, either_tuning
):
    validated = ValidatedDeliveries.of(inputs.read_case_deliveries(spark, awkward_case))
    plan = get_plan_text(build_ordered_messages(validated, DEFAULT_EXPORT_SETTINGS))
    assert "isValid" in get_plan_text(inputs.read_case_deliveries(spark, awkward_case))
    assert "isValid" not in plan + get_plan_text(validated.quarantine) + get_plan_text(
        validated.files
    )
    assert (
        sum(
            bool(re.search("content#|col2#|text#", columns))
            for columns in get_shuffled_columns(plan)
        )
        == 1
    )


def test_cut_is_set_only_for_blocks_spanning_multiple_slices(
    spark, awkward_case, finely_sliced
):
    records = inputs.read_raw_exports(spark, awkward_case).numbered_with_cuts()
    spans_slices = F.count_distinct("_slice") > 1
    blocks = records.groupBy("export_id", "conv_seq").agg(
        spans_slices, F.every(F.isnotnull("cut"))
    )
    assert {row[2:] for row in collect_rows(blocks)} == {(True, True), (False, False)}


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("conversations_with_deleted_messages")
    pruned_schema = "export_id:bigint,conversation_uid:string,message_status:string"
    assert f"ReadSchema: struct<{pruned_schema}>" in plan
    assert re.search(r"PushedFilters: .*\(message_status,deleted\)", plan)
    assert "ReadSchema: struct<conversation_datetime:timestamp_ntz>" in plan_of(
        "timeline_activity"
    )


def test_triage_queue_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("triage_queue"))
