"""Test the generic operators against plain Python reference implementations."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, collect_rows
from threadtrace.operators import bursts
from threadtrace.operators import slices as slicing
from threadtrace.operators.intervals import (
    NODE_KEY,
    explode_ancestor_nodes,
    explode_covering_nodes,
)
from threadtrace.operators.numbering import with_position
from threadtrace.operators.pairs import generate_member_pairs
from threadtrace.operators.quantiles import rank_values, value_at_rank
from threadtrace.operators.running import (
    after,
    before,
    cumulative,
    with_group_totals,
    with_running,
)
from threadtrace.session import overridden
from threadtrace.settings import LARGE_GROUP_ROWS, SLICE_ROWS

LARGE_SLICE_CONF = {LARGE_GROUP_ROWS.key: 5000, SLICE_ROWS.key: 1000}
RANDOM = Random(0)
ROWS = [
    (key, position, RANDOM.choice([None, *range(-3, 9)]))
    for key, size in [("hot", 150), (None, 40), ("cold", 3), ("single", 1)]
    for position in RANDOM.sample(range(-100, 200), size)
]


@pytest.fixture
def rows(spark, finely_sliced):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(
            ROWS, "key string, place long, value long"
        ).coalesce(2)


def values(key, predicate=lambda position: True) -> list[int]:
    return [
        value
        for k, position, value in ROWS
        if k == key and predicate(position) and value is not None
    ]


def total(numbers: list[int]) -> int | None:
    return sum(numbers) if numbers else None


@pytest.mark.parametrize("cut", ["not at all", "by number", "by range"])
def test_running_aggregates(rows, cut):
    slices = None
    if cut == "by range":
        rows, slices = slicing.slice_by_range(rows, ["key"], ["place"])
    elif cut != "not at all":
        slices = slicing.slice_by_quantiles(rows, ["key"], "place")
    aggregates = {
        "so_far": cumulative(F.sum, "value"),
        "highest_before": before(F.max, "value"),
        "lowest_after": after(F.min, "value"),
    }
    result = with_running(rows, ["key"], ["place"], slices, **aggregates)
    assert to_multiset(result.select("key", "place", *aggregates)) == to_multiset(
        (
            key,
            position,
            total(values(key, position.__ge__)),
            max(values(key, position.__gt__), default=None),
            min(values(key, position.__lt__), default=None),
        )
        for key, position, _ in ROWS
    )
    sizes = result.groupBy(slicing.partition_keys(["key"], slices)).count()
    assert (max(size for *_, size in collect_rows(sizes)) < 40) == (slices is not None)


def test_small_groups_are_not_sliced(rows):
    assert (
        slicing.slice_by_quantiles(rows.filter("key = 'cold'"), ["key"], "place")
        is None
    )
    skewed_df = rows.filter(slicing.detect_skewed_groups(rows, ["key"]))
    assert {key for key, *_ in collect_rows(skewed_df)} == {"hot", None}


def test_skew_detection_selects_largest_groups_up_to_limit(rows, monkeypatch):
    monkeypatch.setattr(slicing, "MOST_GROUPS", 1)
    skewed_df = rows.filter(slicing.detect_skewed_groups(rows, ["key"]))
    assert {key for key, *_ in collect_rows(skewed_df)} == {"hot"}


def get_slice_sizes(df, slices) -> list[int]:
    return [
        size
        for _, size in collect_rows(
            slices.assign(df).groupBy(slicing.SLICE_COLUMN).count()
        )
    ]


@pytest.mark.parametrize(
    "place", ["id", "id * 4194304", "if(id < 30000, id, id * id * id)"]
)
def test_quantile_slices_are_balanced_for_any_distribution(spark, place):
    records = spark.range(60_000).selectExpr("1 AS key", f"{place} AS place")
    with overridden(spark, LARGE_SLICE_CONF):
        sizes = get_slice_sizes(
            records, slicing.slice_by_quantiles(records, ["key"], "place")
        )
    assert max(sizes) < 2500 and 40 < len(sizes) < 80


def test_slice_size_grows_to_limit_slice_count(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MOST_SLICES", 10)
    records = spark.range(60_000).selectExpr("1 AS key", "id")
    with overridden(spark, LARGE_SLICE_CONF):
        assert (
            5
            < len(
                get_slice_sizes(
                    records, slicing.slice_by_quantiles(records, ["key"], "id")
                )
            )
            < 15
        )


def test_time_buckets_are_sliced_by_row_count_not_calendar_period(spark):
    week_df = spark.range(100_000).selectExpr(
        "1 AS key",
        "id % 500 AS sender",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 6 SECONDS AS conversation_datetime",
        "'normal' AS message_status",
    )
    with overridden(spark, LARGE_SLICE_CONF):
        slices = bursts.plan_bucket_slices(week_df, ["key"], 60)
    sizes = get_slice_sizes(
        bursts.aggregate_time_buckets(week_df, ["key", "sender"], 60), slices
    )
    assert max(sizes) < 2500 and len(sizes) < 130


def test_duplicate_rows_are_distributed_across_range_slices(spark, rows):
    duplicates = spark.range(800, numPartitions=8).selectExpr(
        "'hot' AS key", "1 AS place"
    )
    duplicates, slices = slicing.slice_by_range(duplicates, ["key"], ["place"])
    sizes = [
        size
        for _, size in collect_rows(
            slices.assign(duplicates).groupBy(slicing.SLICE_COLUMN).count()
        )
    ]
    assert sum(sizes) == 800 and max(sizes) <= 200


def test_group_totals(rows):
    slices = slicing.slice_by_hash(rows, ["key"], "place")
    result = with_group_totals(rows, ["key"], slices, total=(F.sum, "value"))
    assert to_multiset(result) == to_multiset(
        (*row, total(values(row[0]))) for row in ROWS
    )


def test_sliced_join(spark, rows):
    labels = spark.sql(
        "VALUES ('hot', 1), ('cold', 2), ('absent', 3) AS labels(key, label)"
    )
    slices = slicing.slice_by_quantiles(rows, ["key"], "place")
    joined_df = slicing.join_sliced(rows, labels, ["key"], slices, "left")
    assert to_multiset(joined_df) == to_multiset(
        (*row, {"hot": 1, "cold": 2}.get(row[0])) for row in ROWS
    )


def test_positions_are_consecutive_across_range_partitions(rows):
    numbered_df = with_position(rows.select("value"), F.desc_nulls_last("value"))
    sorted_values = sorted(
        (value for *_, value in ROWS), key=lambda v: (v is None, -(v or 0))
    )
    assert sorted(collect_rows(numbered_df)) == list(enumerate(sorted_values, 1))


def test_order_statistics(rows):
    rank_exprs = [
        value_at_rank("value", rank)
        for rank in ("1", "17", "value_count", "value_count + 1")
    ]
    stats_df = rank_values(rows, ["key"], "value").groupBy("key").agg(*rank_exprs)
    hot_values = sorted(values("hot"))
    assert collect_rows(stats_df.filter("key = 'hot'")) == [
        ("hot", hot_values[0], hot_values[16], hot_values[-1], None)
    ]


def test_each_pair_of_members_appears_once(spark, finely_sliced):
    groups = {size: range(size) for size in (1, 2, 3, 11)}
    members = [(size, member, size) for size in groups for member in groups[size]]
    members_df = spark.createDataFrame(members, "key int, member int, size int")
    pairs = generate_member_pairs(members_df, ["key"], "member", "size").select(
        "key", "member_a", "member_b"
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert to_multiset(pairs) == to_multiset(expected)


def test_range_join_matches_each_position_exactly_once(spark):
    ranges = list(combinations(range(1, 35), 2))
    covering_nodes = explode_covering_nodes(
        spark.createDataFrame(ranges, "low long, high long"), "low", "high"
    )
    matches = covering_nodes.join(
        explode_ancestor_nodes(spark.range(1, 40), "id"), NODE_KEY
    ).select("low", "high", "id")
    assert to_multiset(matches) == to_multiset(
        (low, high, n) for low, high in ranges for n in range(low, high)
    )
    assert (
        max(
            size
            for *_, size in collect_rows(covering_nodes.groupBy("low", "high").count())
        )
        <= 8
    )
