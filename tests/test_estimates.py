"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import collect_rows, select, write_case
from threadtrace.queries import check_sql, statistics
from threadtrace.schemas import CASE_TABLES

MATTER_FILTER_SQL = "JOIN export_register USING (export_id) WHERE matter_id IS NOT NULL"


@pytest.fixture(scope="module")
def crowded_case(spark, tmp_path_factory) -> str:
    """Build a case with cardinality high enough that the sketches are no longer exact."""
    case_dir = tmp_path_factory.mktemp("crowded")
    write_case(
        case_dir, export_register=[{"export_id": n, "matter_id": 1} for n in range(40)]
    )
    messages_df = spark.range(300_000).selectExpr(
        "id % 40 AS export_id",
        "'APD1-' || id div 200 AS conversation_uid",
        "id AS row_num",
        """CASE WHEN id % 3 = 0 THEN 'bot' WHEN id % 997 < 31 THEN 'busy'
                WHEN id % 997 < 53 THEN 'almost' ELSE string(id) END AS sender_email""",
        """TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, pmod(hash(id), 4000000))
           AS conversation_datetime""",
    )
    empty_df = spark.createDataFrame([], CASE_TABLES["stored_messages"])
    empty_df.unionByName(messages_df, allowMissingColumns=True).toPandas().to_parquet(
        case_dir / "stored_messages.parquet", schema=empty_df.toArrow().schema
    )
    return str(case_dir)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def case(request) -> str:
    return request.getfixturevalue(f"{request.param}_case")


def assert_estimates(
    actual: list[tuple], expected: list[tuple], num_exact_columns: int
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sorted(actual), sorted(expected)):
        assert actual_row[:num_exact_columns] == expected_row[:num_exact_columns]
        assert actual_row[num_exact_columns:] == pytest.approx(
            expected_row[num_exact_columns:], rel=0.04
        )


def test_participant_reach(spark, case):
    expected = select(
        case,
        f"""SELECT sender_email, message_count, conversations_involved, export_count
            FROM ({check_sql.load_sql("refresh_participant_report")})""",
    )
    assert_estimates(
        collect_rows(statistics.approx_participant_reach(spark, case)), expected, 2
    )


def test_active_senders(spark, case):
    expected = select(
        case,
        f"""WITH seen AS (
                SELECT matter_id, sender_email, conversation_datetime::DATE AS day,
                    unnest(range(30))::INT AS ago
                FROM stored_messages {MATTER_FILTER_SQL} AND sender_email IS NOT NULL AND day IS NOT NULL)
            SELECT matter_id, day + ago, count(*) FILTER (ago = 0) AS messages,
                count(DISTINCT sender_email) FILTER (ago = 0), count(DISTINCT sender_email)
            FROM seen GROUP BY ALL HAVING messages > 0""",
    )
    assert_estimates(
        collect_rows(statistics.approx_active_senders(spark, case)), expected, 3
    )


def test_gap_quantiles(spark, case):
    sql = f"""SELECT matter_id, list(time_gap_seconds ORDER BY time_gap_seconds)
              FROM ({check_sql.load_sql("message_time_gaps")})
              {MATTER_FILTER_SQL} AND time_gap_seconds IS NOT NULL GROUP BY ALL"""
    gaps_by_matter = dict(select(case, sql))
    actual = collect_rows(statistics.approx_gap_quantiles(spark, case))
    assert {row[:2] for row in actual} == {
        (matter, len(gaps)) for matter, gaps in gaps_by_matter.items()
    }
    for matter, count, *quantiles in actual:
        for probability, gap in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(gaps_by_matter[matter], gap)
            upper_rank = bisect_right(gaps_by_matter[matter], gap)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count <= probability + 0.005
                and upper_rank / count >= probability - 0.005
            )


def test_heavy_senders(spark, case):
    expected = select(
        case,
        f"""SELECT matter_id, sender_email, count(*), sum(count(*)) OVER (PARTITION BY matter_id)
            FROM stored_messages {MATTER_FILTER_SQL} AND sender_email IS NOT NULL GROUP BY 1, 2""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(statistics.approx_heavy_senders(spark, case))
    }
    for matter, sender, message_count, total in expected:
        if (matter, sender) in actual:
            assert message_count >= 0.015 * total
            assert actual.pop((matter, sender)) == (
                pytest.approx(message_count, abs=0.005 * total),
                total,
            )
        else:
            assert message_count < 0.02 * total
    assert not actual
