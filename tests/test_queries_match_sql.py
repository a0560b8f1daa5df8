"""Check that queries with exact results match their reference SQL."""

import pytest

from tests.helpers import to_multiset, connect_duckdb
from threadtrace.queries import check_sql, steps
from threadtrace.queries.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in check_sql.names()]
STEP_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ == steps.__name__
]


def assert_matches_sql(spark, name: str, case_dir: str) -> None:
    result = QUERIES[name](spark, case_dir)
    with connect_duckdb(case_dir) as connection:
        expected = connection.sql(check_sql.load_sql(name))
        assert result.columns == expected.columns
        actual_rows = to_multiset(result)
        expected_rows = to_multiset(expected.fetchall())
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})


@pytest.mark.parametrize("name", STEP_QUERIES)
def test_step_query_matches_reference_sql(spark, name, awkward_case):
    assert_matches_sql(spark, name, awkward_case)
