"""Test the built-in queries against their reference SQL on realistic, edge-case and empty tables."""

import pytest

from revloom.queries.catalog import all_queries, get_query_sql
from tests.support import assert_matches_sql, get_physical_plan, run_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# These queries run user-supplied Python code by design.
PYTHON_WORKER_QUERIES = {"longest_streak_per_year", "steady_contributor_histories"}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_realistic_tables(spark, sample_dir, name):
    result = QUERIES[name](spark, sample_dir)
    sql = get_query_sql(QUERIES[name])
    assert run_sql(sample_dir, sql).num_rows > 0
    assert_matches_sql(result, sample_dir, sql)

    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert name in PYTHON_WORKER_QUERIES or not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, odd_dir, tiny_slices, name
):
    sql = get_query_sql(QUERIES[name])
    assert run_sql(odd_dir, sql).num_rows > 0
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, get_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_returns_empty_or_zero_results_on_empty_tables(spark, empty_dir, name):
    assert not any(any(row) for row in QUERIES[name](spark, empty_dir).collect())
