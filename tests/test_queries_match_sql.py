"""Test that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyweave.equivalent_sql import get_sql_statement
from tallyweave.named_queries import discover_queries
from tests.support import (
    assert_same_rows,
    large_plans,
    to_sorted_rows,
    run_sql,
    settings,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_sql_statement(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def run_queries_concurrently(spark, request, data_dir: str) -> dict[str, Future]:
    """Run the queries for a fixture's selected tests concurrently, as one query on small tables leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample(spark, request, sample_dir):
    return run_queries_concurrently(spark, request, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(spark, request, awkward_dir):
    with large_plans(spark), settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        return run_queries_concurrently(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(spark, request, empty_dir):
    return run_queries_concurrently(spark, request, empty_dir)


def compare_with_sql(futures: dict[str, Future], name: str, data_dir: str) -> int:
    actual = futures[name].result()
    expected = run_sql(data_dir, get_sql_statement(QUERIES[name]))
    assert actual.column_names == expected.column_names
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_input(on_empty, empty_dir, name):
    compare_with_sql(on_empty, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_on_empty_input(on_empty, name):
    assert on_empty[name].result().num_rows == 0
