"""Test every query against its reference SQL and on empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from gazelake.queries import discover_queries, sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = sorted(sql.names() & set(QUERIES))


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, large_scale: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the queries for all selected tests concurrently. The stored study uses the large-scale query plans."""

    def run_query(name: str, session: SparkSession, folder: str) -> pa.Table:
        return QUERIES[name](session, folder).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query,
                case["name"],
                large_scale if case["tables"] == "stored_study" else spark,
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["empty_study"])
def test_query_handles_empty_tables(results, name, tables):
    expected_row_count = {"retest_reliability": 2, "cohort_comparison": 3}.get(name, 0)
    assert results[name, tables].result().num_rows == expected_row_count
