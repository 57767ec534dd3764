"""Tests comparing each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plotlex.queries import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

CASES = [
    *[("sample", name) for name in WITH_SQL],
    *[("odd", name) for name in WITH_SQL],
    *[("empty", name) for name in QUERIES],
]


def check(spark, tables_dir: str, name: str) -> None:
    query = QUERIES[name]
    result = query.run(spark, tables_dir)
    if query.sql:
        assert_matches_sql(result, query.sql, tables_dir)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, large_scale, data_dir, odd_dir, empty_dir):
    """Yield a future per selected case, run concurrently as each mostly waits on query planning."""
    setups = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "odd": (large_scale, odd_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(check, *setups[case[0]], case[1]) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_returns_expected_rows(outcomes, tables, name):
    outcomes[tables, name].result()


def test_every_query_has_a_description():
    assert all(query.purpose.endswith(".") for query in QUERIES.values())
