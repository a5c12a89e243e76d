"""Validate every named query against its DuckDB reference SQL or a brute-force check, on three datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.plans import catalog
from tests import exact_answers
from tests.support import assert_same_rows, run_duckdb, rows


@pytest.fixture(scope="module", params=["awkward", "empty", "sample"])
def runs(request, spark):
    """Yield the data directory and a future per selected query. Queries run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "runs" in test.fixturenames
    }

    def run_query(name: str):
        return catalog.QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(8)
    yield data_dir, {name: pool.submit(run_query, name) for name in sorted(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(catalog.QUERIES))
def test_query_matches_reference(runs, name):
    data_dir, futures = runs
    result = futures[name].result()
    if reference_sql := catalog.get_reference_sql(name):
        expected = run_duckdb(data_dir, reference_sql)
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
    else:
        getattr(exact_answers, name)(rows(result), data_dir)
