"""Check that every query with an equivalent SQL statement returns the same result as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from scorebook.catalog import discover_queries
from scorebook.plain_sql import read_query_sql
from tests.support.compare import assert_equals_sql
from tests.support.spark import run_side_by_side

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if read_query_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(spark, folder):
    with run_side_by_side(QUERIES_WITH_SQL, spark, folder) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(folder, results, name):
    assert_equals_sql(
        results[name].result(), folder, read_query_sql(QUERIES_WITH_SQL[name])
    )
