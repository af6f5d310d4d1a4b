"""Check that each query with a SQL definition returns the same rows as that definition."""

import pytest

from cardmill.catalog import discover_queries
from cardmill.definitions import list_definitions, build_definition_sql
from tests.support import assert_same_rows, run_sql, started_queries


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with started_queries(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name in list_definitions()]
)
def test_query_matches_sql_definition(results, data_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(data_dir, build_definition_sql(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
