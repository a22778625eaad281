"""Tests comparing each deterministic query with its SQL or pure-Python reference implementation."""

import pytest

from tests.support import plain_forecasts, plain_loading
from tests.support.compare import assert_same_rows
from tillcast.queries import sql
from tillcast.queries.catalog import QUERIES

SQL_STATEMENTS = sql.load_statements()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_loading, plain_forecasts)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_reference(spark, data, name):
    assert_same_rows(QUERIES[name](spark, data.path), data.sql(SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(spark, data, name):
    assert_same_rows(
        QUERIES[name](spark, data.path), list(REFERENCE_IMPLEMENTATIONS[name](data))
    )
