"""Test that each query with a plain SQL definition matches its rows, column names and types."""

import pytest

from lagline import plain_sql, queries
from tests.support import assert_same_rows, run_reference_sql

QUERY_NAMES = sorted(set(plain_sql.list_definitions()) & set(queries.__all__))


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    expected = run_reference_sql(name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
