"""Check each query that has a reference `.sql` file against the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.comparing import SQL_FILES, assert_matches_sql, connect, read_sql


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(spark, data_dir, name):
    package = SQL_FILES[name].parents[1].name
    query = getattr(import_module(f"forecourt.{package}.queries"), name)
    assert_matches_sql(query(spark, data_dir), connect(data_dir), read_sql(name))
