"""Tests that the deduplication queries match their reference SQL run in DuckDB."""

import duckdb
import pytest

from forecourt.llm import queries, statements
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    queries.similar_vector_groups: statements.SIMILAR_VECTOR_GROUPS_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_matches_sql(query(spark, sample_dir), connection, SQL_BY_QUERY[query])
