"""Test corpus queries that have a SQL equivalent against DuckDB."""

import pytest

from ridetide.llm import queries, sql
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(query(spark, medium_dir), run_sql(SQL_BY_QUERY[query], medium_dir))
