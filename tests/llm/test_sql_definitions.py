"""Verify queries that have a SQL definition against DuckDB."""

import duckdb
import pytest

from eventimpact.definitions import get_sql_definition
from eventimpact.llm import queries
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result = query(spark, sample_dir)
        expected = connection.sql(get_sql_definition(query))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
