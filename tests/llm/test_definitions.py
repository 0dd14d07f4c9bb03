"""Check that queries with a SQL definition match the result of running it in DuckDB."""

import duckdb
import pytest

from riskweave.definitions import sql_definition
from riskweave.llm.queries import benchmark_leaks, near_duplicate_groups
from tests.compare import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize("query", [benchmark_leaks, near_duplicate_groups])
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").to_view(
                table_name
            )
        expected = connection.sql(sql_definition(query)).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names and expected.num_rows > 0
    assert_same_rows(to_sorted_rows(result), to_sorted_rows(expected))
