"""Check each query against its SQL definition on realistic, edge-case and empty tables."""

import pytest

from riskweave.catalog import queries
from riskweave.definitions import sql_definition
from tests.compare import assert_matches_sql_definition

QUERIES_WITH_SQL = {
    name: query for name, query in queries().items() if sql_definition(query)
}


@pytest.fixture
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(side_by_side, folders, name, tables):
    @side_by_side
    def check(spark, name, tables):
        query = QUERIES_WITH_SQL[name]
        data_dir = folders[tables]
        row_count = assert_matches_sql_definition(
            query(spark, data_dir), query, data_dir
        )
        assert row_count > 0 or tables == "empty"
