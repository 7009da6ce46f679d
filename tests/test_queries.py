"""Compare each query that has reference SQL with DuckDB, using sample tables plus edge-case rows."""

import pytest

from tests.comparing import assert_tables_equal, run_sql, get_reference_sql
from tillroll.queries.catalogue import all_queries

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(data_dir, get_reference_sql(query))
    )
