"""Check that each query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from millrace.named_queries import QUERIES
from millrace.sql_definitions import load_sql_definition, get_sql_path
from tests.support import assert_same_rows, run_sql

SQL_DEFINED_QUERIES = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual_df = QUERIES[name](spark, data_dir).drop(
        "constraint_message"
    )  # Exclude free text from the comparison.
    expected = run_sql(data_dir, load_sql_definition(QUERIES[name]))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_rows(actual_df, expected)
