"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import re

import pytest

from contactloom.registry import expected_sql, named_queries
from tests.support import assert_matches_sql, physical_plan

QUERIES = named_queries()
SQL = expected_sql()


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )
    assert_matches_sql(result, SQL[name], data_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL and name != "profile_sources"]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
