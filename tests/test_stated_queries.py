"""Test that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from claimbook.plans import all_plans, sql
from tests.support.tables import assert_same_rows, run_sql


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(spark, folder, name):
    expected_columns, expected_rows = run_sql(folder, sql.build_statement(name))
    actual_df = all_plans()[name](spark, folder)
    assert actual_df.columns == expected_columns
    assert expected_rows
    assert_same_rows(actual_df, expected_rows)
