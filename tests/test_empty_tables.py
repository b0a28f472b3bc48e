"""Tests that every query runs on empty input tables."""

import pytest

from claimbook.plans import all_plans
from tests.support.tables import collect_tuples, write_tables

# These reports return one row per table or column, regardless of the input data.
FIXED_ROW_COUNTS = {
    "approx_distinct_statistics": 42,
    "full_rebuild": 14,
    "referential_integrity_audit": 17,
    "table_statistics": 4,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", all_plans())
def test_query_on_empty_tables(spark, empty, name):
    assert len(collect_tuples(all_plans()[name](spark, empty))) == FIXED_ROW_COUNTS.get(
        name, 0
    )
