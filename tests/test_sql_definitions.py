"""Tests that every query expressible in SQL matches its SQL definition."""

import pytest

from rowmill.queries import get_all_queries, get_sql_definitions
from tests.comparing import assert_tables_equal, run_sql

QUERIES = get_all_queries()
SQL_DEFINITIONS = get_sql_definitions()


def test_every_sql_definition_has_matching_query():
    assert set(SQL_DEFINITIONS) <= set(QUERIES)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, sample_dir), run_sql(SQL_DEFINITIONS[name], sample_dir)
    )


@pytest.mark.usefixtures("as_if_large", "foreign_zone")
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    expected = run_sql(SQL_DEFINITIONS[name], odd_dir)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, empty_dir), run_sql(SQL_DEFINITIONS[name], empty_dir)
    )


EMPTY_INPUT_ROW_COUNTS = {
    "incremental_load": 1,
    "next_batch": 1000,
    "load_from_empty": 200,
    "approx_distinct_counts": 1,
    "audit_summary": 6,
}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SQL_DEFINITIONS)))
def test_non_sql_query_row_counts_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
