"""Check that every query expressible in plain SQL matches its reference SQL."""

import pytest

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_only_equi_joins,
    assert_same_rows,
    submit_selected_tests,
    settings,
    run_reference_sql,
)
from vaxlake.queries import all_queries, sql

QUERIES = all_queries()

# These use a different code path when nothing can be broadcast and groups span several partitions.
SCALE_DEPENDENT_QUERIES = [
    "coverage_outliers",
    "doses_across_borders",
    "double_entered_doses",
    "low_coverage_pockets",
    "page_links",
    "priority_ranking",
    "rank_correlation_matrix",
    "stream_arrival_windows",
]


def run_query_and_reference(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    return result_df, result_df.toArrow(), run_reference_sql(data_dir, name)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    return submit_selected_tests(
        request, lambda name: run_query_and_reference(spark, data_dir, name)
    )


def assert_matches_reference(result_df, actual, expected):
    assert_only_equi_joins(result_df)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(runs, name):
    assert_matches_reference(*runs[name].result())


@pytest.mark.parametrize("name", SCALE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_without_broadcasts(spark, odd_dir, name):
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_reference(*run_query_and_reference(spark, odd_dir, name))
