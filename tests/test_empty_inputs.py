"""Test that empty input tables produce empty results rather than errors."""

import pytest

from tests.helpers import submit_selected_tests, write_tables
from vaxlake.queries import all_queries
from vaxlake.queries.cleaning import dose_column_profile
from vaxlake.queries.risk import risk_model_tuning
from vaxlake.sources.tables import SCHEMAS

NON_EMPTY_QUERIES = ("dose_column_profile", "risk_model_tuning")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="module")
def runs(request, spark, empty_dir):
    return submit_selected_tests(
        request, lambda name: all_queries()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in NON_EMPTY_QUERIES]
)
def test_query_is_empty(runs, name):
    assert runs[name].result() == []


def test_profile_still_lists_columns(spark, empty_dir):
    profile = {
        row.column_name: row[1:]
        for row in dose_column_profile(spark, empty_dir).collect()
    }
    assert len(profile) == 16
    assert profile["lot"] == (0, 0, 0, 0, 0, None) and profile["ano"] == (
        0,
        0,
        0,
        0,
        None,
        None,
    )


def test_tuning_still_lists_hyperparameters(spark, empty_dir):
    results = risk_model_tuning(spark, empty_dir).collect()
    assert [(row.n_train, row.validation_auc) for row in results] == [(0, None)] * 6
