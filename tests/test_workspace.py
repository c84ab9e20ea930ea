"""Tests for the lifecycle and cleanup of intermediate tables."""

import pytest

from tests.helpers import assert_same_rows, tables_left
from vaxlake.sources.folders import Folder
from vaxlake.workspace import enclosed_tables, materialize, run_concurrently


def is_materialized(df):
    return all(Folder(df.sparkSession, file).exists() for file in df.inputFiles())


def test_result_outlives_its_scope_but_not_parent_scope(spark):
    with tables_left(spark) as remaining_tables, enclosed_tables(
        spark
    ) as keep_outer_result:
        with enclosed_tables(spark) as keep_inner_result:
            temp_df = materialize(spark.range(3))
            inner_df = keep_inner_result(temp_df.filter("id > 0"))
        assert is_materialized(inner_df) and not is_materialized(temp_df)
        outer_df = keep_outer_result(inner_df.filter("id > 1"))
    assert not is_materialized(inner_df) and len(remaining_tables) == 1
    assert_same_rows(outer_df, [(2,)])


def test_failed_scope_cleans_up_and_does_not_track_later_tables(spark):
    with tables_left(spark) as remaining_tables, pytest.raises(
        KeyError
    ), enclosed_tables(spark):
        materialize(spark.range(3))
        raise KeyError
    assert remaining_tables == []
    with tables_left(spark) as remaining_tables:
        materialize(spark.range(3))
    assert [name.partition("-")[0] for name in remaining_tables] == ["table"]


def test_scope_preserves_existing_tables_and_tables_from_other_threads(spark):
    existing_df = materialize(spark.range(1))
    with enclosed_tables(spark):
        (other_thread_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(1))]
        )
    assert_same_rows(existing_df.union(other_thread_df), [(0,), (0,)])
