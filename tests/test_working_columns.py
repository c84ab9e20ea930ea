"""Check that operators' temporary columns never overwrite input columns."""

import pytest
from pyspark.sql.functions import count

from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, settings
from vaxlake.operators.joins import lookup_join, skew_join, with_group_aggregates
from vaxlake.operators.ordering import top_n_per_group
from vaxlake.sources.tables import create_literal_table

ROWS = [(1, 1, "a", "b"), (1, 2, "c", "d"), (2, 3, "e", "f")]


@pytest.fixture
def facts(spark):
    return create_literal_table(
        spark, ROWS, "key int, id int, _SALT string, _position string"
    )


@pytest.mark.parametrize("join", [lookup_join, skew_join])
@pytest.mark.parametrize("changes", [{}, LARGE_SCALE_CONF])
def test_joins_preserve_columns_from_both_sides(spark, facts, join, changes):
    lookup_df = create_literal_table(spark, [(1, "theirs")], "key int, _salt_ string")
    with settings(spark, changes):
        joined = join(facts, lookup_df, ["key"], "left", spread_by=["id"])
        assert joined.columns == [*facts.columns, "_salt_"]
        assert_same_rows(
            joined, [(*row, "theirs" if row[0] == 1 else None) for row in ROWS]
        )


def test_group_aggregates_preserve_input_columns(facts):
    with_counts = with_group_aggregates(
        facts, ["key"], count("*").alias("n"), spread_by=["id"]
    )
    assert_same_rows(with_counts, [(*row, n) for row, n in zip(ROWS, (2, 2, 1))])


def test_top_n_per_group_preserves_input_columns(facts):
    assert_same_rows(top_n_per_group(facts, ["key"], ["id"]), [ROWS[0], ROWS[2]])
    ranked = top_n_per_group(facts, ["key"], ["id"], 2, rank="rank")
    assert_same_rows(ranked, [(*row, rank) for row, rank in zip(ROWS, (1, 2, 1))])
