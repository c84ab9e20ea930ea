"""Query plan properties that keep the jobs efficient on a large feed."""

import re

from tests.helpers import get_query_plan
from vaxlake.cleaning.doses import received_before
from vaxlake.queries import catalog, coverage
from vaxlake.queries.inputs import Inputs


def test_coverage_scans_feed_once_with_column_pruning(spark, small_dir):
    plan = get_query_plan(Inputs(spark, small_dir).coverage())
    (feed_scan,) = re.findall(r"ReadSchema: struct<(record_id.*)>", plan)
    assert (
        re.findall(r"(\w+):", feed_scan)
        == "record_id revision mun_raw ano mes doses".split()
    )
    assert "Python" not in plan


def test_records_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_query_plan(Inputs(spark, small_dir).records())
    assert plan.index("row_number(), 1, Partial") < plan.index(
        "hashpartitioning(record_id"
    )


def test_year_filters_are_pushed_down(spark, small_dir):
    assert "EqualTo(ano,2024)" in get_query_plan(
        coverage.lowest_coverage(spark, small_dir)
    )
    filtered_feed = Inputs(spark, small_dir).feed.filter(received_before(2026))
    assert "LessThan(received_at,2026-01-01T00:00)" in get_query_plan(filtered_feed)


def test_catalog_response_is_parsed_once(spark, small_dir):
    assert (
        get_query_plan(catalog.catalog_resources(spark, small_dir)).count("from_json(")
        == 1
    )
