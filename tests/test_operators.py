"""Tests for join, ordering, statistics and sampling operators on skewed, partitioned data."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from tests.brute_force import group_by_key
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, get_query_plan, settings
from vaxlake.operators import joins, ordering, statistics
from vaxlake.operators.sampling import stratified_sample
from vaxlake.sources.tables import create_literal_table

_random = random.Random(3)
_KEYS = ["hot"] * 5 + ["a", "b", None]
ROWS = [
    (row_id, _random.choice(_KEYS), _random.choice([0.0, _random.random()]))
    for row_id in range(2000)
] + [(2000, "alone", 0.25)]


@pytest.fixture
def rows(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield create_literal_table(spark, ROWS, "id int, key string, value double")


@pytest.fixture
def names(spark):
    return create_literal_table(
        spark, [("hot", 1), ("a", 2), ("a", 3), ("z", 4)], "key string, name int"
    )


@pytest.mark.parametrize("join", [joins.lookup_join, joins.skew_join])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(rows, names, join, how):
    joined_df = join(rows, names, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, rows.join(names, "key", how))
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == "hot"
    )
    assert max(partition_counts.values()) < 0.45 * partition_counts.total()


def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, names):
    duplicates_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id >= 0, 'hot', '') AS key"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = joins.lookup_join(duplicates_df, names, ["key"], spread_by=["key"])
        partition_counts = Counter(joined_df.select(spark_partition_id()).collect())
    assert (
        partition_counts.total() == 6400
        and max(partition_counts.values()) < 0.45 * 6400
    )


def test_fits_in_broadcast_respects_threshold(spark, names):
    assert joins.fits_in_broadcast(names)
    assert not joins.fits_in_broadcast(spark.range(10**9))
    with settings(spark, LARGE_SCALE_CONF):
        assert not joins.fits_in_broadcast(names)


def test_input_that_is_large_after_explode_or_decompression_is_not_broadcast(
    spark, tmp_path
):
    key_expr = "concat(repeat('x', 70), number) AS key"
    exploded_df = (
        spark.range(1)
        .selectExpr("explode(sequence(id, 999999)) AS number")
        .selectExpr(key_expr)
    )
    spark.range(10**6).selectExpr("repeat('x', 70) AS key").write.parquet(
        str(tmp_path / "packed")
    )
    facts_df = spark.range(10**9).selectExpr("id", "string(id) AS key")
    for right_df in (exploded_df, spark.read.parquet(str(tmp_path / "packed"))):
        assert "Broadcast" not in get_query_plan(
            joins.skew_join(facts_df, right_df, ["key"], spread_by=["id"])
        )
    assert joins.prefilter_by_keys(facts_df, exploded_df) is facts_df
    assert "Broadcast" in get_query_plan(
        joins.prefilter_by_keys(facts_df, exploded_df.limit(10))
    )


def test_group_aggregates_match_window_function(rows):
    result_df = joins.with_group_aggregates(
        rows, ["key"], F.min("id").alias("least"), spread_by=["id"]
    )
    expected_df = rows.dropna().withColumn(
        "least", F.min("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(result_df.select(expected_df.columns), expected_df)


def test_require_unique_rejects_duplicate_keys(names):
    joins.require_unique(names, ["name"])
    with pytest.raises(ValueError, match="key must be unique"):
        joins.require_unique(names, ["key"])


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_window_function(rows, by):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "id", F.sum("id").over(window.orderBy(*order_by)), F.sum("id").over(window)
    )
    result_df = ordering.with_running_totals(rows, by, order_by, amount=col("id"))
    assert_same_rows(result_df.select("id", "amount", "amount_total"), expected_df)


def test_batch_deduplication_shrinks_hot_group_and_keeps_top_row(rows):
    deduplicated_df = ordering.deduplicate_within_batches(rows.dropna(), ["key"], "id")
    assert deduplicated_df.where("key = 'hot'").count() <= 4
    top_row_dfs = (
        ordering.top_n_per_group(df, ["key"], [desc("id")])
        for df in (deduplicated_df, rows.dropna())
    )
    assert_same_rows(*top_row_dfs)


def test_exact_quantiles_match_numpy(rows):
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    expected = [
        (
            key,
            *np.quantile(
                [row[2] for row in group], list(probabilities.values())
            ).tolist(),
        )
        for key, group in group_by_key(ROWS, lambda row: row[1]).items()
    ]
    assert_same_rows(
        statistics.exact_quantiles(rows, ["key"], "value", **probabilities), expected
    )


def test_tied_values_get_mean_rank(rows):
    values = pd.Series([row[2] for row in ROWS])
    assert_same_rows(
        statistics.mean_ranks(rows, [], "value"), set(zip(values, values.rank()))
    )


def test_area_under_roc_counts_ties_as_half(rows):
    expected = []
    for key, group in group_by_key(ROWS, lambda row: row[1]).items():
        positives, negatives = (
            [row[2] for row in group if row[0] % 2 == label] for label in (1, 0)
        )
        pair_scores = (np.sign(np.subtract.outer(positives, negatives)) + 1) / 2
        expected.append((key, float(pair_scores.mean()) if pair_scores.size else None))
    labelled_df = rows.withColumn("label", col("id") % 2)
    assert_same_rows(
        statistics.area_under_roc(labelled_df, ["key"], "value", "label"), expected
    )


def test_least_squares_excludes_groups_without_unique_solution(spark):
    points = [(1.0, 5.0), (2.0, 3.0), (4.0, 9.0), (7.0, 1.0)]
    groups = {
        "exact": [(1 + 2 * a - 3 * b, a, b) for a, b in points] + [(9.0, None, 1.0)],
        "flat": [(0.1, a, b) for a, b in points],
        "collinear": [(b, a, 0.3 * a + 0.1) for a, b in points],
        "constant": [(b, a, 0.1) for a, b in points],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    df = create_literal_table(spark, rows, "name string, y double, a double, b double")
    fits_df = statistics.fit_least_squares(df, ["name"], "y", ["a", "b"])
    assert_same_rows(
        fits_df.selectExpr(
            "name", "n", "intercept", "slopes[0]", "slopes[1]", "r_squared"
        ),
        [("exact", 4, 1.0, 2.0, -3.0, 1.0), ("flat", 4, 0.1, 0.0, 0.0, None)],
    )


def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(rows):
    rows = rows.dropna()
    hashed_rows = sorted(rows.select(xxhash64(lit(7), "id"), "id", "key").collect())
    expected = []
    for group in group_by_key(hashed_rows, lambda row: row.key).values():
        sample_size = -(-len(group) * 7 // 100)
        expected += [(row.id, len(group) / sample_size) for row in group[:sample_size]]
    sample_df = stratified_sample(
        rows.repartition(3, "value"), ["key"], "id", 0.07, seed=7
    )
    assert_same_rows(sample_df.select("id", "weight"), expected)
