"""Tests that column profiles are exact regardless of how counting is partitioned across tasks."""

from datetime import date

from tests.helpers import assert_same_rows, count_shuffled_rows, stage_measures
from vaxlake.cleaning.quality import profile_table
from vaxlake.operators import frequencies
from vaxlake.sources.tables import create_literal_table

SCHEMA = "text string, count double, value date, position array<int>, other string"


def test_memory_per_task_stays_bounded_as_table_grows(spark):
    def measure_memory_per_task(n_rows):
        def get_mean_task_memory(stage):
            return stage.peakExecutionMemory() / max(stage.numTasks(), 1)

        with stage_measures(spark, get_mean_task_memory) as memory_by_stage:
            profile = profile_table(spark.range(0, n_rows, numPartitions=2)).collect()
        assert_same_rows(profile, [("id", n_rows, 0, n_rows, 1, None, None)])
        return max(memory_by_stage)

    assert measure_memory_per_task(3_000_000) < 1.5 * measure_memory_per_task(1_000_000)


def test_partial_value_counts_are_merged(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "VALUES_PER_TASK", 3)
    monkeypatch.setattr(frequencies, "_BYTES_PER_TALLY", 1)
    day, nan = date(2024, 3, 8), float("nan")
    rows = [
        ("é", 0.0, day, [1], None),
        ("\u00a0\t", nan, None, [1], None),
        ("", -0.0, day, [], None),
        ("é", nan, day, None, None),
        (None, 0.0, None, [2], None),
    ]
    assert_same_rows(
        profile_table(create_literal_table(spark, rows, SCHEMA)),
        [
            ("text", 5, 1, 3, 2, 2, 2),
            ("count", 5, 0, 2, 3, None, None),
            ("value", 5, 2, 1, 3, None, None),
            ("position", 5, 1, 3, 2, None, None),
            ("other", 5, 5, 0, 0, 0, None),
        ],
    )


def test_shuffling_partial_counts_to_many_partitions_uses_little_memory(
    spark, monkeypatch
):
    n_rows = 1_000_000
    # With more than 200 shuffle partitions, Spark sorts each map task's output in memory.
    monkeypatch.setattr(frequencies, "VALUES_PER_TASK", n_rows // 210)

    def get_single_task_stage_memory(stage):
        return stage.peakExecutionMemory() if stage.numTasks() == 1 else 0

    with stage_measures(
        spark, get_single_task_stage_memory
    ) as memory_by_stage, count_shuffled_rows(spark) as shuffled_rows:
        profile = profile_table(spark.range(0, n_rows, numPartitions=1)).collect()
    assert_same_rows(profile, [("id", n_rows, 0, n_rows, 1, None, None)])
    assert max(memory_by_stage) < 24 * n_rows and sum(shuffled_rows) < 1000


def test_equal_values_of_any_type_hash_to_same_partition(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "VALUES_PER_TASK", 10)
    # Only the first of the three partitions has nulls, and only the last has a negative zero.
    number_expr = "if(id < 5, null, id % 10)"
    data_types = ["tinyint", "bigint", "float", "decimal(20, 3)", "timestamp"]
    column_exprs = [
        f"cast({number_expr} as {data_type})" for data_type in data_types
    ] + [
        f"if(id = 50, double('-0.0'), double({number_expr}))",
        f"date_from_unix_date(int({number_expr}))",
        f"unhex(concat('000', {number_expr}))",
        f"string(unhex(concat('ff0', {number_expr})))",
    ]
    df = spark.range(0, 60, numPartitions=3).selectExpr(
        *(f"{expr} as c{index}" for index, expr in enumerate(column_exprs))
    )
    profile = profile_table(df).select("n_rows", "n_null", "n_distinct", "top_count")
    assert_same_rows(profile, [(60, 5, 10, 6)] * len(column_exprs))
