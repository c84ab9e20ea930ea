"""Rank municipalities and population groups by vaccination campaign priority."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number

from vaxlake.analysis.coverage import COVERAGE_TARGET, filter_below_target
from vaxlake.operators.ordering import top_n_per_group, with_running_totals

_METRIC_COLUMNS = ("doses", "population", "coverage", "dose_gap")


def _priority_order(*tie_breakers: str) -> list[Column]:
    """Sort by lowest coverage, then by largest dose gap, since small municipalities often tie."""
    return [asc("coverage"), desc("dose_gap"), *map(asc, tie_breakers)]


def get_lowest_coverage(
    coverage: DataFrame,
    municipalities: DataFrame,
    count: int,
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Return the top `count` below-target rows of a single year's coverage, by `priority`."""
    sort_order = _priority_order("mun_code")
    return (
        filter_below_target(coverage, target)
        .join(municipalities.select("mun_code", "mun_name"), "mun_code")
        .orderBy(*sort_order)
        .limit(count)
        .withColumn(
            "priority",
            row_number().over(Window.partitionBy("ano").orderBy(*sort_order)),
        )
        .select("priority", "mun_code", "mun_name", "state_id", *_METRIC_COLUMNS)
    )


def rank_within_states(
    coverage: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Rank below-target municipalities within each state and year.

    `cumulative_gap` is the running total of `dose_gap`, which shows how many of the ranked
    municipalities a given stock of doses would cover.
    """
    ranked = with_running_totals(
        filter_below_target(coverage, target),
        ["ano", "state_id"],
        _priority_order("mun_code"),
        priority=lit(1),
        cumulative_gap=col("dose_gap"),
    )
    priority = col("priority").cast("int")
    return ranked.select(
        "mun_code",
        "ano",
        "state_id",
        "coverage",
        "dose_gap",
        priority,
        "cumulative_gap",
    )


def get_lowest_coverage_groups(
    coverage: DataFrame, count: int = 3, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Return the top `count` below-target (vaccine, age band) groups per municipality and year."""
    partition_cols = ["mun_code", "ano"]
    group_cols = ["vaccine", "age_band"]
    lowest_groups = top_n_per_group(
        filter_below_target(coverage, target),
        partition_cols,
        _priority_order(*group_cols),
        count,
        "priority",
    )
    return lowest_groups.select(
        *partition_cols, "priority", *group_cols, *_METRIC_COLUMNS
    )
