"""Compute coverage trends per municipality. Window partitions here hold one row per year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    regr_slope,
    row_number,
    when,
)

from vaxlake.analysis.coverage import (
    COVERAGE_TARGET,
    filter_below_target,
    filter_valid_coverage,
)

# A slope smaller than this is floating-point noise.
FLAT_SLOPE_TOLERANCE = 1e-9


def coverage_at_year_offset(offset: int) -> Column:
    """Return the municipality's coverage `offset` years later, or null if that year is missing."""
    offset_window = (
        Window.partitionBy("mun_code").orderBy("ano").rangeBetween(offset, offset)
    )
    return F.max("coverage").over(offset_window)


def compute_yearly_trends(coverage: DataFrame) -> DataFrame:
    """Compute each municipality's latest coverage, least-squares slope and number of declines."""
    slope = regr_slope("coverage", "ano")
    return (
        filter_valid_coverage(coverage)
        .withColumn("fell", col("coverage") < coverage_at_year_offset(-1))
        .groupBy("mun_code")
        .agg(
            count("*").cast("int").alias("n_years"),
            F.max("ano").alias("last_year"),
            max_by("coverage", "ano").alias("last_coverage"),
            when(F.abs(slope) < FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(slope)
            .alias("slope"),
            count_if("fell").cast("int").alias("n_falls"),
        )
    )


def find_streaks_below_target(
    coverage: DataFrame, min_years: int = 3, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Find streaks of at least `min_years` consecutive years below target, and their dose gap."""
    # Gaps and islands: year minus row number is constant within a streak, so it identifies it.
    streak_id = col("ano") - row_number().over(
        Window.partitionBy("mun_code").orderBy("ano")
    )
    return (
        filter_below_target(coverage, target)
        .withColumn("run", streak_id)
        .groupBy("mun_code", "run")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.min("coverage").alias("min_coverage"),
            F.sum("dose_gap").alias("dose_gap"),
        )
        .filter(col("n_years") >= min_years)
        .drop("run")
    )
