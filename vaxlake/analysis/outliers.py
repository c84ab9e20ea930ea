"""Detect outliers using Tukey's fences, 1.5 interquartile ranges beyond the quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile,
    percentile_approx,
    when,
)

from vaxlake.analysis.coverage import filter_valid_coverage
from vaxlake.operators.joins import lookup_join
from vaxlake.operators.statistics import exact_quantiles
from vaxlake.workspace import materialize

IQR_MULTIPLIER = 1.5

# Interpolated fences have floating-point error; a value exactly on a fence must not be flagged.
FENCE_TOLERANCE = 1e-9


def _iqr_fences(iqr_multiplier: float) -> dict[str, Column]:
    margin = iqr_multiplier * (col("q3") - col("q1"))
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def _is_outside_fences(column: str, tolerance: float = 0.0) -> Column:
    return ~col(column).between(
        col("lower_fence") - tolerance, col("upper_fence") + tolerance
    )


def flag_outliers(
    coverage: DataFrame,
    group_cols: Sequence[str] = ("ano", "state_id"),
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Flag municipalities whose coverage is outside the exact IQR fences of their group."""
    valid_df = materialize(
        filter_valid_coverage(coverage).select("mun_code", *group_cols, "coverage")
    )
    quartiles = materialize(
        exact_quantiles(valid_df, group_cols, "coverage", q1=0.25, q3=0.75)
    )
    return (
        lookup_join(valid_df, quartiles, group_cols, spread_by=["mun_code"])
        .withColumns(_iqr_fences(iqr_multiplier))
        .withColumn("is_outlier", _is_outside_fences("coverage", FENCE_TOLERANCE))
        .select(*valid_df.columns, "lower_fence", "upper_fence", "is_outlier")
    )


def count_outliers_approx(
    coverage: DataFrame,
    group_cols: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute each group's fences from approximate quartiles and count the rows outside them.

    This avoids a sort. A quartile's rank error is at most the group size divided by `accuracy`.
    """
    valid_df = materialize(
        filter_valid_coverage(coverage).select("mun_code", *group_cols, "coverage")
    )
    approx_quartiles = percentile_approx("coverage", [0.25, 0.75], accuracy)
    quartiles = materialize(
        valid_df.groupBy(*group_cols).agg(
            approx_quartiles[0].alias("q1"), approx_quartiles[1].alias("q3")
        )
    )
    bound_cols = ["q1", "q3", "lower_fence", "upper_fence"]
    return (
        lookup_join(
            valid_df,
            quartiles.withColumns(_iqr_fences(iqr_multiplier)),
            group_cols,
            spread_by=["mun_code"],
        )
        .groupBy(*group_cols, *bound_cols)
        .agg(
            count("*").alias("n"),
            count_if(_is_outside_fences("coverage")).alias("n_outliers"),
        )
        .select(*group_cols, "n", *bound_cols, "n_outliers")
    )


def find_outlier_months(
    monthly_doses: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the months whose doses are outside the fences of that municipality's time series."""
    # Each municipality has twelve rows a year regardless of size, so window partitions stay small.
    quartiles = percentile("doses", [0.25, 0.75]).over(Window.partitionBy("mun_code"))
    direction = when(col("doses") > col("upper_fence"), "high").otherwise("low")
    return (
        monthly_doses.withColumn("quartiles", quartiles)
        .withColumns({"q1": col("quartiles")[0], "q3": col("quartiles")[1]})
        .withColumns(_iqr_fences(iqr_multiplier))
        .filter(_is_outside_fences("doses"))
        .select("mun_code", "ano", "mes", "doses", "lower_fence", "upper_fence")
        .withColumn("direction", direction)
    )
