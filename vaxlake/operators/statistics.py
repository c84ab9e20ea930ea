"""Exact per-group statistics, computed from distributed aggregates without collecting values."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    ceil,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    floor,
    lit,
    pandas_udf,
    var_pop,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from vaxlake.functions.numbers import safe_divide, has_multiple_values
from vaxlake.operators.ordering import with_running_totals

# Features whose correlation matrix has an eigenvalue below this are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12


def exact_quantiles(
    rows: DataFrame, group_by: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Return linearly interpolated quantiles of each group's non-null values, named by keyword.

    Avoids Spark's `percentile`, which holds all distinct values of a group in one task's memory.
    """
    counts = rows.where(col(value).isNotNull()).groupBy(*group_by, value).count()
    cumulative = with_running_totals(counts, group_by, [value], _seen=col("count"))

    def quantile(probability: float) -> Column:
        position = (col("_seen_total") - 1) * probability
        lower = F.min(when(col("_seen") > floor(position), col(value)))
        upper = F.min(when(col("_seen") > ceil(position), col(value)))
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return cumulative.groupBy(*group_by).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def mean_ranks(rows: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Return the `rank` of each distinct value within its group, using the mean rank for ties."""
    counts = rows.groupBy(*group_by, value).count()
    cumulative = with_running_totals(counts, group_by, [value], _seen=col("count"))
    return cumulative.select(
        *group_by, value, (col("_seen") - (col("count") - 1) / 2).alias("rank")
    )


def area_under_roc(
    rows: DataFrame, group_by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Return each group's `auc`: the probability that a row labelled 1 outscores one labelled 0.

    Ties count as 0.5. The AUC is null for a group that lacks either label.
    """
    counts = rows.groupBy(*group_by, score_col).agg(
        count_if(col(label_col) == 1).cast("double").alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    )
    cumulative = with_running_totals(
        counts, group_by, [score_col], passed=col("negatives")
    )
    u_statistic = F.sum(col("positives") * (col("passed") - col("negatives") / 2))
    n_pairs = F.sum("positives") * F.sum("negatives")
    return cumulative.groupBy(*group_by).agg(
        safe_divide(u_statistic, n_pairs).alias("auc")
    )


def fit_least_squares(
    rows: DataFrame, group_by: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit a linear model per group: `n`, `intercept`, `slopes` (one per feature) and `r_squared`.

    A single aggregation computes the covariances of all groups, whereas MLlib would need one fit
    per group. Rows with missing values are ignored, and groups with no unique solution are dropped.
    """

    def covariances(column: str) -> Column:
        return array(*(covar_pop(column, feature) for feature in features))

    def dot_with_slopes(column: str) -> Column:
        products = zip_with("slopes", column, lambda slope, value: slope * value)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    moments = (
        rows.dropna(subset=[target, *features])
        .groupBy(*group_by)
        .agg(
            count("*").alias("n"),
            array(*map(avg, features)).alias("means"),
            concat(*map(covariances, features)).alias("among_features"),
            covariances(target).alias("with_target"),
            avg(target).alias("target_mean"),
            when(has_multiple_values(col(target)), var_pop(target)).alias(
                "target_variance"
            ),
            array_min(
                array(*(has_multiple_values(col(name)) for name in features))
            ).alias("all_vary"),
        )
    )
    return (
        moments.withColumn(
            "slopes", _solve_normal_equations("among_features", "with_target")
        )
        .where(col("all_vary") & col("slopes").isNotNull())
        .select(
            *group_by,
            "n",
            (col("target_mean") - dot_with_slopes("means")).alias("intercept"),
            "slopes",
            safe_divide(dot_with_slopes("with_target"), col("target_variance")).alias(
                "r_squared"
            ),
        )
    )


@pandas_udf(ArrayType(DoubleType()))
def _solve_normal_equations(
    among_features: pd.Series, with_target: pd.Series
) -> pd.Series:
    def solve_slopes(flat_cov: np.ndarray, target_cov: np.ndarray) -> np.ndarray | None:
        cov_matrix = flat_cov.reshape(len(target_cov), len(target_cov))
        stddev = np.sqrt(cov_matrix.diagonal())
        if not (np.isfinite(cov_matrix).all() and stddev.all()):
            return None
        correlations = cov_matrix / np.outer(stddev, stddev)
        if np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_TOLERANCE:
            return None
        return np.linalg.solve(correlations, target_cov / stddev) / stddev

    return pd.Series(list(map(solve_slopes, among_features, with_target)), dtype=object)
