"""Relate coverage to income, development, urbanisation and population size, without imputation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    regr_count,
    struct,
    when,
)

from vaxlake.analysis.coverage import filter_valid_coverage, pooled_coverage
from vaxlake.cleaning.indicators import INDICATORS
from vaxlake.functions.numbers import correlation, finite
from vaxlake.operators.joins import skew_join
from vaxlake.operators.ordering import with_row_numbers
from vaxlake.operators.statistics import fit_least_squares, mean_ranks
from vaxlake.workspace import materialize

FEATURES = (*INDICATORS, "inhabitants")


def with_indicators(coverage: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add municipality name, `inhabitants` and indicators. Non-finite indicators become null."""
    indicators = municipalities.select(
        "mun_code",
        "mun_name",
        col("population").alias("inhabitants"),
        *(finite(col(name)).alias(name) for name in INDICATORS),
    )
    return coverage.join(indicators, "mun_code", "left")


def compute_pearson_correlations(
    enriched_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute Pearson's `r` with coverage by year and feature, over the `n` non-null pairs."""
    coverage = col("coverage")
    value = col("value")
    return (
        enriched_df.unpivot(["ano", "coverage"], list(features), "feature", "value")
        .groupBy("ano", "feature")
        .agg(
            regr_count(coverage, value).alias("n"),
            correlation(coverage, value).alias("r"),
        )
    )


def compute_spearman_correlations(
    enriched_df: DataFrame, variables: Sequence[str] = ("coverage", *FEATURES)
) -> DataFrame:
    """Compute Spearman's `rho` by year and variable pair, over the `n` rows with both values.

    Ranks are computed over those rows only, so each variable pair is ranked separately.
    """
    pair_keys = ["ano", "variable_a", "variable_b"]
    pair_structs = [
        struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            when(col(b).isNotNull(), col(a).cast("double")).alias("a"),
            when(col(a).isNotNull(), col(b).cast("double")).alias("b"),
        )
        for a, b in combinations(sorted(variables), 2)
    ]
    pairs = materialize(enriched_df.select("mun_code", "ano", *variables)).select(
        "mun_code", "ano", inline(array(*pair_structs))
    )
    values = pairs.dropna().unpivot(pair_keys, ["a", "b"], "side", "value")
    ranks = materialize(mean_ranks(values, [*pair_keys, "side"], "value"))
    for side in ("a", "b"):
        side_ranks = ranks.filter(col("side") == side).select(
            *pair_keys, col("value").alias(side), col("rank").alias(f"rank_{side}")
        )
        pairs = skew_join(
            pairs, side_ranks, [*pair_keys, side], "left", spread_by=["mun_code"]
        )
    rho = correlation(col("rank_a"), col("rank_b"))
    return pairs.groupBy(*pair_keys).agg(count("a").alias("n"), rho.alias("rho"))


def aggregate_by_income_quintile(enriched_df: DataFrame) -> DataFrame:
    """Compute pooled coverage by year and municipal income quintile (1 is the lowest income)."""
    valid_df = filter_valid_coverage(enriched_df).filter(col("income").isNotNull())
    ranked_df = with_row_numbers(
        valid_df.select("ano", "income", "mun_code", "doses", "population"),
        ["ano"],
        ["income", "mun_code"],
        "place",
    )
    quintile = expr("5 * (place - 1) div place_total + 1").cast("int")
    return ranked_df.groupBy("ano", quintile.alias("quintile")).agg(
        count("*").alias("n_municipalities"),
        F.min("income").alias("min_income"),
        F.max("income").alias("max_income"),
        pooled_coverage().alias("coverage"),
    )


def fit_yearly_regressions(
    enriched_df: DataFrame, features: Sequence[str] = INDICATORS
) -> DataFrame:
    """Regress coverage on `features` by least squares, returning a coefficient per year and `term`.

    A year is dropped unless it has more municipalities than model terms, since the fit would
    otherwise be trivially perfect.
    """
    terms = ["intercept", *features]
    fits = fit_least_squares(enriched_df, ["ano"], "coverage", features).filter(
        col("n") > len(terms)
    )
    coefficients = map_from_arrays(
        lit(terms), array_prepend("slopes", col("intercept"))
    )
    term_coefficients = explode(coefficients).alias("term", "coefficient")
    return fits.select("ano", term_coefficients, "n", "r_squared")
