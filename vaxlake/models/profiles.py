"""Build and standardise the per-municipality feature profiles used for segmentation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_samp, when

from vaxlake.analysis.coverage import filter_valid_coverage, pooled_coverage
from vaxlake.cleaning.indicators import impute_indicators
from vaxlake.functions.numbers import safe_divide, has_multiple_values
from vaxlake.workspace import materialize, run_concurrently

FEATURES = ("coverage", "income", "hdi")
Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in FEATURES)


def build_profiles(coverage: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each municipality's valid coverage pooled over years, with imputed income and HDI."""
    pooled_df = (
        filter_valid_coverage(coverage)
        .groupBy("mun_code")
        .agg(pooled_coverage().alias("coverage"))
    )
    tasks = [
        partial(materialize, pooled_df),
        partial(impute_indicators, municipalities, FEATURES[1:]),
    ]
    pooled_df, imputed_df = run_concurrently(coverage.sparkSession, tasks)
    return materialize(
        pooled_df.join(imputed_df, "mun_code").select("mun_code", *FEATURES)
    )


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and sample standard deviation; the latter is None for constant features."""

    means: list[float | None]
    spreads: list[float | None]

    @classmethod
    def fit(cls, profiles: DataFrame) -> ScalerStats:
        stddevs = [
            when(has_multiple_values(col(name)), stddev_samp(name)) for name in FEATURES
        ]
        return cls(*profiles.agg(array(*map(avg, FEATURES)), array(*stddevs)).first())

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Add z-score columns so that income's larger scale does not dominate coverage and HDI."""
        z_scores = [
            coalesce(
                safe_divide(col(name) - mean, lit(stddev).cast("double")), lit(0.0)
            )
            for name, mean, stddev in zip(FEATURES, self.means, self.spreads)
        ]
        return profiles.withColumns(dict(zip(Z_SCORE_COLUMNS, z_scores)))


def standardise(profiles: DataFrame) -> DataFrame:
    """Fit a scaler on `profiles` and add the resulting z-score columns."""
    return ScalerStats.fit(profiles).apply(profiles)
