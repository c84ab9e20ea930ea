"""Exploratory queries: sampling, outlier detection and socioeconomic analysis of coverage."""

from pyspark.sql import DataFrame, SparkSession

from vaxlake.analysis import inequality, outliers
from vaxlake.analysis.coverage import compute_monthly_doses
from vaxlake.analysis.totals import draw_stratified_sample
from vaxlake.cleaning.indicators import INDICATORS
from vaxlake.operators.joins import require_unique
from vaxlake.queries.inputs import Inputs


def stratified_dose_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 1% sample of the valid records that includes every state and year."""
    return draw_stratified_sample(Inputs(spark, data_dir).records())


def coverage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag municipalities whose coverage is outside the outlier fences for their state and year."""
    return outliers.flag_outliers(Inputs(spark, data_dir).coverage())


def approx_coverage_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate coverage outlier fences and outlier counts per year and vaccine."""
    coverage_by_vaccine = Inputs(spark, data_dir).coverage(["vaccine"])
    return outliers.count_outliers_approx(coverage_by_vaccine, ["ano", "vaccine"])


def monthly_dose_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's outlier months, such as campaigns, backlogs and outages."""
    inputs = Inputs(spark, data_dir)
    monthly_doses = compute_monthly_doses(
        inputs.records(), inputs.targets, inputs.municipalities
    )
    return outliers.find_outlier_months(monthly_doses)


def socioeconomic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich coverage with each municipality's name, state, population and indicators."""
    inputs = Inputs(spark, data_dir)
    require_unique(inputs.municipalities, ["mun_code"])
    return inputs.described_coverage().select(
        "mun_code",
        "ano",
        "coverage",
        "mun_name",
        "state_id",
        "inhabitants",
        *INDICATORS
    )


def coverage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly Pearson correlations of coverage with each indicator and population size."""
    return inequality.compute_pearson_correlations(
        Inputs(spark, data_dir).described_coverage()
    )


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly Spearman correlations among coverage, the indicators and population size."""
    return inequality.compute_spearman_correlations(
        Inputs(spark, data_dir).described_coverage()
    )


def coverage_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage by year and municipal income quintile."""
    return inequality.aggregate_by_income_quintile(
        Inputs(spark, data_dir).described_coverage()
    )


def coverage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's association with coverage by year, controlling for the others."""
    return inequality.fit_yearly_regressions(
        Inputs(spark, data_dir).described_coverage()
    )
