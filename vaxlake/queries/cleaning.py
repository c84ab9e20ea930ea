"""Queries that clean the dose feed and municipality reference data, or report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from vaxlake import layout
from vaxlake.cleaning import codes, quality
from vaxlake.cleaning.doses import deduplicate_versions
from vaxlake.cleaning.indicators import INDICATORS, impute_indicators
from vaxlake.plans.trusted_doses import merge_by_arrival_year, rebuild_dose_tables
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake


def dose_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw feed for nulls, blanks, distinct values and skew."""
    return quality.profile_table(Inputs(spark, data_dir).feed)


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record version's raw municipality to a canonical code or a failure reason."""
    inputs = Inputs(spark, data_dir)
    versions = deduplicate_versions(inputs.feed)
    resolved = codes.resolve_codes(
        versions, inputs.municipalities, "mun_raw", spread_by=["record_id"]
    )
    return resolved.select(
        "record_id", "revision", "mun_raw", "mun_code", "code_status"
    )


def frequent_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw codes that each account for at least 1% of failed municipality lookups."""
    inputs = Inputs(spark, data_dir)
    return codes.find_frequent_unresolved_codes(inputs.feed, inputs.municipalities)


def flag_inconsistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest version of each record with the first validation rule it fails, if any."""
    validated = Inputs(spark, data_dir).assessed()
    return validated.select("record_id", "revision", "problem", "n_problems")


def trusted_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted and rejected dose tables, and return the stored trusted records."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    rebuild_dose_tables(lake, inputs.feed, inputs.municipalities)
    return lake.read(layout.TRUSTED_DOSES).select(
        "record_id",
        "revision",
        "mun_code",
        "ano",
        "mes",
        "vaccine",
        "age_band",
        "doses",
    )


def trusted_doses_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the trusted table by arrival year and return yearly merge metrics."""
    inputs = Inputs(spark, data_dir)
    return merge_by_arrival_year(
        Lake.scratch(spark), inputs.feed, inputs.municipalities
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing municipality indicators with the state or national median."""
    municipalities = Inputs(spark, data_dir).municipalities
    return impute_indicators(
        municipalities.select("mun_code", "state_id", "population", *INDICATORS)
    )


def facility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected records, corrected records and median reporting delay per facility."""
    inputs = Inputs(spark, data_dir)
    return quality.score_facilities(inputs.assessed(), inputs.facilities)


def double_entered_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that duplicate a dose already entered under another record ID."""
    return quality.find_duplicate_doses(Inputs(spark, data_dir).records())


def doubtful_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trusted records with an implausible vaccine, dose number, facility or date."""
    inputs = Inputs(spark, data_dir)
    return quality.count_quality_warnings(
        inputs.records(), inputs.vaccines, inputs.facilities
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive months in each municipality's reporting."""
    inputs = Inputs(spark, data_dir)
    return quality.find_reporting_gaps(inputs.records(), inputs.municipalities)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 reporting delay in days, by state and year."""
    return quality.compute_delay_quantiles(Inputs(spark, data_dir).records())
