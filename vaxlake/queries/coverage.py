"""Queries on dose totals, vaccination coverage and coverage shortfalls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaxlake.analysis import coverage, geography, priorities, totals, trends, vintages
from vaxlake.cleaning.doses import received_before
from vaxlake.plans.campaign import publish_report
from vaxlake.plans.coverage import (
    export_csv,
    find_lowest_coverage,
    publish_coverage,
    read_export,
    refresh_coverage,
)
from vaxlake.plans.trusted_doses import rebuild_dose_tables
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake
from vaxlake.workspace import create_scratch_folder


def doses_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate doses by municipality, year, month, vaccine and age band."""
    return totals.aggregate_doses(Inputs(spark, data_dir).records())


def doses_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of yearly doses over state, vaccine and age band."""
    return totals.build_dose_cube(Inputs(spark, data_dir).records())


def doses_across_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dose flows from municipality of residence to municipality of vaccination."""
    inputs = Inputs(spark, data_dir)
    return geography.compute_dose_flows(inputs.records(), inputs.facilities)


def doses_without_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trusted doses that are excluded from coverage because they have no denominator."""
    inputs = Inputs(spark, data_dir)
    return coverage.find_doses_without_denominator(inputs.records(), inputs.targets)


def lowest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 municipalities with the lowest coverage in 2024 and their dose shortfall."""
    inputs = Inputs(spark, data_dir)
    return find_lowest_coverage(inputs.feed, inputs.targets, inputs.municipalities)


def refined_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish coverage (doses / target population) for every municipality and year."""
    inputs = Inputs(spark, data_dir)
    return publish_coverage(
        Lake.scratch(spark), inputs.feed, inputs.targets, inputs.municipalities
    )


def coverage_refresh(
    spark: SparkSession, data_dir: str, late_from: int = 2026
) -> DataFrame:
    """Publish coverage as known before `late_from`, apply late data, and return restated rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    reference_tables = (inputs.targets, inputs.municipalities)
    is_before_cutoff = received_before(late_from)
    publish_coverage(lake, inputs.feed.filter(is_before_cutoff), *reference_tables)
    return refresh_coverage(
        lake, inputs.feed.filter(~is_before_cutoff), *reference_tables
    ).select(
        "mun_code",
        "ano",
        "doses_before",
        col("doses").alias("doses_after"),
        "coverage_before",
        col("coverage").alias("coverage_after"),
    )


def coverage_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time snapshots of each state's yearly coverage at every month end."""
    inputs = Inputs(spark, data_dir)
    return vintages.compute_coverage_snapshots(
        inputs.feed, inputs.targets, inputs.municipalities
    )


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, analyse and model the trusted layer, and report the areas and groups to target."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    rebuild_dose_tables(lake, inputs.feed, inputs.municipalities)
    return publish_report(lake, inputs.targets, inputs.municipalities)


def coverage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export coverage with municipality names as CSV partitioned by year, and read it back."""
    inputs = Inputs(spark, data_dir)
    export_uri = create_scratch_folder(spark, "export").uri
    export_csv(inputs.coverage(), inputs.municipalities, export_uri)
    return read_export(spark, export_uri)


def coverage_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per municipality, year and vaccine, using each vaccine's denominator."""
    vaccine_coverage = Inputs(spark, data_dir).coverage(["vaccine"]).drop("state_id")
    return vaccine_coverage.withColumn(
        "reaches_target", col("coverage") >= coverage.COVERAGE_TARGET
    )


def coverage_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per state, year and age band, using each age band's denominator."""
    return coverage.aggregate_by_state(
        Inputs(spark, data_dir).coverage(["age_band"]), ["age_band"]
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly coverage by state, region and country, with the share meeting the target."""
    inputs = Inputs(spark, data_dir)
    return coverage.aggregate_by_area(inputs.coverage(), inputs.municipalities)


def coverage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of municipalities and target populations in coverage bins of width 0.1."""
    return coverage.compute_coverage_histogram(Inputs(spark, data_dir).coverage())


def cumulative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's year-to-date coverage by month."""
    inputs = Inputs(spark, data_dir)
    monthly_doses = coverage.compute_monthly_doses(
        inputs.records(), inputs.targets, inputs.municipalities
    )
    return coverage.compute_year_to_date_coverage(monthly_doses)


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each municipality's yearly coverage."""
    return trends.compute_yearly_trends(Inputs(spark, data_dir).coverage())


def persistent_low_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that were below target for three or more consecutive years."""
    return trends.find_streaks_below_target(Inputs(spark, data_dir).coverage())


def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each state's below-target municipalities by priority, with their dose shortfall."""
    return priorities.rank_within_states(Inputs(spark, data_dir).coverage())


def priority_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest-coverage (vaccine, age band) groups per municipality and year."""
    group_coverage = Inputs(spark, data_dir).coverage(["vaccine", "age_band"])
    return priorities.get_lowest_coverage_groups(group_coverage)


def low_coverage_pockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of adjacent low-coverage municipalities in each year."""
    inputs = Inputs(spark, data_dir)
    return geography.find_low_coverage_clusters(
        inputs.coverage(), inputs.municipalities
    )
