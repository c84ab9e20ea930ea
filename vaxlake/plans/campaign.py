"""Build the report that shows health managers which municipalities and groups to target."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vaxlake import layout
from vaxlake.analysis.coverage import compute_coverage
from vaxlake.analysis.outliers import flag_outliers
from vaxlake.analysis.priorities import get_lowest_coverage_groups, rank_within_states
from vaxlake.models.profiles import build_profiles
from vaxlake.models.risk import build_examples
from vaxlake.plans import risk, segments
from vaxlake.plans.coverage import publish_coverage_from_trusted, read_trusted_records
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import run_concurrently, scratch_tables


def publish_report(
    lake: Lake, targets: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Publish coverage, both models and the latest year's report from the stored trusted doses.

    The report lists each municipality's rank within its state, lowest-coverage group, segment and
    risk for the following year. Partitions for other years are left unchanged.
    """
    coverage = publish_coverage_from_trusted(lake, targets, municipalities)
    year = coverage.dropna(subset=["coverage"]).agg(F.max("ano")).first()[0]
    if year is None:
        return create_literal_table(lake.spark, [], layout.CAMPAIGN_REPORT.schema)
    year_filter = col("ano") == year
    latest_coverage = coverage.filter(year_filter)

    def get_ranks() -> DataFrame:
        priority = col("priority").alias("state_priority")
        return rank_within_states(latest_coverage).select(
            "mun_code", "dose_gap", priority
        )

    def get_outliers() -> DataFrame:
        return flag_outliers(latest_coverage).select("mun_code", "is_outlier")

    def get_priority_groups() -> DataFrame:
        group_cols = ["vaccine", "age_band"]
        records = read_trusted_records(lake).filter(year_filter)
        group_coverage = compute_coverage(
            records, targets.filter(year_filter), municipalities, group_cols
        )
        aliased_cols = [col(name).alias(f"first_{name}") for name in group_cols]
        return get_lowest_coverage_groups(group_coverage, count=1).select(
            "mun_code", *aliased_cols
        )

    def publish_clusters() -> DataFrame:
        return segments.publish_segments(
            lake, build_profiles(coverage, municipalities)
        ).drop("distance")

    publish_forecast = partial(
        _train_and_publish_forecast, lake, coverage, municipalities
    )
    report = latest_coverage.join(
        municipalities.select("mun_code", "mun_name"), "mun_code"
    )
    for result_df in run_concurrently(
        lake.spark,
        [
            get_ranks,
            get_outliers,
            get_priority_groups,
            publish_clusters,
            publish_forecast,
        ],
    ):
        report = report.join(result_df, "mun_code", "left")
    lake.write_partition(layout.CAMPAIGN_REPORT, year, report)
    return lake.read_partition(layout.CAMPAIGN_REPORT, year)


def _train_and_publish_forecast(
    lake: Lake, coverage: DataFrame, municipalities: DataFrame
) -> DataFrame:
    with scratch_tables(lake.spark) as store:
        examples = store(build_examples(coverage, municipalities))
        risk.train_forecaster(lake, examples)
        return risk.publish_watch_list(lake, examples).select("mun_code", "probability")
