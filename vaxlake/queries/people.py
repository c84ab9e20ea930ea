"""Person-level queries on series completion, dose intervals and distinct people vaccinated."""

from pyspark.sql import DataFrame, SparkSession

from vaxlake.analysis import people
from vaxlake.plans.reach import estimate_people_reached, store_sketches
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake


def series_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout rates for multi-dose vaccine series by state and year."""
    inputs = Inputs(spark, data_dir)
    return people.compute_dropout_rates(inputs.records(), inputs.vaccines)


def full_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multi-dose series coverage (people completed / due) by municipality and year."""
    inputs = Inputs(spark, data_dir)
    reference_tables = inputs.vaccines, inputs.series_targets, inputs.municipalities
    return people.compute_series_coverage(inputs.records(), *reference_tables)


def short_dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses given too soon after the previous one in a series, by state, year and vaccine."""
    inputs = Inputs(spark, data_dir)
    return people.count_short_intervals(inputs.records(), inputs.vaccines)


def approx_people_vaccinated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people who received each vaccine, by state and year."""
    return people.estimate_people_per_vaccine(Inputs(spark, data_dir).records())


def approx_people_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people per state over rolling 12-month windows, using stored sketches."""
    lake = Lake.scratch(spark)
    store_sketches(lake, Inputs(spark, data_dir).records())
    return estimate_people_reached(lake)
