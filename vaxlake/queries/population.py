"""Queries on the yearly population estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vaxlake.analysis.totals import compute_rates_as_of
from vaxlake.cleaning.estimates import find_implausible_changes
from vaxlake.ingestion.population import validate_responses, explode_field_values
from vaxlake.plans import population
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valid population responses into one row per JSON object and field."""
    return explode_field_values(
        validate_responses(Inputs(spark, data_dir).population_responses)
    )


def ingest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each population response as CSV and return its outcome, record count and header."""
    responses = Inputs(spark, data_dir).population_responses
    return population.land_responses(Lake.scratch(spark), responses)


def ingest_population_rerun(
    spark: SparkSession, data_dir: str, year: int = 2024, revised_in: int = 2026
) -> DataFrame:
    """Land responses fetched before `revised_in`, re-ingest `year`, and read all files back."""
    responses = Inputs(spark, data_dir).population_responses
    lake = Lake.scratch(spark)
    population.land_responses(lake, responses.filter(F.year("fetched_at") < revised_in))
    population.land_responses(lake, responses.filter(col("ano") == year))
    return population.read_landed(lake, ["code", "name", "value"])


def trusted_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted population table by municipality and year, with revisions applied."""
    inputs = Inputs(spark, data_dir)
    return population.build_trusted_population(
        Lake.scratch(spark), inputs.population_responses, inputs.municipalities
    )


def promote_landed_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses, promote the files to the trusted table, and report per-record status."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    population.land_responses(lake, inputs.population_responses)
    return population.promote_landed(lake, inputs.municipalities)


def denominator_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find estimates and target populations that change by more than 25% year over year."""
    inputs = Inputs(spark, data_dir)
    return find_implausible_changes(inputs.targets, inputs.estimates())


def doses_per_inhabitant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's doses per 1,000 inhabitants, as of each year's latest estimate.

    Each year uses the most recent population estimate up to and including that year.
    """
    inputs = Inputs(spark, data_dir)
    return compute_rates_as_of(inputs.records(), inputs.estimates())
