"""Accessors for the input tables in a data directory and the derived views shared by queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vaxlake.analysis.coverage import compute_coverage
from vaxlake.analysis.inequality import with_indicators
from vaxlake.cleaning.doses import (
    validate_records,
    get_latest_versions,
    get_trusted_records,
    aggregate_trusted_doses,
)
from vaxlake.cleaning.estimates import resolve_estimates, get_latest_estimates
from vaxlake.ingestion.catalog import DiscoveryResult, discover_resources
from vaxlake.ingestion.population import (
    validate_responses,
    extract_estimate_records,
    get_latest_responses,
)
from vaxlake.models.profiles import build_profiles
from vaxlake.models.risk import build_examples
from vaxlake.sources.tables import read_table, stream_table
from vaxlake.sources.web import RecordedWebClient, filter_successful_downloads
from vaxlake.workspace import materialize


def _table(name: str) -> property:
    return property(lambda inputs: read_table(inputs.spark, inputs.data_dir, name))


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    feed = _table("dose_records")
    municipalities = _table("municipalities")
    targets = _table("target_populations")
    series_targets = _table("series_targets")
    facilities = _table("facilities")
    vaccines = _table("vaccines")
    ingest_requests = _table("ingest_requests")
    catalog_responses = _table("catalog_responses")
    population_responses = _table("population_responses")
    remote_files = _table("remote_files")

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def web(self) -> RecordedWebClient:
        return RecordedWebClient(self.spark, self.data_dir)

    def discovery(self) -> DiscoveryResult:
        return discover_resources(self.web(), self.catalog_responses)

    def files(self) -> DataFrame:
        """Return the successfully downloaded files."""
        return filter_successful_downloads(self.remote_files)

    def assessed(self) -> DataFrame:
        """Return the latest version of each record with its validation error, if any."""
        return validate_records(get_latest_versions(self.feed), self.municipalities)

    def records(self) -> DataFrame:
        """Return the trusted dose records."""
        return get_trusted_records(self.feed, self.municipalities)

    def estimates(self) -> DataFrame:
        """Return the trusted population estimate per municipality and year."""
        validated_responses = materialize(validate_responses(self.population_responses))
        records = extract_estimate_records(get_latest_responses(validated_responses))
        return get_latest_estimates(resolve_estimates(records, self.municipalities))

    def coverage(self, by: Sequence[str] = ()) -> DataFrame:
        """Return coverage grouped by municipality, year and the `by` columns."""
        dose_totals = aggregate_trusted_doses(self.feed, self.municipalities, by)
        return compute_coverage(dose_totals, self.targets, self.municipalities, by)

    def described_coverage(self) -> DataFrame:
        """Return coverage enriched with each municipality's name and indicators."""
        return with_indicators(self.coverage(), self.municipalities)

    def profiles(self) -> DataFrame:
        """Return the municipality features used for segmentation."""
        return build_profiles(self.coverage(), self.municipalities)

    def examples(self) -> DataFrame:
        """Return the risk model examples, materialized because training reads them repeatedly."""
        return materialize(build_examples(self.coverage(), self.municipalities))
