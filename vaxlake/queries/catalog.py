"""Queries that discover resources in the open-data catalog and land its dose files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from vaxlake.ingestion import catalog, portal, selection
from vaxlake.plans import dose_ingestion, landing
from vaxlake.plans.file_loading import catalog_to_coverage, publish_dose_rates
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake
from vaxlake.sources.web import Endpoints

# Maps publisher-specific header names to the standard column names.
PUBLISHER_COLUMNS = {"VACCINE": "vaccine", "lote": "lot", "observação": "notes"}


def source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ingestion request to its dataset and its catalog, page and population URLs."""
    resolved = Endpoints().resolve(Inputs(spark, data_dir).ingest_requests)
    return resolved.drop("dataset_slug", "requested_at")


def catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog response's route (usable, failed or page fallback) and resource count."""
    routed = catalog.route_catalogs(Inputs(spark, data_dir).catalog_responses)
    return routed.select(
        "dataset", "ano", "route", array_size("resources").alias("n_resources")
    )


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resources in each usable catalog response, in catalog order."""
    routed = catalog.route_catalogs(Inputs(spark, data_dir).catalog_responses)
    return catalog.explode_resources(routed).drop("ano")


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe each catalog resource URL and report its availability and size in bytes."""
    web = Inputs(spark, data_dir).web()
    return catalog.probe_resources(web, catalog_resources(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct resource links on each dataset's page, with their availability."""
    inputs = Inputs(spark, data_dir)
    links = portal.scrape_datasets(inputs.web(), inputs.catalog_responses).links
    return links.select(
        "dataset", "href", "link_pos", "n_mentions", "resource_url", "available"
    )


def page_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape each dataset's resources from its web pages."""
    inputs = Inputs(spark, data_dir)
    return portal.scrape_datasets(
        inputs.web(), inputs.catalog_responses
    ).resources.drop("ano")


def catalog_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's catalog resources, falling back to page scraping on an HTTP error."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    return dose_ingestion.list_resources(
        lake, inputs.web(), inputs.catalog_responses
    ).drop("ano")


def discovery_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog responses and web pages that discovery required but could not read."""
    return Inputs(spark, data_dir).discovery().problems.drop("link_pos")


def resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources discovered through each dataset's route, before file selection."""
    discovery = Inputs(spark, data_dir).discovery()
    return catalog.count_resources(discovery.datasets, discovery.resources)


def monthly_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's dose CSV files, sequenced by the month in their names."""
    files = selection.select_monthly_files(
        Inputs(spark, data_dir).discovery().resources
    )
    return files.select("dataset", "seq", "pos", "month_no", "name", "url")


def object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file's raw-layer object key and the number of files that share it."""
    files = selection.select_monthly_files(
        Inputs(spark, data_dir).discovery().resources
    )
    keyed_files = selection.with_object_keys(
        files.select("dataset", "seq", "name", "url", "ano")
    )
    return (
        selection.with_collision_counts(keyed_files)
        .select(*keyed_files.columns, "n_sharing")
        .drop("ano")
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's missing, unavailable and duplicate months."""
    inputs = Inputs(spark, data_dir)
    resources = inputs.discovery().resources
    return selection.check_month_completeness(
        inputs.web(), inputs.catalog_responses, resources
    )


def catalog_page_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly files that differ between the catalog and the dataset pages."""
    inputs = Inputs(spark, data_dir)
    return selection.compare_routes(inputs.web(), inputs.catalog_responses)


def inspect_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each dataset's first monthly archive: members, columns and first five records."""
    inputs = Inputs(spark, data_dir)
    return dose_ingestion.preview_datasets(inputs.web(), inputs.catalog_responses)


def ingest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every dataset's monthly files and return the manifest with sizes and checksums."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    manifest = dose_ingestion.ingest_datasets(
        lake, inputs.web(), inputs.catalog_responses
    )
    return manifest.drop("run", "error", "landed_in")


def ingest_monthly_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 6
) -> DataFrame:
    """Land each dataset's first `stop_after` files, resume with all, and audit the raw layer."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    candidates = dose_ingestion.plan_landing(
        lake, inputs.web(), inputs.catalog_responses
    )
    for batch in (candidates.filter(col("seq") <= stop_after), candidates):
        landing.land_files(lake, inputs.web(), batch, marker=selection.DOSE_FILE_MARKER)
    return landing.audit_raw_files(lake)


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all ingestion requests, landing no files for those with an incomplete listing."""
    inputs = Inputs(spark, data_dir)
    return dose_ingestion.ingest_requests(
        Lake.scratch(spark), inputs.web(), inputs.ingest_requests
    )


def landed_files_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and clean the published dose files, and return coverage by vaccine."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    tables = inputs.catalog_responses, inputs.targets, inputs.municipalities
    return catalog_to_coverage(lake, inputs.web(), *tables, PUBLISHER_COLUMNS)


def catalog_to_dose_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and clean dose and population data, and return doses per 1,000 inhabitants."""
    inputs = Inputs(spark, data_dir)
    responses = inputs.catalog_responses, inputs.population_responses
    return publish_dose_rates(
        Lake.scratch(spark), inputs.web(), *responses, inputs.municipalities
    )
