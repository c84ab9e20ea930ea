"""Discover the monthly dose files and land them, unchanged, in the raw layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from vaxlake import layout
from vaxlake.ingestion.catalog import (
    count_resources,
    discover_resources,
    get_discovery_outcomes,
)
from vaxlake.ingestion.inspection import PREVIEW_ROWS, preview_archives
from vaxlake.ingestion.selection import (
    DOSE_FILE_MARKER,
    select_monthly_files,
    get_nth_file,
    with_object_keys,
)
from vaxlake.operators.joins import skew_join
from vaxlake.plans.landing import CANDIDATE_KEY, land_files
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import create_literal_table
from vaxlake.sources.web import DEFAULT_YEAR, WebClient
from vaxlake.workspace import materialize, run_concurrently, scratch_tables

DEFAULT_PREVIEW_YEAR = 2025

_JOB_KEY = ["dataset", "ano"]
_COUNT_COLUMNS = ("n_resources", "n_selected", "n_failed", "n_keys")


class DiscoveryError(RuntimeError):
    """Raised when a dataset's catalog or pages cannot be read in full."""


def ingest_year(
    lake: Lake,
    web: WebClient,
    year: int = DEFAULT_YEAR,
    slug: str | None = None,
    recheck: bool = False,
) -> DataFrame:
    """Land the default dataset for `year`, or `slug` if given, and return the manifest."""
    responses = web.catalogs(web.endpoints.request(lake.spark, year, slug))
    return ingest_datasets(lake, web, responses, recheck)


def ingest_datasets(
    lake: Lake, web: WebClient, responses: DataFrame, recheck: bool = False
) -> DataFrame:
    """Land the monthly files of every dataset in the catalog `responses` and return the manifest."""
    candidates = plan_landing(lake, web, responses)
    return land_files(lake, web, candidates, recheck, marker=DOSE_FILE_MARKER)


def ingest_requests(
    lake: Lake, web: WebClient, requests: DataFrame, recheck: bool = False
) -> DataFrame:
    """Process requests (`request_id`, `ano`, `dataset_slug`), then write and return their outcomes.

    A partially loaded year would look like low coverage, so a request whose catalog or pages can't
    be read in full lands no files. Other requests are unaffected. If requests share an object key,
    the latest takes precedence.
    """
    run_id = lake.last_partition(layout.REQUEST_OUTCOMES) + 1
    resolved = web.endpoints.resolve(requests)
    with scratch_tables(lake.spark) as persist:
        responses = persist(web.catalogs(resolved))
        discovery = discover_resources(web, responses)
        outputs = discovery.resources.drop("ano"), get_discovery_outcomes(
            responses, discovery.problems
        )
        resources, discovery_outcomes = run_concurrently(
            lake.spark, [partial(persist, df) for df in outputs]
        )

        # Deduplicate requests into one job per dataset and year, keeping the highest request id.
        jobs = resolved.groupBy(*_JOB_KEY).agg(F.max("request_id").alias("request_id"))
        accepted_jobs = jobs.join(
            discovery_outcomes.filter(col("outcome") == "done"), "dataset", "left_semi"
        )
        keyed_files = with_object_keys(
            select_monthly_files(resources).join(accepted_jobs, "dataset")
        )
        candidates = persist(
            keyed_files.select(
                "request_id", "ano", *CANDIDATE_KEY, "name", "url", "object_key"
            )
        )
        precedence = ["request_id", "seq"]
        manifest = land_files(
            lake, web, candidates, recheck, precedence, DOSE_FILE_MARKER
        )

        is_failed = col("status") == "failed"
        landing_counts = (
            candidates.join(manifest, [*CANDIDATE_KEY, "object_key"])
            .groupBy(*_JOB_KEY)
            .agg(
                count("*").alias("n_selected"),
                count_if(is_failed).alias("n_failed"),
                count_distinct(when(~is_failed, col("object_key"))).alias("n_keys"),
            )
        )
        is_done = col("outcome") == "done"
        job_results = (
            jobs.drop("request_id")
            .join(count_resources(discovery_outcomes, resources), "dataset")
            .join(landing_counts, _JOB_KEY, "left")
            .withColumns(
                {name: when(is_done, zeroifnull(name)) for name in _COUNT_COLUMNS}
            )
        )
        outcomes = skew_join(
            resolved, persist(job_results), _JOB_KEY, spread_by=["request_id"]
        )
        lake.write_partition(layout.REQUEST_OUTCOMES, run_id, outcomes)
    return lake.read_partition(layout.REQUEST_OUTCOMES, run_id).drop("run")


def ingest_year_strictly(
    lake: Lake,
    web: WebClient,
    year: int = DEFAULT_YEAR,
    slug: str | None = None,
    recheck: bool = False,
) -> DataFrame:
    """Run one request through `ingest_requests`; raise `DiscoveryError` unless its outcome is 'done'."""
    schema = "request_id bigint, ano int, dataset_slug string"
    outcome = ingest_requests(
        lake, web, create_literal_table(lake.spark, [(0, year, slug)], schema), recheck
    )
    if failure := outcome.filter(col("outcome") != "done").first():
        location = f" at {failure.failed_url}" if failure.failed_url else ""
        raise DiscoveryError(
            f"nothing was landed for {failure.dataset}: {failure.outcome}{location}"
        )
    return outcome


def list_resources(lake: Lake, web: WebClient, responses: DataFrame) -> DataFrame:
    """Return all resources, and write per-dataset resource counts and any discovery errors."""
    discovery = discover_resources(web, responses)
    run_id = lake.last_partition(layout.DATASET_REPORTS) + 1
    write_problems = partial(
        lake.write_partition, layout.DISCOVERY_PROBLEMS, run_id, discovery.problems
    )
    resources, _ = run_concurrently(
        lake.spark, [partial(materialize, discovery.resources), write_problems]
    )
    lake.write_partition(
        layout.DATASET_REPORTS, run_id, count_resources(discovery.datasets, resources)
    )
    return resources


def plan_landing(lake: Lake, web: WebClient, responses: DataFrame) -> DataFrame:
    """Return the candidates for `land_files`: every monthly file with its target object key."""
    keyed_files = with_object_keys(
        select_monthly_files(list_resources(lake, web, responses))
    )
    return materialize(keyed_files.select(*CANDIDATE_KEY, "name", "url", "object_key"))


def preview_datasets(
    web: WebClient, responses: DataFrame, position: int = 1, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the monthly archive at the 1-based `position` of every dataset in `responses`."""
    files = select_monthly_files(discover_resources(web, responses).resources)
    return preview_archives(web, get_nth_file(responses, files, position), n_rows)


def preview_year(
    spark: SparkSession,
    web: WebClient,
    year: int = DEFAULT_PREVIEW_YEAR,
    position: int = 1,
    n_rows: int = PREVIEW_ROWS,
    slug: str | None = None,
) -> DataFrame:
    """Preview one monthly archive from the default dataset for `year`, or from `slug` if given."""
    responses = web.catalogs(web.endpoints.request(spark, year, slug))
    return preview_datasets(web, responses, position, n_rows)
