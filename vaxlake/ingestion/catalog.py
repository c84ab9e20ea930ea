"""Discover each dataset's resources through the catalog API, falling back to page scraping."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from vaxlake.functions.json_text import with_parsed_object
from vaxlake.functions.urls import is_http_error, is_success
from vaxlake.ingestion.portal import scrape_datasets
from vaxlake.sources.web import WebClient

_CATALOG_BODY_SCHEMA = """success: boolean,
    result: struct<resources: array<struct<name: string, format: string, url: string>>>"""


@dataclass(frozen=True)
class DiscoveryResult:
    """The datasets, resources and errors discovered from a set of catalog responses.

    `datasets` has each dataset's `ano` and `route`. `resources` has `dataset`, `ano`, `pos`,
    `name`, `format`, `url` and `origin`. `problems` has the `dataset`, `url` and `problem` of
    each failed read, plus `link_pos` for linked pages.
    """

    datasets: DataFrame
    resources: DataFrame
    problems: DataFrame


def route_catalogs(responses: DataFrame) -> DataFrame:
    """Choose each dataset's discovery route and parse `resources` from the valid responses.

    `route` is 'api' for a valid, successful response and 'fallback' only for an HTTP error. A
    timeout or malformed body says nothing about the HTML pages, so it is routed to 'error'.
    """
    status, body = col("status"), col("parsed")
    resources = body["result"]["resources"]
    is_valid = body["success"] & ~exists(resources, isnull)
    route = (
        when(is_http_error(status), "fallback").when(is_valid, "api").otherwise("error")
    )
    text = when(is_success(status), col("body"))
    parsed = with_parsed_object(responses, "parsed", text, _CATALOG_BODY_SCHEMA)
    return parsed.select(
        "dataset",
        "ano",
        route.alias("route"),
        when(is_valid, resources).alias("resources"),
    )


def explode_resources(catalogs: DataFrame) -> DataFrame:
    """Explode the routed catalogs into one row per resource, with its array index as `pos`."""
    exploded = catalogs.select(
        "dataset", "ano", posexplode("resources").alias("pos", "resource")
    )
    return exploded.select("dataset", "ano", "pos", "resource.*")


def discover_resources(web: WebClient, responses: DataFrame) -> DiscoveryResult:
    """Discover each dataset's resources by exactly one route, scraping only fallback datasets."""
    catalogs = route_catalogs(responses)
    scraped = scrape_datasets(web, responses.filter(is_http_error(col("status"))))
    api_resources = explode_resources(catalogs).withColumn("origin", lit("api"))
    catalog_errors = catalogs.filter(col("route") == "error").select(
        "dataset",
        lit(None).cast("string").alias("url"),
        lit("bad_catalog").alias("problem"),
    )
    return DiscoveryResult(
        datasets=catalogs.drop("resources"),
        resources=api_resources.unionByName(
            scraped.resources.withColumn("origin", lit("page"))
        ),
        problems=catalog_errors.unionByName(scraped.problems, allowMissingColumns=True),
    )


def get_discovery_outcomes(responses: DataFrame, problems: DataFrame) -> DataFrame:
    """Return each dataset's `outcome`: 'no_answer', 'bad_catalog', 'page_failed' or 'done'.

    `failed_url` is the first page that could not be read.
    """
    first_problem = F.min(struct("link_pos", "url", "problem")).alias("first")
    outcome = (
        when(col("status").isNull(), "no_answer")
        .when(col("first.problem") == "bad_catalog", "bad_catalog")
        .when(col("first").isNotNull(), "page_failed")
        .otherwise("done")
    )
    return responses.join(
        problems.groupBy("dataset").agg(first_problem), "dataset", "left"
    ).select("dataset", outcome.alias("outcome"), col("first.url").alias("failed_url"))


def count_resources(datasets: DataFrame, resources: DataFrame) -> DataFrame:
    """Add `n_resources`, each dataset's resource count before filtering, or 0 if it has none."""
    counts = resources.groupBy("dataset").agg(
        count("*").cast("int").alias("n_resources")
    )
    return datasets.join(counts, "dataset", "left").fillna({"n_resources": 0})


def probe_urls(web: WebClient, df: DataFrame) -> DataFrame:
    """Request each row's distinct `url`, adding its `status`, `outcome` and, if 'ok', `size`."""
    responses = web.files(df, keep_content=False).select("url", "status", "size")
    outcome = (
        when(is_http_error(col("status")), "http_error")
        .when(col("size").isNull(), "no_answer")
        .otherwise("ok")
    )
    return df.join(responses, "url", "left").select(
        *df.columns, "status", outcome.alias("outcome"), "size"
    )


def probe_resources(web: WebClient, resources: DataFrame) -> DataFrame:
    """Request each distinct resource URL once; `n_listings` counts the resources that share it."""
    urls = (
        resources.filter(col("url") != "")
        .groupBy("url")
        .agg(count("*").alias("n_listings"))
    )
    return probe_urls(web, urls)
