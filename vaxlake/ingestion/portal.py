"""Scrape a dataset's resources from the portal's web pages.

A dataset's page links to one page per resource, which has a heading and a download URL. These
values are extracted before any join, so no HTML is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    row_number,
    substring_index,
)

from vaxlake.functions.markup import data_url, page_title, extract_resource_links
from vaxlake.functions.text import html_unescape
from vaxlake.functions.urls import is_success, resolve_url
from vaxlake.operators.joins import skew_join
from vaxlake.sources.web import WebClient


@dataclass(frozen=True)
class ScrapeResult:
    """Dataset pages and their distinct links, each with an `available` flag."""

    pages: DataFrame
    links: DataFrame

    @property
    def resources(self) -> DataFrame:
        """The linked pages that have a data file, in the same schema as catalog resources."""
        link_order_window = Window.partitionBy("dataset").orderBy("link_pos")
        title = coalesce("title", substring_index("href", "/", -1))
        return self.links.filter(col("data_url").isNotNull()).select(
            "dataset",
            "ano",
            (row_number().over(link_order_window) - 1).alias("pos"),
            html_unescape(title).alias("name"),
            lit("CSV").alias("format"),
            html_unescape("data_url").alias("url"),
        )

    @property
    def problems(self) -> DataFrame:
        """The dataset and resource pages that are missing or could not be fetched."""
        is_unavailable = ~col("available")
        failed_datasets = self.pages.filter(is_unavailable).select(
            "dataset", "url", lit("no_dataset_page"), lit(None)
        )
        failed_links = self.links.filter(is_unavailable).select(
            "dataset", "resource_url", lit("no_resource_page"), "link_pos"
        )
        return failed_datasets.union(failed_links).toDF(
            "dataset", "url", "problem", "link_pos"
        )


def scrape_datasets(web: WebClient, datasets: DataFrame) -> ScrapeResult:
    """Scrape each dataset's page and follow its links. A failed page doesn't abort the scrape."""
    html = col("html")
    available = lit(True).alias("available")
    page_url = web.endpoints.page_url(col("dataset"))
    dataset_urls = datasets.select("dataset", "ano", page_url.alias("url"))
    link_lists = _fetch_available_pages(web, dataset_urls).select(
        "url", available, extract_resource_links(html).alias("hrefs")
    )
    pages = dataset_urls.join(link_lists, "url", "left").fillna({"available": False})

    links = (
        pages.select(
            "dataset", "ano", "url", posexplode("hrefs").alias("link_pos", "href")
        )
        .withColumn("url", resolve_url(col("url"), col("href")))
        .groupBy("dataset", "ano", "href", "url")
        .agg(
            F.min("link_pos").alias("link_pos"),
            count("*").cast("int").alias("n_mentions"),
        )
    )
    resource_pages = _fetch_available_pages(web, links).select(
        "url",
        available,
        page_title(html).alias("title"),
        data_url(html).alias("data_url"),
    )
    enriched_links = skew_join(
        links, resource_pages, ["url"], "left", spread_by=["dataset"]
    )
    return ScrapeResult(
        pages.drop("hrefs"),
        enriched_links.fillna({"available": False}).withColumnRenamed(
            "url", "resource_url"
        ),
    )


def _fetch_available_pages(web: WebClient, urls: DataFrame) -> DataFrame:
    return web.pages(urls).filter(is_success(col("status")) & col("html").isNotNull())
