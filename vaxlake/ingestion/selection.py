"""Select a dataset's monthly dose files, assign object keys and check completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    upper,
    when,
    zeroifnull,
)

from vaxlake.functions.text import UNKNOWN_MONTH, empty_to_null, month_number, slugify
from vaxlake.functions.urls import url_extension
from vaxlake.ingestion.catalog import explode_resources, route_catalogs
from vaxlake.ingestion.portal import scrape_datasets
from vaxlake.operators.joins import skew_join, with_group_aggregates
from vaxlake.sources.web import WebClient
from vaxlake.workspace import materialize

# URL substring that identifies a dose file, its raw-layer folder, and the slug for unnamed files.
DOSE_FILE_MARKER = "/PNI/csv/"
DOSE_FILE_FOLDER = "pni"
DEFAULT_FILE_SLUG = "sem_nome"


def is_dose_file() -> Column:
    """Return whether a resource is a dose CSV, as opposed to documentation or another format."""
    return col("url").contains(DOSE_FILE_MARKER) & (upper("format") == "CSV")


def select_monthly_files(resources: DataFrame) -> DataFrame:
    """Return each dataset's dose files, with `seq` ordered by month and then list position.

    The month is parsed from the name, and files without one sort last. Files are not deduplicated,
    since a republished month may differ from the original.
    """
    month_order_window = Window.partitionBy("dataset").orderBy("month_no", "pos")
    return (
        resources.filter(is_dose_file())
        .withColumn("month_no", month_number(col("name")))
        .withColumn("seq", row_number().over(month_order_window))
    )


def get_nth_file(datasets: DataFrame, files: DataFrame, position: int) -> DataFrame:
    """Return each dataset's monthly file at the 1-based `position`.

    `name` and `url` are null if the position is out of range. A position is not a month number:
    if January is missing, the first file is February's.
    """
    selected_files = files.filter(col("seq") == position).select(
        "dataset", "name", "url"
    )
    return datasets.select("dataset").join(selected_files, "dataset", "left")


def with_object_keys(files: DataFrame) -> DataFrame:
    """Add each file's `object_key` in the raw layer, with its `slug` and `extension`."""
    slug = coalesce(empty_to_null(col("slug")), lit(DEFAULT_FILE_SLUG))
    key = format_string(f"{DOSE_FILE_FOLDER}/ano=%d/%s%s", "ano", "slug", "extension")
    return (
        files.withColumn("slug", slugify(col("name")))
        .withColumns({"slug": slug, "extension": url_extension(col("url"))})
        .withColumn("object_key", key)
    )


def with_collision_counts(keyed_files: DataFrame) -> DataFrame:
    """Add `n_sharing`, the number of files across all datasets with the same object key."""
    collision_count = count("*").alias("n_sharing")
    return with_group_aggregates(
        materialize(keyed_files),
        ["object_key"],
        collision_count,
        spread_by=["dataset", "seq"],
    )


def check_month_completeness(
    web: WebClient, datasets: DataFrame, resources: DataFrame
) -> DataFrame:
    """Report each dataset's months that have no file, no downloadable file, or multiple files."""
    resources = materialize(
        resources.select(
            "dataset",
            when(is_dose_file(), col("url")).alias("url"),
            when(is_dose_file(), month_number(col("name"))).alias("month_no"),
        )
    )
    sizes = web.files(resources.dropna(subset=["url"]), keep_content=False).select(
        "url", "size"
    )
    monthly_counts = (
        skew_join(resources, sizes, ["url"], "left", spread_by=["dataset"])
        .groupBy("dataset", "month_no")
        .agg(count("*").alias("n_files"), count("size").alias("n_downloadable"))
    )

    def count_files_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("n_files")))).cast("int")

    def collect_months_where(condition: Column) -> Column:
        has_month = col("month_no") != UNKNOWN_MONTH
        return sort_array(collect_list(when(has_month & condition, col("month_no"))))

    def format_months(month_numbers: Column) -> Column:
        return array_join(month_numbers.cast("array<string>"), ",")

    missing_months = array_except(
        sequence(lit(1), lit(12)), collect_months_where(lit(True))
    )
    return (
        datasets.join(monthly_counts, "dataset", "left")
        .groupBy("dataset", "ano")
        .agg(
            count_files_where(lit(True)).alias("n_resources"),
            count_files_where(col("month_no").isNotNull()).alias("n_selected"),
            count_files_where(col("month_no") == UNKNOWN_MONTH).alias("n_undated"),
            format_months(missing_months).alias("absent_months"),
            format_months(collect_months_where(col("n_downloadable") == 0)).alias(
                "broken_months"
            ),
            format_months(collect_months_where(col("n_files") > 1)).alias(
                "repeated_months"
            ),
        )
    )


def compare_routes(web: WebClient, responses: DataFrame) -> DataFrame:
    """Return dose files that differ between the catalog API and the portal, where both respond."""
    api_catalogs = materialize(route_catalogs(responses).filter(col("route") == "api"))
    scraped = scrape_datasets(web, api_catalogs)

    def get_first_listings(resources: DataFrame, route: str) -> DataFrame:
        listing = F.min(struct("pos", "name")).alias(route)
        return resources.filter(is_dose_file()).groupBy("dataset", "url").agg(listing)

    difference = (
        when(col("page").isNull(), "api_only")
        .when(col("api").isNull(), "page_only")
        .when(~col("api.name").eqNullSafe(col("page.name")), "name")
    )
    comparable_catalogs = api_catalogs.join(
        scraped.pages.filter("available"), "dataset", "left_semi"
    )
    return (
        get_first_listings(explode_resources(comparable_catalogs), "api")
        .join(get_first_listings(scraped.resources, "page"), ["dataset", "url"], "full")
        .select(
            "dataset",
            "url",
            difference.alias("difference"),
            col("api.name").alias("api_name"),
            col("page.name").alias("page_name"),
        )
        .filter(col("difference").isNotNull())
    )
