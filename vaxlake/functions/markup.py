"""Expressions that extract links, download URLs and headings from a catalog's HTML pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
)

from vaxlake.functions.text import strip

# Regexes for resource page links, data file URLs, the main heading and HTML tags.
RESOURCE_LINK_PATTERN = r'href="(/dataset/[^"/]+/resource/[a-f0-9-]+)"'
DATA_URL_PATTERN = r'(?iu)https?://[^"<> ]+\.(zip|csv)(\?[^"<> ]*)?'
HEADING_PATTERN = r"(?s)<h1[^>]*>(.*?)</h1>"
TAG_PATTERN = r"<[^>]+>"


def extract_resource_links(
    html: Column, pattern: str = RESOURCE_LINK_PATTERN
) -> Column:
    """Extract the hrefs of all resource page links in document order, including duplicates."""
    return regexp_extract_all(html, lit(pattern), 1)


def data_url(html: Column) -> Column:
    """Extract the first ZIP or CSV URL, still HTML-escaped, or null if there is none."""
    return regexp_substr(html, lit(DATA_URL_PATTERN))


def page_title(html: Column) -> Column:
    """Extract the text of the first `<h1>`, still HTML-escaped; null only if there is none."""
    heading = get(regexp_extract_all(html, lit(HEADING_PATTERN), 1), 0)
    return strip(regexp_replace(heading, TAG_PATTERN, ""))
