"""Expressions for URLs and HTTP status codes.

These use regexes because `parse_url` rejects the unescaped spaces that publishers leave in URLs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    url_encode,
)

FIRST_ERROR_STATUS = 400

# Captures a URL's scheme and host (group 1) and its path (group 2), based on RFC 3986.
_ORIGIN_AND_PATH_PATTERN = r"\A((?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?)([^?#]*)"


def is_success(status: Column) -> Column:
    """Return whether a response was received with a non-error status. Never null."""
    return status.isNotNull() & (status < FIRST_ERROR_STATUS)


def is_http_error(status: Column) -> Column:
    """Return whether a response was received with an HTTP error status. Never null."""
    return status.isNotNull() & (status >= FIRST_ERROR_STATUS)


def form_encode(text: Column) -> Column:
    """URL-encode a query value, leaving only RFC 3986's unreserved characters unchanged."""
    # Java's encoder differs on two characters: it keeps '*' and escapes '~'.
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def resolve_url(page_url: Column, href: Column) -> Column:
    """Resolve a root-relative link against `page_url` to get an absolute URL."""
    return concat(regexp_extract(page_url, _ORIGIN_AND_PATH_PATTERN, 1), href)


def url_extension(url: Column, default: str = ".csv") -> Column:
    """Return the URL's file extension, with the dot and original case, or `default` if absent."""
    path = regexp_extract(url, _ORIGIN_AND_PATH_PATTERN, 2)
    filename = substring_index(substring_index(path, "/", -1), ";", 1)
    suffix = regexp_substr(regexp_replace(filename, r"\A\.+", ""), lit(r"\.[^.]*\z"))
    return coalesce(suffix, lit(default))
