"""Expressions for cleaning and parsing names and other free text."""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import StringType

# The Portuguese month names, in calendar order.
MONTH_NAMES = (
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro"
).split()
UNKNOWN_MONTH = 99


def has_visible_ascii_ends(text: Column) -> Column:
    """Check that the text starts and ends with visible ASCII, a cheap way to rule out padding."""
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's `trim` leaves tabs and no-break spaces."""
    stripped = regexp_extract(text, r"(?sU)\A\s*+(.*\S|)", 1)
    return when(has_visible_ascii_ends(text), text).otherwise(stripped)


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def parse_integer(text: Column, signed: bool = True) -> Column:
    """Parse 1-18 ASCII digits as a bigint; null for padding, '+', decimals or other input."""
    sign = "-?" if signed else ""
    return when(text.rlike(rf"\A{sign}[0-9]{{1,18}}\z"), text.try_cast("bigint"))


def month_number(name: Column) -> Column:
    """Return the number of the earliest calendar month named in `name`, or `UNKNOWN_MONTH`.

    Uses substring matching that is case-insensitive but accent-sensitive.
    """
    lowered = lower(name)
    matches = [
        when(lowered.contains(month), number)
        for number, month in enumerate(MONTH_NAMES, 1)
    ]
    return coalesce(*matches, lit(UNKNOWN_MONTH))


def slugify(name: Column) -> Column:
    """Convert `name` to a filename-safe slug of lowercase ASCII words joined by '_', or ''."""
    ascii_only = regexp_replace(_normalize_nfkd(name), r"[^\p{ASCII}]", "")
    return lower(btrim(regexp_replace(ascii_only, r"[^\p{Alnum}]+", "_"), lit("_")))


@pandas_udf(StringType())
def html_unescape(text: pd.Series) -> pd.Series:
    """Decode HTML character references in a single pass. Spark has no built-in equivalent."""
    return text.map(html.unescape, na_action="ignore")


@pandas_udf(StringType())
def _normalize_nfkd(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFKD")
