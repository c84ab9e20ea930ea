"""Normalise raw municipality codes and resolve them against the municipality reference table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
    when,
)

from vaxlake.functions.numbers import decimal_share
from vaxlake.functions.text import has_visible_ascii_ends, strip
from vaxlake.operators.joins import lookup_join
from vaxlake.workspace import materialize


def clean_code(raw: Column) -> Column:
    """Trim whitespace and the '.0' suffix that spreadsheets append. The code remains a string."""
    # Fast path: this runs on every row of the feed, and nearly all of them can skip the regexes.
    is_clean = has_visible_ascii_ends(raw) & ~raw.endswith(".0")
    return when(is_clean, raw).otherwise(regexp_replace(strip(raw), r"\.0\z", ""))


def build_code_lookup(municipalities: DataFrame) -> DataFrame:
    """Build a lookup table with one row per `spelling`: a full code or its six-digit prefix.

    Health systems often omit the seventh digit, which is a check digit. Listing both forms allows
    a single equi-join. A prefix shared by several codes is 'ambiguous' and resolves to null.
    """
    code = col("mun_code")
    prefix = regexp_substr(code, lit(r"\A[0-9]{6}"))
    municipality = struct("mun_code", "state_id")
    exact_match = F.max(when(col("spelling") == code, municipality))
    unique_match = when(count("*") == 1, F.max(municipality))
    status = when(exact_match.isNotNull(), "exact").when(
        unique_match.isNotNull(), "prefix"
    )
    return (
        municipalities.select("mun_code", "state_id", code.alias("spelling"))
        .union(municipalities.select("mun_code", "state_id", prefix))
        .filter(col("spelling") != "")
        .groupBy("spelling")
        .agg(
            coalesce(exact_match, unique_match).alias("match"),
            status.otherwise("ambiguous").alias("status"),
        )
        .select("spelling", "match.*", col("status").alias("code_status"))
    )


def resolve_codes(
    df: DataFrame, municipalities: DataFrame, code_col: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Look up the raw code in `code_col` and add `mun_code`, `state_id` and `code_status`.

    The status is 'exact' or 'prefix' for a match, otherwise 'missing', 'ambiguous' or 'unknown'.
    To mitigate join skew, `spread_by` names columns that vary among the rows of one large city.
    """
    normalized = df.withColumn("spelling", clean_code(col(code_col)))
    unmatched_status = when(col("spelling") != "", "unknown").otherwise("missing")
    code_lookup = build_code_lookup(municipalities)
    return (
        lookup_join(normalized, code_lookup, ["spelling"], "left", spread_by=spread_by)
        .withColumn("code_status", coalesce("code_status", unmatched_status))
        .drop("spelling")
    )


def find_frequent_unresolved_codes(
    feed: DataFrame, municipalities: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find raw codes that each account for at least `min_share` of rows with an unresolved code.

    Codes are counted before they are resolved, which leaves so few rows that no sketch is needed.
    """
    counts = (
        feed.dropna(subset=["mun_raw"])
        .groupBy("mun_raw")
        .agg(count("*").alias("n_rows"))
    )
    resolved = resolve_codes(counts, municipalities, "mun_raw", spread_by=["mun_raw"])
    unresolved = materialize(
        resolved.filter(col("mun_code").isNull()).select("mun_raw", "n_rows")
    )
    return unresolved.withColumn(
        "n_unresolved", unresolved.agg(F.sum("n_rows")).scalar()
    ).filter(col("n_rows") >= decimal_share(col("n_unresolved"), min_share))
