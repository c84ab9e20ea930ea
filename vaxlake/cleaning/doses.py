"""Deduplicate and validate dose records.

The feed contains versioned records, including duplicates and corrections, in any order. Only a
record's highest revision counts. If it fails validation, there is no fallback to an earlier one.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lit,
    make_date,
    struct,
    upper,
    when,
)

from vaxlake.cleaning.codes import resolve_codes
from vaxlake.functions.text import empty_to_null, strip
from vaxlake.operators.ordering import top_n_per_group


def deduplicate_versions(feed: DataFrame) -> DataFrame:
    """Drop resent duplicates, keeping one row per record and revision."""
    return top_n_per_group(feed, ["record_id", "revision"], ["revision"])


def get_latest_versions(feed: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return each record's highest revision, optionally only if that revision meets `condition`.

    The filter can't simply be pushed down, since a correction that fails it still supersedes a
    version that meets it. However, first revisions, which are most of the feed, supersede nothing,
    so those that fail it are dropped before the shuffle.
    """
    if condition is None:
        return top_n_per_group(feed, ["record_id"], [desc("revision")])
    min_revision = feed.filter(condition).agg(F.min("revision")).scalar()
    return get_latest_versions(
        feed.filter(condition | (col("revision") > min_revision))
    ).filter(condition)


def get_newer_versions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest versions in `batch` that are newer than any `stored` for the same record.

    `previous` is a struct of the stored version that each supersedes, or null for a new record.
    """
    latest_stored = get_latest_versions(stored)
    previous = latest_stored.select(
        "record_id", struct(*stored.columns).alias("previous")
    )
    return (
        get_latest_versions(batch)
        .join(previous, "record_id", "left")
        .filter(col("previous").isNull() | (col("revision") > col("previous.revision")))
    )


def _validation_rules() -> list[tuple[Column, Column]]:
    """Return (validity predicate, problem to report on failure) pairs in reporting order."""
    code_problem = when(col("code_status") == "missing", "missing_code").otherwise(
        "unknown_code"
    )
    return [
        (col("mun_code").isNotNull(), code_problem),
        (col("doses") >= 0, lit("bad_doses")),
        (col("ano").isNotNull() & col("mes").between(1, 12), lit("bad_period")),
    ]


def validate_records(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Resolve each record's municipality, and add its first `problem` and `n_problems`."""
    problems = [
        when(rule, None).otherwise(problem) for rule, problem in _validation_rules()
    ]
    n_problems = reduce(
        operator.add, (problem.isNotNull().cast("int") for problem in problems)
    )
    resolved = resolve_codes(
        records, municipalities, "mun_raw", spread_by=["record_id"]
    )
    return resolved.withColumns(
        {"problem": coalesce(*problems), "n_problems": n_problems}
    )


def trusted(validated: DataFrame) -> DataFrame:
    """Keep the records that pass validation and normalise their vaccine code."""
    # Filtering on the rules themselves, rather than on `problem`, enables predicate pushdown.
    is_valid = reduce(operator.and_, (rule for rule, _ in _validation_rules()))
    return validated.filter(is_valid).withColumn("vaccine", normalize_vaccine())


def flag_trusted(validated: DataFrame, is_eligible: Column) -> DataFrame:
    """Flag valid, eligible records as `is_trusted` and normalise their vaccine; keep all rows."""
    is_trusted = is_eligible & col("problem").isNull()
    vaccine = when(is_trusted, normalize_vaccine()).otherwise(col("vaccine"))
    return validated.withColumns({"is_trusted": is_trusted, "vaccine": vaccine})


def normalize_vaccine() -> Column:
    return empty_to_null(upper(strip(col("vaccine"))))


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("problem").isNotNull())


def get_trusted_records(
    feed: DataFrame, municipalities: DataFrame, year: int | None = None
) -> DataFrame:
    """Return the latest record versions that pass validation, with `mun_code` and `state_id`."""
    year_filter = None if year is None else col("ano") == year
    return trusted(
        validate_records(get_latest_versions(feed, year_filter), municipalities)
    )


def aggregate_trusted_doses(
    feed: DataFrame,
    municipalities: DataFrame,
    group_cols: Sequence[str] = (),
    year: int | None = None,
) -> DataFrame:
    """Return partial sums of trusted `doses` by municipality, year and `group_cols`.

    The rows add up to the same totals as `get_trusted_records`. Doses are pre-aggregated by raw
    code, so only those sums are joined to the municipality reference table.
    """
    year_filter = None if year is None else col("ano") == year
    _, *value_rules = (rule for rule, _ in _validation_rules())
    partial_sums = (
        get_latest_versions(feed, year_filter)
        .filter(reduce(operator.and_, value_rules))
        .groupBy("mun_raw", "ano", *group_cols)
        .agg(F.sum("doses").alias("doses"))
    )
    resolved = resolve_codes(
        partial_sums, municipalities, "mun_raw", spread_by=["mun_raw"]
    )
    matched = resolved.filter(col("mun_code").isNotNull())
    return (
        matched.withColumn("vaccine", normalize_vaccine())
        if "vaccine" in group_cols
        else matched
    )


def reporting_delay() -> Column:
    """Return the days from a dose to the receipt of its record, or null if unknown or negative."""
    days = datediff(col("received_at").cast("date"), "applied_on")
    return when(days >= 0, days)


def received_before(year: int) -> Column:
    """Return a predicate for rows received before `year` that can be pushed down to the scan."""
    return col("received_at") < make_date(lit(year), lit(1), lit(1)).cast(
        "timestamp_ntz"
    )
