"""Validate the statistics office's responses and convert them to rows or CSV.

A response is a JSON array of objects. The first object holds labels, and its keys are the field
names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from vaxlake.functions.delimited import LINE_END, format_record
from vaxlake.functions.evaluation import with_pushdown_barrier
from vaxlake.functions.json_text import as_table
from vaxlake.functions.urls import is_success
from vaxlake.operators.joins import skew_join

_BATCH_KEY = ["ano", "batch_id"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into `fields` and `records`, or report its first error in `problem`."""
    fetch_succeeded = is_success(col("status"))
    table = with_pushdown_barrier(as_table(when(fetch_succeeded, col("body"))))
    problem = when(~fetch_succeeded, "fetch_failed").otherwise(col("table.problem"))
    return responses.select(
        "response_id", *_BATCH_KEY, "status", table.alias("table")
    ).select(
        "response_id",
        *_BATCH_KEY,
        "table.fields",
        "table.records",
        problem.alias("problem"),
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(col("problem").isNull())


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each year and batch, ignoring later failed fetches.

    Selection uses only the ids, so `responses` is scanned twice and should be materialized.
    """
    return responses.join(
        _get_latest_response_ids(responses),
        col("response_id") == col("newest"),
        "left_semi",
    )


def convert_to_csv(responses: DataFrame) -> DataFrame:
    """Return each response's `header`, `n_records` and `csv` text, or its `problem` if invalid."""
    lines = transform(array_prepend("records", col("fields")), format_record)
    return responses.select(
        "response_id",
        *_BATCH_KEY,
        "problem",
        (array_size("records") - 1).cast("bigint").alias("n_records"),
        array_join("fields", ",").alias("header"),
        concat(array_join(lines, LINE_END), lit(LINE_END)).alias("csv"),
    )


def with_outcomes(summaries: DataFrame) -> DataFrame:
    """Add `outcome`, keeping `n_records` and `header` only for the latest valid responses."""
    is_latest = col("response_id") == col("newest")
    result_columns = {
        name: when(is_latest, col(name)) for name in ("n_records", "header")
    }
    result_columns["outcome"] = coalesce(
        "problem", when(is_latest, "ok"), lit("superseded")
    )
    joined = skew_join(
        summaries,
        _get_latest_response_ids(summaries),
        _BATCH_KEY,
        "left",
        spread_by=["response_id"],
    )
    return joined.withColumns(result_columns)


def explode_field_values(responses: DataFrame) -> DataFrame:
    """Return one row per valid response, object and field, so no schema is needed up front."""
    records = responses.select(
        "response_id", "ano", "fields", posexplode("records").alias("pos", "record")
    )
    # A single task parses each response, so repartition to spread a large one across tasks.
    repartitioned = records.repartition("response_id", "pos")
    return repartitioned.select(
        "*", posexplode("fields").alias("field_pos", "field_name")
    ).select(
        "response_id",
        "pos",
        "field_pos",
        "ano",
        (col("pos") == 0).alias("is_label"),
        "field_name",
        get("record", "field_pos").alias("value"),
    )


def extract_estimate_records(
    responses: DataFrame, code_field: str = "code", value_field: str = "value"
) -> DataFrame:
    """Extract the `code` and `value` strings from each object, skipping the label object."""

    def get_field(name: str) -> Column:
        return get("record", array_position("fields", name).cast("int") - 1)

    records = responses.select("*", posexplode("records").alias("pos", "record"))
    code = get_field(code_field).alias("code")
    value = get_field(value_field).alias("value")
    return records.filter(col("pos") > 0).select(
        "response_id", "ano", "pos", code, value
    )


def _get_latest_response_ids(responses: DataFrame) -> DataFrame:
    return (
        filter_valid_responses(responses)
        .groupBy(*_BATCH_KEY)
        .agg(F.max("response_id").alias("newest"))
    )
