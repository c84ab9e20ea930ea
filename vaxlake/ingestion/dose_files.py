"""Parse published dose files into typed records and reconcile them with the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    size,
    when,
    zeroifnull,
)

from vaxlake.functions.text import parse_integer
from vaxlake.operators.joins import skew_join
from vaxlake.sources.archives import select_columns
from vaxlake.workspace import materialize

# A record is quarantined unless all of these columns parse as integers.
REQUIRED_COLUMNS = ("record_id", "revision", "ano", "mes", "doses")

# Optional columns and their types. Codes and lot numbers stay strings to preserve leading zeros.
OPTIONAL_COLUMNS = {
    "mun_raw": "string",
    "mun_name": "string",
    "vaccine": "string",
    "age_band": "string",
    "applied_on": "date",
    "dose_no": "int",
    "sex": "string",
    "facility_id": "bigint",
    "lot": "string",
    "notes": "string",
}


def parse_typed_records(
    blocks: DataFrame, keys: tuple[str, ...] = ("url",), outer: bool = False
) -> DataFrame:
    """Return one typed row per record, with a quarantine `reason` that is null for valid records.

    Optional values that are missing or fail to cast become null without invalidating the record.
    Only quarantined records keep their raw text. With `outer`, a file with no records yields a
    row of nulls.
    """
    raw_df = select_columns(
        blocks.withColumn("n_columns", size("header")),
        [*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS],
        [*keys, "n_columns"],
        outer=outer,
    )
    typed_df = raw_df.withColumns(
        {name: parse_integer(col(name)) for name in REQUIRED_COLUMNS}
        | {
            name: col(name).try_cast(data_type)
            for name, data_type in OPTIONAL_COLUMNS.items()
        }
    )
    reason = coalesce(
        when(col("n_fields") != col("n_columns"), "wrong_field_count"),
        *(when(col(name).isNull(), f"bad_{name}") for name in REQUIRED_COLUMNS),
    )
    return (
        typed_df.withColumn("reason", when(col("row_no").isNotNull(), reason))
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .drop("n_fields", "n_columns")
    )


def loaded(records: DataFrame) -> DataFrame:
    return records.filter("row_no IS NOT NULL AND reason IS NULL").drop(
        "reason", "record"
    )


def filter_quarantined(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull())


def build_load_report(
    files: DataFrame, valid_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Report the read outcome and loaded and quarantined counts per file (`url`, `problem`)."""
    combined_df = files.unionByName(
        valid_df.select("url", "doses"), allowMissingColumns=True
    ).unionByName(quarantined_df.select("url", "reason"), allowMissingColumns=True)
    return combined_df.groupBy("url").agg(
        when(count("problem") > 0, "no_csv").otherwise("read").alias("outcome"),
        count("doses").alias("n_loaded"),
        count("reason").alias("n_quarantined"),
        zeroifnull(F.sum("doses")).alias("doses"),
    )


def build_member_report(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Report each archive member's header and its record, value and character counts."""
    member_keys = ["url", "member_pos"]
    metric_cols = ("n_records", "n_ragged", "n_values", "n_characters")
    counts_by_width = records.groupBy(*member_keys, size("fields").alias("width")).agg(
        count("*").alias("n_records"),
        F.sum(size(array_remove("fields", ""))).alias("n_values"),
        F.sum(length(concat_ws("", "fields"))).alias("n_characters"),
    )
    return (
        headers.join(counts_by_width, member_keys, "left")
        .withColumn("n_ragged", when(col("width") != size("header"), col("n_records")))
        .groupBy(
            *member_keys,
            "member",
            "outcome",
            array_join("header", ";", "").alias("header"),
        )
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )


def aggregate_monthly_totals(records: DataFrame) -> DataFrame:
    """Aggregate file, record and dose totals by reporting month, including invalid months."""
    return records.groupBy("ano", "mes").agg(
        count_distinct("url").alias("n_files"),
        count("*").alias("n_records"),
        F.sum("doses").alias("doses"),
    )


def reconcile(records: DataFrame, current_feed: DataFrame) -> DataFrame:
    """Compare loaded records with their current feed revision and count the outcomes per file."""
    published = materialize(
        records.select("url", "row_no", "record_id", "revision", "doses")
    )
    feed = current_feed.select(
        "record_id",
        col("revision").alias("feed_revision"),
        col("doses").alias("feed_doses"),
    )
    revision = col("revision")
    feed_revision = col("feed_revision")
    doses_match = col("doses").eqNullSafe(col("feed_doses"))
    conditions: dict[str, Column] = {
        "n_absent": feed_revision.isNull(),
        "n_stale": feed_revision > revision,
        "n_ahead": feed_revision < revision,
        "n_equal": (feed_revision == revision) & doses_match,
        "n_differing": (feed_revision == revision) & ~doses_match,
    }
    return (
        skew_join(published, feed, ["record_id"], "left", spread_by=["url", "row_no"])
        .groupBy("url")
        .agg(
            count("*").alias("n_loaded"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
