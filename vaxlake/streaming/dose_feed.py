"""Validate and monitor the dose feed as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from vaxlake import layout
from vaxlake.cleaning.codes import resolve_codes
from vaxlake.cleaning.doses import (
    validate_records,
    filter_rejected,
    reporting_delay,
    trusted,
)
from vaxlake.operators.ordering import deduplicate_within_batches
from vaxlake.sources.lake import Lake
from vaxlake.streaming.runner import start_stream
from vaxlake.workspace import cached

WINDOW_DAYS = 7
LATE_AFTER_DAYS = 30


def start_validation(
    lake: Lake, feed: DataFrame, municipalities: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that writes each record version to the accepted or rejected table.

    Each version is written once, no matter how late its duplicates arrive.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_records(batch_df, municipalities)) as validated_df:
            rejected_df = filter_rejected(validated_df).withColumnRenamed(
                "problem", "verdict"
            )
            lake.write_partition(
                layout.ACCEPTED_VERSIONS, batch_id, trusted(validated_df)
            )
            lake.write_partition(layout.REJECTED_VERSIONS, batch_id, rejected_df)

    version_key = ["record_id", "revision"]
    deduplicated_df = deduplicate_within_batches(
        feed, version_key, "revision"
    ).dropDuplicates(version_key)
    return start_stream(lake, "validation", deduplicated_df, write_batch, interval)


def read_daily_verdicts(lake: Lake) -> DataFrame:
    """Count the stored record versions by arrival date and validation result (`verdict`)."""
    accepted_df = lake.read(layout.ACCEPTED_VERSIONS).select(
        "received_at", lit("accepted")
    )
    return (
        lake.read(layout.REJECTED_VERSIONS)
        .select("received_at", "verdict")
        .union(accepted_df)
        .groupBy(col("received_at").cast("date").alias("received_on"), "verdict")
        .agg(count("*").alias("n_versions"))
    )


def start_arrival_monitor(
    lake: Lake, feed: DataFrame, municipalities: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts total and late arrivals per state and sliding 7-day window.

    The stream aggregates by day and rolls the days up into windows. Each row therefore updates one
    counter instead of seven, and the state store has one row per day and `state_id` at any volume.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
        window_counts_df = (
            batch_df.withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "state_id")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))
        )
        lake.write(layout.ARRIVAL_WINDOWS, window_counts_df)

    is_late = reporting_delay() > LATE_AFTER_DAYS
    daily_counts_df = (
        resolve_codes(feed, municipalities, "mun_raw", spread_by=["record_id"])
        .groupBy(col("received_at").cast("date").alias("day"), "state_id")
        .agg(count("*").alias("n_rows"), count_if(is_late).alias("n_late"))
    )
    return start_stream(
        lake, "arrival_monitor", daily_counts_df, write_batch, interval, "complete"
    )
