"""Queries that run a streaming job over all available input and return its results."""

from pyspark.sql import DataFrame, SparkSession

from vaxlake import layout
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake
from vaxlake.streaming import coverage, dose_feed, dose_files


def stream_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dose files and return file, record and dose counts per reporting month."""
    files = Inputs(spark, data_dir).stream("remote_files")
    lake = Lake.scratch(spark)
    dose_files.start_file_loading(lake, files).awaitTermination()
    return dose_files.read_loaded_totals(lake)


def stream_validate_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed as a stream and count stored versions per arrival date and verdict."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    feed = inputs.stream("dose_records")
    dose_feed.start_validation(lake, feed, inputs.municipalities).awaitTermination()
    return dose_feed.read_daily_verdicts(lake)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count total and late arrivals per state and one-week sliding window."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    feed = inputs.stream("dose_records")
    dose_feed.start_arrival_monitor(
        lake, feed, inputs.municipalities
    ).awaitTermination()
    return lake.read(layout.ARRIVAL_WINDOWS)


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update coverage from the feed and return the table once it has caught up."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    feed = inputs.stream("dose_records")
    reference_tables = (inputs.targets, inputs.municipalities)
    coverage.start_coverage_updates(lake, feed, *reference_tables).awaitTermination()
    return lake.read(layout.STREAMED_COVERAGE).drop("state_id")
