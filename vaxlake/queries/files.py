"""Queries on downloaded files: checksums, archive members, headers and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from vaxlake.cleaning.doses import get_latest_versions
from vaxlake.ingestion import dose_files, inspection
from vaxlake.plans.file_loading import load_files, load_members
from vaxlake.queries.inputs import Inputs
from vaxlake.sources import archives
from vaxlake.sources.lake import Lake

SCAN_COLUMNS = tuple(
    "record_id mun_raw mun_name ano mes vaccine age_band doses lot notes".split()
)


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's size and SHA-256, and identify URLs with duplicate content."""
    return inspection.find_duplicate_files(Inputs(spark, data_dir).files())


def zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members in stored order, flagging the CSV selected for reading."""
    return archives.list_members(Inputs(spark, data_dir).files())


def csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each dose file in header order."""
    headers = inspection.read_headers(Inputs(spark, data_dir).files())
    return headers.select("url", posexplode("header").alias("col_pos", "column_name"))


def zip_csv_scan(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SCAN_COLUMNS,
    row_limit: int | None = None,
) -> DataFrame:
    """Read the records of all zipped and uncompressed dose files as raw strings."""
    return archives.scan_csv(
        Inputs(spark, data_dir).files(), columns, row_limit=row_limit
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing each distinct header with the most common one."""
    return inspection.summarize_header_layouts(
        inspection.read_headers(Inputs(spark, data_dir).files())
    )


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the dose files to help choose its data type."""
    return inspection.profile_columns(Inputs(spark, data_dir).files())


def load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dose files into a typed table and return loaded and quarantined counts per file."""
    return load_files(Lake.scratch(spark), Inputs(spark, data_dir).files())


def load_all_csv_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV member of every archive as strings and return its header and counts."""
    return load_members(Lake.scratch(spark), Inputs(spark, data_dir).files())


def archive_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file with the feed, counting confirmed, corrected and unmatched records."""
    inputs = Inputs(spark, data_dir)
    records = dose_files.loaded(
        dose_files.parse_typed_records(archives.read_blocks(inputs.files()))
    )
    return dose_files.reconcile(records, get_latest_versions(inputs.feed))
