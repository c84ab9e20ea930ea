"""Schemas and readers for the input tables, each a single Parquet file or folder.

`ano` is the year and `mes` the month. `status` is an HTTP status, null if there was no response.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "dose_records": """
        record_id bigint, revision int, received_at timestamp_ntz, mun_raw string, ano int,
        mes int, vaccine string, age_band string, doses bigint, applied_on date, dose_no int,
        patient_id bigint, sex string, facility_id bigint, lot string, notes string""",
    "municipalities": """
        mun_code string, mun_name string, state_id bigint, macro_region string, income double,
        hdi double, urban_share double, population bigint, neighbours array<string>""",
    "target_populations": """
        mun_code string, district_id bigint, ano int, vaccine string, age_band string,
        population bigint""",
    "series_targets": "target_id bigint, mun_code string, ano int, vaccine string, people bigint",
    "facilities": "facility_id bigint, mun_code string, facility_name string, facility_kind string",
    "vaccines": "vaccine string, vaccine_name string, series_doses int, min_gap_days int",
    "ingest_requests": """
        request_id bigint, ano int, dataset_slug string, requested_at timestamp_ntz""",
    "catalog_responses": """
        dataset string, ano int, fetched_at timestamp_ntz, status int, body string,
        fetch_error string""",
    "portal_pages": "url string, status int, html string",
    "remote_files": "url string, status int, payload binary, modified_at timestamp_ntz",
    "population_responses": """
        response_id bigint, ano int, batch_id bigint, fetched_at timestamp_ntz, status int,
        body string, fetch_error string""",
}

# A backlog is processed in micro-batches of this size, so an interruption loses little work.
BYTES_PER_BATCH = 16 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the input table `name` as a stream that picks up new files as they are added."""
    # The file source only accepts a single file as a glob; the braces turn the name into one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, e.g. of arguments or model settings, read without tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
