"""Load dose files continuously as they are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from vaxlake import layout
from vaxlake.ingestion.dose_files import (
    loaded,
    aggregate_monthly_totals,
    filter_quarantined,
    parse_typed_records,
)
from vaxlake.operators.joins import skew_join
from vaxlake.sources.archives import read_blocks
from vaxlake.sources.lake import Lake
from vaxlake.sources.web import filter_successful_downloads
from vaxlake.streaming.runner import start_stream
from vaxlake.workspace import scratch_tables


def start_file_loading(
    lake: Lake, remote_files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each new file's records to the records or quarantine table.

    Each URL is loaded once. Files are deduplicated against a table of previously loaded URLs,
    because Spark's built-in deduplication would shuffle the file payloads.
    """
    file_key = ["url", "arrival"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(lake.spark) as materialize_temp:
            numbered_df = batch_df.withColumn("arrival", monotonically_increasing_id())
            blocks_df = materialize_temp(read_blocks(numbered_df, file_key))
            seen_files_df = lake.read(layout.STREAMED_FILES).filter(
                col("batch") < batch_id
            )
            first_arrivals_df = blocks_df.groupBy("url").agg(
                F.min("arrival").alias("arrival")
            )
            lake.write_partition(
                layout.STREAMED_FILES,
                batch_id,
                first_arrivals_df.join(seen_files_df, "url", "left_anti"),
            )
            new_files_df = lake.read_partition(layout.STREAMED_FILES, batch_id)
            records_df = materialize_temp(
                parse_typed_records(
                    skew_join(
                        blocks_df, new_files_df, file_key, spread_by=["first_row_no"]
                    )
                )
            )
            lake.write_partition(
                layout.STREAMED_RECORDS, batch_id, loaded(records_df), rebalance=False
            )
            lake.write_partition(
                layout.STREAMED_QUARANTINE, batch_id, filter_quarantined(records_df)
            )
        loaded_df = lake.read_partition(layout.STREAMED_RECORDS, batch_id)
        lake.write_partition(
            layout.STREAMED_TOTALS, batch_id, aggregate_monthly_totals(loaded_df)
        )

    downloads_df = filter_successful_downloads(remote_files).select("url", "payload")
    return start_stream(lake, "file_loading", downloads_df, write_batch, interval)


def read_loaded_totals(lake: Lake) -> DataFrame:
    """Return the total files, records and doses loaded so far, per reporting month.

    Each file belongs to exactly one batch, so file counts can also be summed across batches.
    """
    sums = [F.sum(name).alias(name) for name in ("n_files", "n_records", "doses")]
    return lake.read(layout.STREAMED_TOTALS).groupBy("ano", "mes").agg(*sums)
