"""Copy and filter Parquet files in columnar Arrow batches."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from vaxlake.operators.row_tasks import flat_map_rows
from vaxlake.sources.files import locate, list_visible_files
from vaxlake.sources.folders import Folder
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import repartition_across_cores

_ROWS_PER_BATCH = 2**17

# Spark prefers the schema stored under this footer metadata key to the file's actual columns.
_SPARK_SCHEMA_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def copy_without(
    removed_keys_df: DataFrame, key: str, source: Folder, target: Folder, min_bytes: int
) -> None:
    """Copy the files of at least `min_bytes` in each `folder`, dropping rows with a removed `key`.

    `removed_keys_df` has a `folder` within `source` and a key `value` for each row to drop. Only
    these keys are shuffled. The remaining rows stay columnar and in order, which is much cheaper
    than a sort and a row-by-row write. Copies keep their file names, so tasks are safe to retry.
    """
    source_uri, target_uri = source.uri, target.uri

    def copy_partition(group: pa.Table) -> pa.Table:
        partition = group["folder"][0].as_py()
        removed_keys = group["value"].combine_chunks()
        filesystem, source_dir = locate(f"{source_uri}/{partition}")
        _, target_dir = locate(f"{target_uri}/{partition}")
        for file_info in list_visible_files(filesystem, source_dir):
            if file_info.size >= min_bytes:
                filesystem.create_dir(target_dir)
                temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
                _copy_filtered_file(
                    filesystem, file_info.path, temp_path, key, removed_keys
                )
                filesystem.move(temp_path, f"{target_dir}/{file_info.base_name}")
        return pa.table({"folder": [partition]})

    copied_df = (
        repartition_across_cores(removed_keys_df, "folder")
        .groupBy("folder")
        .applyInArrow(copy_partition, "folder string")
    )
    copied_df.write.format("noop").mode("append").save()


def _copy_filtered_file(
    filesystem: fs.FileSystem,
    source_path: str,
    target_path: str,
    key: str,
    removed_keys: pa.Array,
) -> None:
    with (
        pq.ParquetFile(
            source_path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
        ) as reader,
        pq.ParquetWriter(
            target_path, reader.schema_arrow, filesystem=filesystem
        ) as writer,
    ):
        for batch in reader.iter_batches(_ROWS_PER_BATCH, use_threads=False):
            filtered = batch.filter(
                pc.invert(pc.is_in(batch[key], removed_keys, skip_nulls=True))
            )
            if filtered.num_rows:
                writer.write_batch(filtered)


def copy_partitioned(
    spark: SparkSession,
    source: Folder,
    target: Folder,
    flag_column: str,
    columns: Sequence[str],
    partition_by: Sequence[str],
) -> None:
    """Copy `columns` of the rows where `flag_column` is true into partitions under `target`.

    Output files are named after their source files, so tasks are safe to retry.
    """
    target_uri = target.uri

    def copy_file(uri: str) -> Iterator[tuple[str]]:
        (source_fs, source_path), (target_fs, target_dir) = locate(uri), locate(
            target_uri
        )
        dataset = ds.dataset(source_path, filesystem=source_fs, format="parquet")
        metadata = {
            k: v
            for k, v in (dataset.schema.metadata or {}).items()
            if k != _SPARK_SCHEMA_METADATA_KEY
        }
        scanner = dataset.replace_schema(
            dataset.schema.with_metadata(metadata)
        ).scanner(
            columns=list(columns),
            filter=ds.field(flag_column),
            batch_size=_ROWS_PER_BATCH,
            batch_readahead=1,
            use_threads=False,
        )
        ds.write_dataset(
            scanner,
            target_dir,
            filesystem=target_fs,
            format="parquet",
            partitioning=list(partition_by),
            partitioning_flavor="hive",
            max_partitions=_ROWS_PER_BATCH,
            basename_template=f"{{i}}-{posixpath.basename(source_path)}",
            existing_data_behavior="overwrite_or_ignore",
            use_threads=False,
        )
        yield (uri,)

    files_df = create_literal_table(
        spark, [(f"{source.uri}/{name}",) for name in source.names()], "path string"
    )
    copied_df = flat_map_rows(files_df, copy_file, ["path"], [], "path string")
    copied_df.write.format("noop").mode("append").save()
