"""Read and write the Parquet tables of a data lake using idempotent writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, format_string, lit
from pyspark.sql.types import StructType

from vaxlake.sources.files import copy_folders, is_reachable
from vaxlake.sources.folders import SUCCESS_MARKER, Folder
from vaxlake.sources.parquet_files import copy_partitioned, copy_without
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import run_concurrently, create_scratch_folder

STAGING_DIR = "staging"

# Files below this size are compacted when their partition is rewritten.
SMALL_FILE_BYTES = 2**19

_MARK_SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Table:
    """A table definition: its path within the lake, schema and partition columns."""

    location: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema."""
        struct_type = StructType.fromDDL(self.schema)
        return rows.select(*struct_type.names).to(struct_type)

    def partition_name(self) -> Column:
        """Return an expression for each row's partition path, such as `ano=2024/mes=3`."""
        template = "/".join(f"{column}=%s" for column in self.partition_by)
        return format_string(template, *self.partition_by)


def make_overwrite_writer(
    rows: DataFrame, partitions: str = "static"
) -> DataFrameWriter:
    """Return a writer that overwrites its target, or with "dynamic" only the partitions written."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", partitions)
        .option(_MARK_SUCCESS_OPTION, "true")
    )


class Lake:
    """The tables under one root folder. Each table must have a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared folder that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake").uri)

    def folder(self, table: Table) -> Folder:
        return self.root / table.location

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written."""
        folder = self.folder(table)
        if not folder.exists():
            return create_literal_table(self.spark, [], table.schema)
        return table.conform(self.spark.read.schema(table.schema).parquet(folder.uri))

    def read_partition(self, table: Table, value: int) -> DataFrame:
        """Read the partition that `write_partition` wrote for `value`, without listing others."""
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.folder(table).uri
        )
        return table.conform(reader.parquet(self._partition(table, value).uri))

    def read_partitions(self, table: Table, names: Iterable[str]) -> DataFrame:
        """Read the named partitions without listing the others."""
        folder = self.folder(table)
        paths = [f"{folder.uri}/{name}" for name in sorted(names) if folder.holds(name)]
        if not paths:
            return create_literal_table(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option("basePath", folder.uri)
        return table.conform(reader.parquet(*paths))

    def write(self, table: Table, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table.

        Rebalancing gives each partition a few well-sized files and splits a skewed one across
        tasks. Disable it if the rows are already clustered by partition.
        """
        _write_parquet(
            table.conform(rows), self.folder(table), table.partition_by, rebalance
        )

    def write_all(
        self, table_dfs: Mapping[Table, DataFrame], rebalance: bool = True
    ) -> None:
        """Overwrite several tables concurrently."""
        writes = [
            partial(self.write, table, rows, rebalance)
            for table, rows in table_dfs.items()
        ]
        run_concurrently(self.spark, writes)

    @contextmanager
    def write_marked(
        self, table: Table, rows: DataFrame, flag_column: str
    ) -> Iterator[DataFrame]:
        """Overwrite a partitioned table with the rows where `flag_column` is true; yield the rest.

        Spark computes and writes the rows only once. The flagged rows, which must already have the
        table's types, are then copied in columnar batches, without a sort or a shuffle.
        """
        folder = self.folder(table)
        columns = StructType.fromDDL(table.schema).names
        with (self.root / STAGING_DIR).working_child(
            f"marked-{uuid.uuid4().hex}"
        ) as staging:
            all_dir = staging / "all"
            flagged_dir = staging / "share"
            _write_parquet(rows, all_dir)
            copy_partitioned(
                self.spark,
                all_dir,
                flagged_dir,
                flag_column,
                columns,
                table.partition_by,
            )
            empty_df = create_literal_table(self.spark, [], table.schema)
            writer = make_overwrite_writer(empty_df).partitionBy(*table.partition_by)
            writer.option(_MARK_SUCCESS_OPTION, "false").parquet(folder.uri)
            flagged_dir.move_entries_to(folder)
            folder.mark(SUCCESS_MARKER)
            staged_df = self.spark.read.schema(rows.schema).parquet(all_dir.uri)
            yield staged_df.filter(~col(flag_column).eqNullSafe(True))

    def write_partition(
        self, table: Table, value: int, rows: DataFrame, rebalance: bool = True
    ) -> None:
        """Overwrite the top-level partition for `value`, even if `rows` is empty."""
        first_column, *other_columns = table.partition_by
        rows = table.conform(rows.withColumn(first_column, lit(value))).drop(
            first_column
        )
        _write_parquet(
            rows, self._partition(table, value), tuple(other_columns), rebalance
        )

    def has_partition(self, table: Table, value: int) -> bool:
        """Return whether `write_partition` has completed for `value`."""
        return self._partition(table, value).is_complete()

    def last_partition(self, table: Table) -> int:
        """Return the highest value for which `write_partition` has completed, or 0 if none."""
        values = sorted(
            int(name.partition("=")[2]) for name in self.folder(table).names()
        )
        return next(
            (value for value in reversed(values) if self.has_partition(table, value)), 0
        )

    def fill_partitions(self, table: Table, rows: DataFrame) -> None:
        """Add or overwrite the partitions present in `rows`, leaving all others unchanged."""
        _write_parquet(
            table.conform(rows),
            self.folder(table),
            table.partition_by,
            partitions="dynamic",
        )

    def replace_partitions(
        self, table: Table, rows: DataFrame, names: set[str]
    ) -> None:
        """Overwrite the named partitions with `rows`, which is evaluated twice.

        Unlike Spark's dynamic overwrite, this empties a named partition that receives no rows.
        """
        rows = table.conform(rows)
        folder = self.folder(table)
        write_rows = partial(self.fill_partitions, table, rows)
        list_partitions = partial(partition_names, table, rows)
        _, written = run_concurrently(self.spark, [write_rows, list_partitions])
        empty_df = create_literal_table(self.spark, [], table.schema).drop(
            *table.partition_by
        )
        run_concurrently(
            self.spark,
            [
                partial(_write_parquet, empty_df, folder / name)
                for name in names - written
            ],
        )

    def upsert(
        self,
        table: Table,
        key: list[str],
        removed: DataFrame,
        added: DataFrame,
        step: int,
        deduplicate: bool = True,
    ) -> None:
        """Delete `removed` and insert `added`, rewriting only the partitions of `removed`.

        `removed` needs the key and partition columns. Each added row must belong to one of those
        partitions or to a new one. The affected files are staged before any is overwritten, so
        retrying an interrupted call resumes from the staged copy. Each table has one staging
        folder, so an interruption leaves at most one copy behind, until the next rewrite.

        Disable `deduplicate` only if this step was never attempted and every key of `added` that
        is already in the table is also in `removed`. Large files are then copied back with the
        removed rows filtered out, avoiding a shuffle.
        """
        counts_df = removed.groupBy(*table.partition_by).count()
        removed_counts = dict(
            counts_df.select(table.partition_name(), "count").collect()
        )
        affected_partitions = set(removed_counts)
        if not affected_partitions:
            self._publish(table, added, affected_partitions)
            return

        staging = self.root / STAGING_DIR / table.location
        stage_partitions = partial(
            self._copy_partitions, table, affected_partitions, step
        )
        is_staged = staging.is_complete() and staging.holds(f"staged={step}")
        with nullcontext() if is_staged else staging.written_for_now(stage_partitions):
            staged_df = self.spark.read.schema(table.schema).parquet(staging.uri)
            changed_keys_df = removed.select(key)
            use_file_copy = (
                not deduplicate and len(key) == 1 and is_reachable(staging.uri)
            )
            if deduplicate:
                # The partitions may already contain the added rows.
                changed_keys_df = changed_keys_df.union(added.select(key))
            elif use_file_copy:
                staged_df = staged_df.filter(
                    col("_metadata.file_size") < SMALL_FILE_BYTES
                )
            unchanged_df = table.conform(
                staged_df.join(changed_keys_df, key, "left_anti")
            )
            self._publish(
                table, unchanged_df.union(table.conform(added)), affected_partitions
            )
            if use_file_copy:
                key_field = StructType.fromDDL(table.schema)[key[0]]
                key_value = col(key_field.name).cast(key_field.dataType).alias("value")
                removed_keys_df = removed.select(
                    table.partition_name().alias("folder"), key_value
                )
                staged_dir = staging / f"staged={step}"
                copy_without(
                    removed_keys_df,
                    key_field.name,
                    staged_dir,
                    self.folder(table),
                    SMALL_FILE_BYTES,
                )

    def _copy_partitions(
        self, table: Table, names: set[str], step: int, staging_uri: str
    ) -> None:
        staging = Folder(self.spark, staging_uri)
        # Copying files is far cheaper than decoding and re-encoding rows, which is the fallback.
        use_file_copy = is_reachable(staging_uri)
        rows = self.read_partitions(table, [] if use_file_copy else names)
        writer = make_overwrite_writer(
            rows.withColumn("staged", lit(step))
        ).partitionBy("staged")
        writer.option(_MARK_SUCCESS_OPTION, "false").parquet(staging_uri)
        if use_file_copy:
            copy_folders(
                self.spark, names, self.folder(table), staging / f"staged={step}"
            )
        staging.mark(SUCCESS_MARKER)

    def _publish(
        self, table: Table, rows: DataFrame, affected_partitions: set[str]
    ) -> None:
        if affected_partitions:
            self.replace_partitions(table, rows, affected_partitions)
        else:
            self.fill_partitions(table, rows)

    def _partition(self, table: Table, value: int) -> Folder:
        return self.root / f"{table.location}/{table.partition_by[0]}={value:d}"


def _write_parquet(
    rows: DataFrame,
    folder: Folder,
    partition_by: tuple[str, ...] = (),
    rebalance: bool = True,
    partitions: str = "static",
) -> None:
    if rebalance and partition_by:
        rows = rows.hint("rebalance", *partition_by)
    make_overwrite_writer(rows, partitions).partitionBy(*partition_by).parquet(
        folder.uri
    )


def partition_names(table: Table, rows: DataFrame) -> set[str]:
    """Return the names of the table partitions that `rows` belong to."""
    partitions_df = rows.select(*table.partition_by).distinct()
    return {row[0] for row in partitions_df.select(table.partition_name()).collect()}
