"""Helpers for materializing intermediate results that survive executor loss, and for parallelism.

All intermediate data is stored under the shared folder configured in `spark.checkpoint.dir`.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vaxlake.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

# The folder of the current thread's innermost `enclosed_tables` block.
_scoped_folder: ContextVar[Folder | None] = ContextVar("enclosure", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not location:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        location = f"file:{_get_local_folder()}"
    return Folder(spark, location)


@cache
def _get_local_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="vaxlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary shared folder that lasts until the application exits."""
    return get_shared_folder(spark).make_temporary_child(f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary shared table and return a DataFrame that reads it.

    This truncates the lineage and fixes the results of non-deterministic operations. Unlike a
    checkpoint, a table also gives the optimizer accurate size statistics and allows column pruning.
    The table lasts until the application exits, or until the current `enclosed_tables` block does.
    """
    return _write_and_read_back(
        rows, _new_table_folder(rows.sparkSession, _scoped_folder.get())
    )


@contextmanager
def enclosed_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Delete on exit all tables this thread materialized in the block, including within operators.

    Yields a function that materializes results in the outer scope, so they outlive the block.
    """
    outer_folder = _scoped_folder.get()
    with get_shared_folder(spark).working_child(f"tables-{uuid.uuid4().hex}") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield lambda rows: _write_and_read_back(
                rows, _new_table_folder(spark, outer_folder)
            )
        finally:
            _scoped_folder.reset(token)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the block exits."""
    with get_shared_folder(spark).working_child(f"steps-{uuid.uuid4().hex}") as folder:
        yield lambda rows: _write_and_read_back(rows, folder / uuid.uuid4().hex)


def _new_table_folder(spark: SparkSession, parent: Folder | None) -> Folder:
    return (
        parent / uuid.uuid4().hex if parent else create_scratch_folder(spark, "table")
    )


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Spark recomputes any lost cache blocks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise run as one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
