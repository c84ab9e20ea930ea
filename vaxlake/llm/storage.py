"""Materialise intermediate results as shared tables so shuffle files can be deleted immediately."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vaxlake.workspace import Materializer, enclosed_tables, materialize, scratch_tables

# Without this, Spark retains the files of every corpus shuffle until garbage collection runs.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
_conf_lock = threading.Lock()


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` once to a shared table, kept until the application or `enclosed` block ends."""
    return _materialise_with_shuffle_cleanup(materialize, rows)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialise` whose tables are deleted when the block exits."""
    with scratch_tables(spark) as store:
        yield partial(_materialise_with_shuffle_cleanup, store)


@contextmanager
def enclosed(spark: SparkSession) -> Iterator[Materializer]:
    """Delete all tables materialised within the block when it exits.

    Yields a function for materialising results that must outlive the block.
    """
    with enclosed_tables(spark) as store_result:
        yield partial(_materialise_with_shuffle_cleanup, store_result)


def _materialise_with_shuffle_cleanup(
    store: Materializer, rows: DataFrame
) -> DataFrame:
    with default_setting(rows.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        return store(rows)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session has already set it."""
    with _conf_lock:
        was_unset = spark.conf.get(key, None) is None
        if was_unset:
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)
