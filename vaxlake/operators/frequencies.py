"""Exact value counts with per-task memory usage that is independent of table size."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, inline, posexplode
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Approximate maximum of distinct values aggregated per task, reached when all values are unique.
VALUES_PER_TASK = 2**20

_BYTES_PER_TALLY = 2**24
_PRIMITIVE_TYPES = (
    NumericType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def value_frequencies(rows: DataFrame, n_rows: int) -> DataFrame:
    """Return the `count` of each `value`, including null, for each column `position`.

    All columns must have the same type. A plain `groupBy` holds every distinct value of a task's
    input, which for IDs is the entire input. Instead, values are pre-aggregated in fixed-size
    chunks, so a frequent value still shuffles few rows. The partial counts are summed in a number
    of tasks derived from `n_rows`. Each chunk sends its counts to a task as one row of arrays,
    because a shuffle to many partitions holds all of a map task's rows in memory.
    """
    keys = ["position", "value"]
    data_type = rows.schema[0].dataType
    rows = rows.toDF(*(f"column_{position}" for position in range(len(rows.columns))))
    if data_type != StringType() and not isinstance(data_type, _PRIMITIVE_TYPES):
        # Arrow's value_counts does not support nested types.
        return (
            rows.select(posexplode(array(*rows.columns)).alias(*keys))
            .groupBy(keys)
            .count()
        )

    n_tasks = max(math.ceil(n_rows * len(rows.columns) / VALUES_PER_TASK), 1)
    schema = StructType().add("position", "integer").add("task", "integer")
    schema.add("value", ArrayType(data_type)).add("count", ArrayType(LongType()))

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            for position, column in enumerate(chunk.columns):
                task_ids, values, counts = _partition_counts_by_task(
                    column.value_counts(), n_tasks
                )
                positions = pa.repeat(pa.scalar(position, pa.int32()), len(task_ids))
                yield pa.record_batch(
                    [positions, task_ids, values, counts], names=schema.names
                )

    return (
        rows.mapInArrow(count_values, schema)
        .repartitionById(n_tasks, "task")
        .select("task", "position", inline(arrays_zip("value", "count")))
        .groupBy("task", *keys)
        .agg(F.sum("count").alias("count"))
        .drop("task")
    )


def _partition_counts_by_task(
    value_counts: pa.StructArray, n_tasks: int
) -> tuple[pa.Array, ...]:
    """Hash-partition the counts, returning the task IDs used and each task's values and counts."""
    task_ids = (_stable_hashes(value_counts.field("values")) % n_tasks).astype(
        np.min_scalar_type(n_tasks)
    )
    order = np.argsort(task_ids, kind="stable")
    unique_task_ids, starts = np.unique(task_ids[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = (
        pa.ListArray.from_arrays(offsets, field)
        for field in value_counts.take(order).flatten()
    )
    return pa.array(unique_task_ids, pa.int32()), *lists


def _stable_hashes(values: pa.Array) -> np.ndarray:
    """Return hashes that are equal across processes for values that Spark groups together."""
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        # Spark strings are not guaranteed to be valid UTF-8.
        values = values.cast(pa.large_binary())
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    if pa.types.is_floating(values.type):
        # Normalise zero and NaN, which each have multiple bit patterns.
        non_null = np.nan_to_num(non_null) + 0.0
    hashes = np.zeros(len(values), np.uint64)
    is_valid = np.asarray(values.is_valid())
    hashes[is_valid] = pd.util.hash_array(non_null, categorize=False)
    return hashes


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _BYTES_PER_TALLY:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
