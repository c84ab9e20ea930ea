"""Order-dependent operations on groups that may be too large for a single task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from vaxlake.functions.names import unique_column_name
from vaxlake.workspace import materialize


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the column `rank` if given.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows per
    task. Unlike `max_by` over a struct, this form lets unused columns be pruned at the scan.
    """
    position_col = unique_column_name(rows, "_position")
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = rows.withColumn(position_col, row_number).where(col(position_col) <= n)
    return (
        top_rows.withColumnRenamed(position_col, rank)
        if rank
        else top_rows.drop(position_col)
    )


def deduplicate_within_batches(
    rows: DataFrame, group_by: Sequence[str], order_col: str
) -> DataFrame:
    """Within each Arrow batch, keep only the row with the highest `order_col` for each group.

    Spark's stateful streaming operators do no map-side aggregation. Deduplicating first means a
    skewed group sends one row per batch to the task that holds its state. The `group_by` and
    `order_col` columns must not be null.
    """
    columns = list(dict.fromkeys([*group_by, order_col]))

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.select(columns).to_pandas().sort_values(order_col, kind="stable")
            )
            yield batch.take(
                ordered.drop_duplicates(group_by, keep="last").index.to_numpy()
            )

    return rows.mapInArrow(deduplicate, rows.schema)


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add each amount's running sum as `<name>` and its sum over the group as `<name>_total`.

    A plain window would sort a whole group in one task. Instead, groups are range-partitioned, each
    partition is summed independently, and only the partition totals are combined. `order_by` must
    have no ties within a group, and the amounts must not be null.
    """
    # Range boundaries come from a sample, so materialize the partitions before reading them twice.
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(lit(True).alias("_all"), *group_by),
                "_slice": spark_partition_id(),
                **amounts,
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "_group",
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: zeroifnull(f"_{name}_before") + F.sum(name).over(running_window)
        for name in amounts
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(running_totals)
        .drop("_group", "_slice", *(f"_{name}_before" for name in amounts))
    )


def with_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Number each group's rows from 1 as `<name>`, with the group's size as `<name>_total`."""
    return with_running_totals(rows, group_by, order_by, **{name: lit(1)})
