"""Shared utilities for model training."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

SEED = 17
ROWS_PER_TASK = 50_000
MIN_TASKS = 4


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort `df`, which has `n_rows` rows, so its layout depends only on the data.

    MLlib generates random numbers per partition, so a fixed seed only reproduces a model if the
    partitioning and row order are also the same.
    """
    n_partitions = max(MIN_TASKS, math.ceil(n_rows / ROWS_PER_TASK))
    return df.repartition(n_partitions, *key_columns).sortWithinPartitions(*key_columns)
