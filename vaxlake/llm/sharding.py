"""Shard assignment by jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the number of shards, so no hash ring or lookup table is
needed. When a shard is added, it receives an even share of the rows and no other row moves.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from vaxlake.llm.columns import column_named
from vaxlake.llm.storage import materialise
from vaxlake.operators.ordering import with_row_numbers

# Rows are numbered in about this many hash ranges in total, so no task sorts a whole shard.
N_HASH_RANGES = 2**16
MAX_SHARDS = 2**20
# A hash range is skewed if it exceeds both this many rows and eight times the mean range size.
MIN_CROWD = 2**12

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def assign_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and its gapless, 0-based `slot` in it, overwriting existing columns.

    Slots are ordered by key hash, which is pseudo-random but deterministic. The rows are shuffled
    once and their keys are read a second time, so `docs` must be deterministic. Rows with a hot key
    are numbered separately, across multiple tasks.

    Rows with equal keys, including null, share a shard and get consecutive slots, ordered by the
    tie-breaker columns in `ties`. The text is not used. Empty input returns no rows.
    """
    payload_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    range_bits = max((N_HASH_RANGES // max(n_shards, 1)).bit_length() - 1, 1)
    hashed_df = docs.select(
        struct(*map(column_named, payload_cols)).alias("row"),
        shard_for_key(column_named(key), n_shards).alias("shard"),
        _key_hash(column_named(key)).alias("code"),
    ).withColumn("part", shiftright("code", 64 - range_bits))
    range_keys = ["shard", "part"]
    sort_cols = ["code", *(col("row")[name] for name in ties)]

    shard_window = Window.partitionBy("shard").orderBy("part")
    range_counts = hashed_df.groupBy(*range_keys).agg(count("*").alias("n"))
    range_offsets = materialise(
        range_counts.withColumn("before", F.sum("n").over(shard_window) - col("n"))
    )
    total_rows, max_range_rows = range_offsets.agg(F.sum("n"), F.max("n")).first()
    skew_threshold = max(MIN_CROWD, 8 * (total_rows or 0) // (n_shards << range_bits))
    # Safe to broadcast: at most max(N_HASH_RANGES, 2 * MAX_SHARDS) rows, for any corpus size.
    joined_df = hashed_df.join(broadcast(range_offsets), range_keys)
    row_number = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*sort_cols)
    )
    numbered_df = joined_df.filter(col("n") <= skew_threshold).withColumn(
        "number", row_number
    )
    if total_rows and max_range_rows > skew_threshold:
        skewed_df = materialise(
            joined_df.filter(col("n") > skew_threshold).withColumn(
                "id", monotonically_increasing_id()
            )
        )
        numbered_skewed_df = with_row_numbers(
            skewed_df, range_keys, [*sort_cols, "id"], "number"
        )
        numbered_df = numbered_df.union(numbered_skewed_df.select(numbered_df.columns))
    return numbered_df.select(
        "row.*", "shard", (col("before") + col("number") - 1).alias("slot")
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the 0-based shard for a key of any type. Keys are cast to string before hashing."""
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(_key_hash(key))


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the jump consistent hash of each 64-bit key: its last jump below `n_shards`."""
    shards = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shards[active] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + np.uint64(1))
        )
        in_range = next_shard < n_shards
        active, state = active[in_range], state[in_range]
        shards[active] = next_shard[in_range]
    return shards


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by shard.

    Each file holds consecutive slots in order; a large shard is written by several tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _key_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))
