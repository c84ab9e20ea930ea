"""Compute corpus-wide key counts for blocks of documents.

Keys are n-gram hashes, so there are about as many keys as words. Grouping them as rows and joining
back would shuffle several times the corpus size. Instead, each block pre-aggregates its keys, sends
each once as a short fingerprint in a packed array, and receives the totals in the same order. Even
a hot key costs only one entry per block.

Keys that collide on bucket and fingerprint, about one in three thousand, share a total. A total is
therefore never an undercount, and is the same wherever the key occurs. The number of buckets scales
with the corpus.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length, pmod, xxhash64

from vaxlake.llm.arrays import to_binary_array, run_start_mask, to_utf8_buffer
from vaxlake.llm.storage import steps
from vaxlake.operators.ordering import top_n_per_group

# A task holds one block of texts at a time, plus intermediate arrays of about 20x its size.
BLOCK_BYTES = 4 * 2**20
_MIN_BLOCK_BYTES = 2**18
_BYTES_PER_ROW = 64
_HOT_KEY_MIN_ROWS = 64
_MAX_HOT_KEYS = 4096

KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def plan_blocks(texts: DataFrame, partition_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows to partition and the number of blocks their `text` needs.

    Rows with the same `partition_by` values are duplicates and would skew one block, so the largest
    duplicate groups are first capped at two rows, which is enough to detect the duplication. Any
    other group is a negligible share of all rows.
    """
    key = xxhash64(*partition_by)
    row_bytes = octet_length("text") + _BYTES_PER_ROW
    with steps(texts.sparkSession) as materialize:
        key_stats = materialize(
            texts.groupBy(key.alias("key")).agg(
                count("*").alias("n"), F.sum(row_bytes).alias("size")
            )
        )
        total_bytes, max_count = key_stats.agg(F.sum("size"), F.max("n")).first()
        if total_bytes and max_count > _HOT_KEY_MIN_ROWS:
            hot_keys = (
                key_stats.filter(col("n") > _HOT_KEY_MIN_ROWS)
                .orderBy(desc("size"))
                .take(_MAX_HOT_KEYS)
            )
            is_hot_key = key.isin([row.key for row in hot_keys])
            capped_rows = top_n_per_group(
                texts.filter(is_hot_key), partition_by, partition_by, 2
            )
            texts = texts.filter(~is_hot_key).union(capped_rows)
            total_bytes -= sum(row.size * (row.n - 2) // row.n for row in hot_keys)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(math.ceil((total_bytes or 1) / _MIN_BLOCK_BYTES), 4 * parallelism)
    return texts, max(math.ceil((total_bytes or 1) / BLOCK_BYTES), min_blocks)


def with_corpus_counts(
    df: DataFrame,
    partition_by: Sequence[str],
    n_blocks: int,
    count_keys: KeyCounter,
    process_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition rows into blocks and apply `process_block(block, totals)` to each.

    `count_keys(block)` must return the block's distinct 64-bit keys in ascending order and their
    local counts, regardless of row order. `totals` holds those keys' counts across all blocks.
    """

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        keys, counts = count_keys(block)
        buckets = (
            (keys >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
        ).astype(np.int32)
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        byte_offsets = 4 * np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "bucket": buckets[bucket_starts],
                "fingerprints": _pack_uint32(keys, byte_offsets),
                "counts": _pack_uint32(counts, byte_offsets),
            }
        )

    def sum_bucket_counts(bucket: pa.Table) -> pa.Table:
        fingerprints, byte_offsets = _unpack_uint32(bucket["fingerprints"])
        _, group_ids = np.unique(fingerprints, return_inverse=True)
        totals = np.minimum(
            np.bincount(group_ids, _unpack_uint32(bucket["counts"])[0]), 2**32 - 1
        )
        return bucket.select(["block", "bucket"]).append_column(
            "totals", _pack_uint32(totals[group_ids], byte_offsets)
        )

    def apply_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return process_block(
            block, _unpack_uint32(block_totals.sort_by("bucket")["totals"])[0]
        )

    block_id = pmod(xxhash64(*partition_by), lit(n_blocks)).cast("int")
    # Both passes over the blocks reuse the same shuffle.
    blocks = df.withColumn("block", block_id).groupBy("block")
    partial_counts = blocks.applyInArrow(
        emit_partial_counts, "block int, bucket int, fingerprints binary, counts binary"
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_bucket_counts, "block int, bucket int, totals binary"
    )
    return blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        apply_totals, schema
    )


def _pack_uint32(values: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.astype("<u4").view(np.uint8), byte_offsets).cast(
        pa.binary()
    )


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = to_utf8_buffer(packed)
    return data.view("<u4"), byte_offsets
