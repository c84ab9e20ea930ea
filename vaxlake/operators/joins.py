"""Joins that tolerate skewed keys.

A side is broadcast only if its size is known to be within the session's broadcast threshold.
Otherwise the join keys are salted. The salt is a hash of the `spread_by` columns rather than a
random number, so a retried task sends every row to the same partition.
"""

import re
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from vaxlake.functions.names import unique_column_name

# Adaptive query execution splits a partition further if one salt bucket is still too large.
N_SALT_BUCKETS = 64
_SALT_COLUMN = "_salt"

# Operators whose output can far exceed their input without changing Spark's size estimate.
_EXPANDING_OPERATOR_RE = re.compile(
    r"^[ :+-]*(Generate|MapIn|FlatMap|\w*EvalPython)", re.MULTILINE
)
_BYTES_PER_HASHED_KEY = 32


def fits_in_broadcast(df: DataFrame, measure: bool = True) -> bool:
    """Return whether `df` is within the broadcast threshold and has no expanding operators.

    Spark estimates size from compressed files, so a DataFrame with a small estimate is also
    measured. Set `measure` to False to skip this, e.g. for a lookup table of short, distinct values.
    """
    threshold = _broadcast_threshold(df)
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes > threshold or _may_expand_rows(df):
        return False
    row_bytes = octet_length(struct("*").cast("string"))
    return not measure or (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def lookup_join(
    facts: DataFrame,
    register: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner or left join batch or streaming `facts` to a much smaller lookup table, `register`.

    A lookup table too large to broadcast is replicated to every salt bucket, so the facts are read
    only once.
    """
    if fits_in_broadcast(register, measure=False):
        return facts.join(broadcast(register), list(keys), how)
    salt_col = unique_column_name(facts, _SALT_COLUMN, register)
    replicated = register.withColumn(
        salt_col, explode(sequence(lit(0), lit(N_SALT_BUCKETS - 1)))
    )
    # Any salt value matches here, so include the partition ID to spread even exact duplicates.
    salted = _with_salt(facts, salt_col, [*spread_by, spark_partition_id()])
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner or left join `facts` with hot keys to a DataFrame that may be equally large.

    Each key is replicated only to the salt buckets its facts use, at the cost of a second pass over
    a few columns of `facts`. A key with a single fact is not replicated.
    """
    if fits_in_broadcast(other):
        return facts.join(broadcast(other), list(keys), how)
    salt_col = unique_column_name(facts, _SALT_COLUMN, other)
    salted = _with_salt(facts, salt_col, spread_by)
    # Without the hint, Spark would broadcast based on the size estimate rejected above.
    replicated = other.hint("merge").join(
        salted.select(*keys, salt_col).distinct(), list(keys)
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    Rows with a null key are dropped.
    """
    salt_col = unique_column_name(df, _SALT_COLUMN)
    salted = _with_salt(df, salt_col, spread_by)
    groups = salted.groupBy(*keys).agg(
        *aggregates, collect_set(salt_col).alias(salt_col)
    )
    return salted.join(
        groups.withColumn(salt_col, explode(salt_col)), [*keys, salt_col]
    ).drop(salt_col)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows that a later join won't match, or return `df` as is if that would need a shuffle.

    The keys are collected up to a limit and broadcast as fixed-size hashes, so the broadcast size
    is bounded regardless of their source. Key columns must have the same types on both sides.
    """
    max_keys = _broadcast_threshold(df) // _BYTES_PER_HASHED_KEY
    key_hash = xxhash64(*keys_df.columns)
    if max_keys > 0:
        keys = (
            keys_df.select(key_hash.alias("_key"))
            .distinct()
            .limit(max_keys + 1)
            .toArrow()
        )
        if len(keys) <= max_keys:
            broadcast_keys = broadcast(df.sparkSession.createDataFrame(keys))
            return df.join(broadcast_keys, key_hash == col("_key"), "left_semi")
    return df


def select_broadcastable_groups(
    df: DataFrame, key_counts: Mapping[Hashable, int]
) -> set:
    """Return as many groups as fit in one broadcast, fewest keys first, assuming short keys."""
    max_keys = _broadcast_threshold(df) // _BYTES_PER_HASHED_KEY
    groups = sorted(key_counts, key=key_counts.get)
    running_totals = accumulate(key_counts[group] for group in groups)
    return {group for group, total in zip(groups, running_totals) if total <= max_keys}


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ValueError` on a duplicate key, since joining on it would duplicate rows."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(
            f"{', '.join(keys)} must be unique, but found {duplicate.asDict()}"
        )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _may_expand_rows(df: DataFrame) -> bool:
    return bool(
        _EXPANDING_OPERATOR_RE.search(
            df._jdf.queryExecution().optimizedPlan().treeString()
        )
    )


def _with_salt(
    df: DataFrame, salt_col: str, spread_by: Sequence[Column | str]
) -> DataFrame:
    return df.withColumn(
        salt_col, pmod(xxhash64(*spread_by), lit(N_SALT_BUCKETS)).cast("int")
    )
