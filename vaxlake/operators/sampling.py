"""Stratified random samples of an exact size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from vaxlake.functions.numbers import decimal_share
from vaxlake.operators.joins import lookup_join
from vaxlake.operators.ordering import with_row_numbers
from vaxlake.workspace import materialize

# Key hashes are counted in 1,024 range buckets per stratum.
_RANGE_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ceil(fraction * N) of each stratum's N rows and add a sampling `weight`.

    The rows with the lowest seeded hash of their unique `key` are selected, so the sample doesn't
    depend on row order. A histogram of the hashes finds the bucket where each stratum reaches its
    quota, and only rows up to that bucket are sorted. Strata must not be null.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    key_hash = xxhash64(lit(seed), key)
    hashed = materialize(df).withColumns(
        {"_ticket": key_hash, "_range": shiftright(key_hash, 64 - _RANGE_BITS)}
    )
    stratum_window = Window.partitionBy(*strata)
    cutoffs = (
        hashed.groupBy(*strata, "_range")
        .count()
        .withColumn("_size", F.sum("count").over(stratum_window))
        .withColumn("_reached", F.sum("count").over(stratum_window.orderBy("_range")))
        .withColumn(
            "_quota", ceil(decimal_share(col("_size"), fraction)).cast("bigint")
        )
        .filter(col("_reached") >= col("_quota"))
        .groupBy(*strata, "_size", "_quota")
        .agg(F.min("_range").alias("_last_range"))
    )
    candidates = lookup_join(
        hashed, materialize(cutoffs), strata, spread_by=[key]
    ).filter(col("_range") <= col("_last_range"))
    return (
        with_row_numbers(candidates, strata, ["_ticket", key], "_place")
        .filter(col("_place") <= col("_quota"))
        .select(*df.columns, (col("_size") / col("_quota")).alias("weight"))
    )
