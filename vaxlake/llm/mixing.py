"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, choose those closest in relative
entropy to sampling every document exactly once. They have the form

    rate = min(max_copies, exp(source tilt * document word count)),

where the tilts are the Lagrange multipliers of the word count constraints. They minimise a convex
dual whose gradient is each source's expected word count minus its target. Each document belongs to
one source, so the Hessian is diagonal and each Newton step needs only one aggregation.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from vaxlake.functions.names import unique_column_name
from vaxlake.llm.columns import WORD_PATTERN, text_or_empty
from vaxlake.llm.storage import enclosed, materialise
from vaxlake.operators.components import ConvergenceError
from vaxlake.operators.ordering import with_running_totals

# The plan has one small row per source and is broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 500_000
MAX_NEWTON_STEPS = 200

# Large enough to saturate the rate of even a one-word document: the maximum, or zero if negated.
_MAX_TILT = 1000.0

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A total of `budget` times the corpus word count is allocated to sources by weight. `weights` is
    either a mapping from source to weight (default 0) or a function of the list of sources, sorted
    by code point with null last. Each target is capped at `max_copies` times the source's word
    count, and the excess is redistributed.

    Adds or replaces the columns `size` (word count), `source_size`, `target`, `rate` and `copies`.
    `copies` is the rate rounded down or up so that each source is within half a document of its
    target. The text column is scanned twice and never shuffled.

    Null is treated as a regular source. Documents with no words are never sampled. Rows with the
    same source, id (including null) and text are rounded together as one document. The result is
    deterministic for a given `seed`, regardless of partitioning. Empty input returns no rows.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget can't be negative, and max_copies must be 1 or more"
        )
    spark = docs_df.sparkSession
    source = col("source").cast("string")
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    with enclosed(spark) as materialise_result:
        doc_sizes_df = materialise(
            docs_df.select(
                source.alias("source"), word_count.alias("size"), doc_hash.alias("draw")
            )
        )
        histogram_df = materialise(
            doc_sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        plan = _plan_source_targets(histogram_df, weights, budget, max_copies)
        tilts = solve_tilts(histogram_df, plan, max_copies)
        plan_df = spark.createDataFrame(plan.append_column("tilt", pa.array(tilts)))
        final_plan_df = materialise_result(
            _with_cutoffs(doc_sizes_df, plan_df, max_copies)
        )

    plan_col_name = unique_column_name(docs_df, "plan")
    plan_col = col(plan_col_name)
    broadcast_plan_df = broadcast(
        final_plan_df.select(struct("*").alias(plan_col_name))
    )
    rate = _sampling_rate(plan_col["tilt"], max_copies)
    is_rounded_up = coalesce(
        _pareto_priority(col("rate"), doc_hash) <= plan_col["cutoff"], lit(False)
    )
    return (
        docs_df.withColumn("size", word_count)
        .join(broadcast_plan_df, source.eqNullSafe(plan_col["source"]))
        .withColumns(
            {
                "source_size": plan_col["source_size"],
                "target": plan_col["target"],
                "rate": rate,
            }
        )
        .withColumn("copies", floor("rate").cast("int") + is_rounded_up.cast("int"))
        .drop(plan_col_name)
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    copy_col_name = unique_column_name(mixed_df, "copy")
    return mixed_df.withColumn(
        copy_col_name, explode(array_repeat(lit(0), col("copies")))
    ).drop(copy_col_name)


def allocate_budget(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no allocation exceeds its limit."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        allocations = (
            (total - limits[is_capped].sum()) * weights / (uncapped_weight or 1.0)
        )
        exceeds_limit = ~is_capped & (allocations > limits)
        if not exceeds_limit.any():
            return np.where(is_capped, limits, allocations)
        is_capped |= exceeds_limit


def solve_tilts(histogram_df: DataFrame, plan: pa.Table, max_copies: int) -> np.ndarray:
    """Minimise the dual by Newton's method, with one pass over the histogram per step.

    `histogram_df` has the columns `source`, `size` and `words`. The rate cap makes the gradient
    non-smooth, so a step that would leave the bracketing interval falls back to bisection.
    """
    targets = plan["target"].to_numpy()
    limits = max_copies * plan["source_size"].to_numpy()
    low = np.full(len(plan), -_MAX_TILT)
    high = np.full(len(plan), math.log(max_copies))
    tilts = np.select([targets <= 0, targets >= limits], [-_MAX_TILT, _MAX_TILT], 0.0)
    for _ in range(MAX_NEWTON_STEPS):
        expected_words, curvature = _dual_terms(
            histogram_df, plan["source"], tilts, max_copies
        )
        gradient = expected_words - targets
        unconverged = np.abs(gradient) > np.maximum(0.01, 1e-9 * targets)
        if not unconverged.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        newton_tilts = tilts - gradient / np.maximum(curvature, 1e-100)
        next_tilts = np.where(
            (low < newton_tilts) & (newton_tilts < high), newton_tilts, (low + high) / 2
        )
        tilts = np.where(unconverged, next_tilts, tilts)
    raise ConvergenceError(
        f"the rates were still changing after {MAX_NEWTON_STEPS} Newton steps"
    )


def _plan_source_targets(
    histogram_df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> pa.Table:
    totals_df = histogram_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = totals_df.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have {MAX_SOURCES} sources at most; group them first"
        )
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy().astype(float)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if len(source_weights) != len(names) or not all(
        0 <= weight < math.inf for weight in source_weights
    ):
        raise ValueError("each source needs a finite weight of 0 or more")
    targets = allocate_budget(
        budget * sizes.sum(), np.array(source_weights, float), max_copies * sizes
    )
    return sources.append_column("target", pa.array(targets, pa.float64()))


def _dual_terms(
    histogram_df: DataFrame,
    sources: pa.ChunkedArray,
    tilts: np.ndarray,
    max_copies: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's expected word count and its derivative at the given tilts."""
    tilts_table = pa.table(
        {"place": np.arange(len(tilts)), "name": sources, "tilt": tilts}
    )
    tilts_df = broadcast(histogram_df.sparkSession.createDataFrame(tilts_table))
    expected_words = col("words") * _sampling_rate(col("tilt"), max_copies)
    is_uncapped = col("tilt") * col("size") <= math.log(max_copies)
    sums = (
        histogram_df.join(tilts_df, col("source").eqNullSafe(col("name")))
        .groupBy("place")
        .agg(
            F.sum(expected_words).alias("expected"),
            F.sum(when(is_uncapped, expected_words * col("size")).otherwise(0.0)).alias(
                "curvature"
            ),
        )
        .toArrow()
        .sort_by("place")
    )
    return sums["expected"].to_numpy(), sums["curvature"].to_numpy()


def _with_cutoffs(
    doc_sizes_df: DataFrame, plan_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's `cutoff`: the largest priority to round up to get closest to its target."""
    tilts_df = broadcast(plan_df.select(col("source").alias("name"), "tilt"))
    rate = _sampling_rate(col("tilt"), max_copies)
    fractional_df = (
        doc_sizes_df.join(tilts_df, col("source").eqNullSafe(col("name")))
        .filter(rate % 1 > 0)
        .groupBy("name", _pareto_priority(rate, col("draw")).alias("priority"))
        .agg(
            F.sum("size").alias("size"), F.sum(col("size") * (rate % 1)).alias("share")
        )
    )
    running_totals_df = with_running_totals(
        fractional_df, ["name"], ["priority"], filled=col("size"), owed=col("share")
    )
    rounded_up_df = running_totals_df.filter(
        col("filled") - col("size") / 2 <= F.round("owed_total", 1)
    )
    cutoffs_df = rounded_up_df.groupBy("name").agg(F.max("priority").alias("cutoff"))
    return plan_df.join(cutoffs_df, col("source").eqNullSafe(col("name")), "left").drop(
        "name"
    )


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    capped_rate = least(exp(tilt * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _pareto_priority(rate: Column, doc_hash: Column) -> Column:
    """Return the ranking key for Pareto sampling (Rosén, 1997), or null for an integer rate.

    In this order, a document is rounded up with probability close to its rate's fractional part.
    """
    uniform = (shiftrightunsigned(doc_hash, 12) + 0.5) / 2.0**52
    fraction = rate % 1
    return log(uniform) - log1p(-uniform) - log(fraction) + log1p(-fraction)
