"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail, its remaining documents are rejected too. Each host's failure
rate is first shrunk towards the mean across hosts using a fitted beta prior, so a small host is not
rejected based on only a few documents. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    xxhash64,
)

from vaxlake.functions.evaluation import with_pushdown_barrier
from vaxlake.functions.names import unique_column_name
from vaxlake.llm.columns import (
    WORD_PATTERN,
    column_named,
    indices,
    bind_once,
    text_or_empty,
    split_on_whitespace,
)
from vaxlake.llm.storage import materialise
from vaxlake.operators.joins import skew_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum and maximum prior strength, expressed as an equivalent number of documents per host.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)

_URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:[Ww]{3}\.)?([^/?#:]+)"
_POSITION_BITS = 30


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if it has too few words or too much repetition."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and apply `rules`.

    `host_col` names a column of host names or URLs. Returns the `carry` columns (default: all),
    the `METRIC_COLUMNS`, `base_failed`, `host_failure_rate` and `kept`, overwriting any columns of
    the same names. The metrics and `carry` columns are materialised once to a shared table, so
    include the text in `carry` only if it is needed.

    Null or empty text has no words and fails. Null hosts are grouped as one host. Duplicate rows
    are counted and returned individually; ids are only passed through. Empty input returns no rows.
    """
    metrics_col, domain_col, rate_col, row_id_col = (
        unique_column_name(docs, name) for name in ("measures", "domain", "rate", "row")
    )
    passthrough_cols = [
        column_named(name) for name in (docs.columns if carry is None else carry)
    ]
    metrics_df = materialise(
        docs.select(
            *passthrough_cols,
            extract_domain(column_named(host_col)).alias(domain_col),
            monotonically_increasing_id().alias(row_id_col),
            with_pushdown_barrier(compute_text_metrics(text_or_empty())).alias(
                metrics_col
            ),
        )
    )
    failed = rules.failed(col(metrics_col))
    host_stats = host_failure_rates(
        metrics_df.select(col(domain_col).alias("domain"), failed.alias("failed"))
    )
    host_rates = host_stats.select(
        col("domain").alias(domain_col), col("failure_rate").alias(rate_col)
    )
    output_cols = {
        **{name: col(metrics_col)[name] for name in METRIC_COLUMNS},
        "base_failed": failed,
        "host_failure_rate": col(rate_col),
        "kept": ~failed & (col(rate_col) <= rules.max_host_failure_rate),
    }
    joined_df = skew_join(metrics_df, host_rates, [domain_col], spread_by=[row_id_col])
    return joined_df.withColumns(output_cols).drop(
        metrics_col, domain_col, rate_col, row_id_col
    )


def host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate (`domain`, `failed`) into per-domain counts and a posterior mean `failure_rate`."""
    host_counts = materialise(
        outcomes.groupBy("domain").agg(
            count("*").alias("n_documents"), count_if("failed").alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    posterior_mean = (col("n_failed") + alpha) / (col("n_documents") + alpha + beta)
    return host_counts.withColumn("failure_rate", posterior_mean)


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that a very large one doesn't dominate the prior. The sampling
    variance expected from their document counts is subtracted first.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, mean_inverse_count = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    strength, mean = min_strength, mean or 0.0
    if variance is not None and 0 < mean < 1 and mean_inverse_count < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def extract_domain(host: Column) -> Column:
    """Return a URL's host without `www.`, or the value itself if it is not a URL.

    The result is lowercased, and null becomes an empty string.
    """
    host_str = coalesce(host.cast("string"), lit(""))
    return lower(
        coalesce(
            nullif(regexp_extract(host_str, _URL_HOST_PATTERN, 1), lit("")), host_str
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the `METRIC_COLUMNS`, in O(n log n) time for a text of n words.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in three-word windows that occur more than once.
    """

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            bind_once(_find_repeated_windows(words), _count_covered_words),
        )
        return struct(
            *(v.cast("long").alias(name) for v, name in zip(values, METRIC_COLUMNS))
        )

    return bind_once(split_on_whitespace(text), build_metrics)


def _find_repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once.

    Each window is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these rules out most windows cheaply; the rest are compared by their words.
    """
    position_mask = 2**_POSITION_BITS - 1

    def get_window(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start]
            for offset in range(REPEAT_WINDOW)
        ]

    def pack_key(start: Column) -> Column:
        return (
            xxhash64(*get_window(start))
            .bitwiseAND(~position_mask)
            .bitwiseOR(start.cast("long"))
        )

    def resolve_window(key: Column) -> Column:
        start = key.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    packed_keys = transform(indices(size(words) - REPEAT_WINDOW + 1), pack_key)
    candidates = _filter_duplicate_entries(
        packed_keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    repeated = _filter_duplicate_entries(
        transform(candidates, resolve_window), lambda entry: entry["words"]
    )
    return sort_array(transform(repeated, lambda entry: entry["start"]))


def _filter_duplicate_entries(entries: Column, key_fn) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key_fn(entry) == key_fn(get(sorted_entries, i - 1)))
            | (key_fn(entry) == key_fn(get(sorted_entries, i + 1))),
        )

    return bind_once(sort_array(entries), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda s, i: least(s - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
