"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Based on PPJoin+ (Xiao, Wang, Lin and Yu, 2008). Texts are joined on their prefix shingles, ordered
rarest first. Length, positional and suffix filters prune pairs that can't reach the threshold, and
each remaining pair is verified with one set intersection. Exact duplicates are processed as one text.

Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer words than a shingle
becomes a single shingle. Shingles are compared by 64-bit hashes, and texts by 128-bit digests.
"""

from fractions import Fraction
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from vaxlake.functions.evaluation import with_pushdown_barrier
from vaxlake.functions.names import unique_column_name
from vaxlake.llm.columns import column_named, text_digest, text_or_empty
from vaxlake.llm.jaccard_prefixes import SUFFIX_COLUMNS, build_frequency_ordered_sets
from vaxlake.llm.storage import enclosed, materialise, steps
from vaxlake.operators.components import connected_components
from vaxlake.operators.joins import N_SALT_BUCKETS, skew_join, with_group_aggregates
from vaxlake.operators.ordering import top_n_per_group
from vaxlake.workspace import Materializer

# Texts that share a prefix shingle are probed in tiles of about this many texts.
TILE_TEXTS = 256


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts (`links`) and the document-to-digest mapping (`members`)."""

    links: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `digest` per row.

    `component_id` is the smallest id reachable through pairs with similarity of at least `threshold`.
    Each text is first compared with the centre text of each of its prefix shingles. Only pairs that
    are still in different components are then joined, so the cost of a cluster is roughly linear in
    its size, and no edge that would change a cluster is missed.

    Null texts and texts without words match nothing. Rows are matched on text alone, so ids may be
    duplicated or null; a cluster with only null ids has a null `component_id`. Other columns are
    ignored. An empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, threshold).drop("label")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by `cluster_near_duplicates`.

    The row with the smallest id (nulls last) and then the smallest digest is kept; remaining ties are
    broken arbitrarily. Rows without words are not clustered and are only deduplicated by id and text.
    """
    clusters = _assign_components(docs, shingle_words, threshold)
    group_key = when(col("n_shingles") > 0, col("label")).otherwise(
        _row_key(col("digest"))
    )
    order = [col("doc_id").asc_nulls_last(), "digest"]
    key = unique_column_name(docs, "row")
    representatives = top_n_per_group(
        clusters.withColumn("group", group_key), ["group"], order
    )
    distinct_docs = top_n_per_group(
        docs.withColumn(key, _row_key(text_digest(text_or_empty()))), [key], [key]
    )
    deduplicated = distinct_docs.join(
        representatives.select(_row_key(col("digest")).alias(key)), key, "left_semi"
    )
    return deduplicated.select(*map(column_named, docs.columns))


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all similar pairs (digests `a` < `b`, and `jaccard`) and each row's `doc_id` and `digest`.

    Exact duplicates are not expanded into pairs. Near-duplicates are, so prefer
    `cluster_near_duplicates` for large groups of them. Edge cases are handled as in that function.
    """
    bound = _validate_and_convert_threshold(shingle_words, threshold)
    texts = _select_texts_with_digest(docs)
    doc_digests = materialise(texts.drop("text"))
    with steps(docs.sparkSession) as store:
        sets = store(
            build_frequency_ordered_sets(texts, doc_digests, shingle_words, bound)
        )
        entries = _explode_prefixes(sets.withColumn("label", col("digest")))
        candidates = store(_candidate_pairs_across_labels(entries, bound, store))
        return SimilarPairs(
            materialise(_verified(candidates, sets, bound)), doc_digests
        )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    bound = _validate_and_convert_threshold(shingle_words, threshold)
    texts = _select_texts_with_digest(docs)
    with enclosed(docs.sparkSession) as store_result, steps(docs.sparkSession) as store:
        doc_digests = store(texts.drop("text"))
        sets = store(
            build_frequency_ordered_sets(texts, doc_digests, shingle_words, bound)
        )
        labelled_sets = sets.withColumn("label", col("digest"))

        centre_pairs = store(
            _candidate_pairs_with_centres(_explode_prefixes(labelled_sets), bound)
        )
        labelled_sets = _merge_labels(
            labelled_sets, store(_verified(centre_pairs, sets, bound))
        )

        cross_label_pairs = _candidate_pairs_across_labels(
            _explode_prefixes(labelled_sets), bound, store
        )
        candidates = store(
            cross_label_pairs.join(
                _canonicalise_pairs(centre_pairs), ["a", "b"], "left_anti"
            )
        )
        verified_pairs = _verified(
            candidates, sets, bound, carry=["a_label", "b_label"]
        )
        edges = verified_pairs.select(
            col("a_label").alias("a"), col("b_label").alias("b")
        )
        labelled_sets = _merge_labels(labelled_sets, store(edges.distinct()))

        clusters = labelled_sets.select("digest", "n_shingles", "label")
        labelled_docs = store(
            skew_join(doc_digests, clusters, ["digest"], spread_by=["doc_id"])
        )
        min_doc_id = F.min("doc_id").alias("first")
        component_id = when(col("n_shingles") > 0, col("first")).otherwise(
            col("doc_id")
        )
        return store_result(
            with_group_aggregates(
                labelled_docs, ["label"], min_doc_id, spread_by=["doc_id"]
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                "digest",
                "label",
            )
        )


def _validate_and_convert_threshold(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0, up to 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _select_texts_with_digest(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select("doc_id", text_digest(text).alias("digest"), text.alias("text"))


def _row_key(digest: Column) -> Column:
    return concat_ws(":", digest, col("doc_id").cast("string"))


def _explode_prefixes(labelled_sets: DataFrame) -> DataFrame:
    """Return one row per text and prefix `shingle`, with the other fields in the `entry` struct."""
    exploded = labelled_sets.select("digest", "label", "n_shingles", inline("prefix"))
    position = (col("n_shingles") - col("remaining")).alias("position")
    entry = struct(
        position, "digest", "label", "n_shingles", "remaining", *SUFFIX_COLUMNS
    )
    return exploded.select("shingle", entry.alias("entry"))


def _passes_candidate_filters(bound: Fraction) -> Column:
    """Build the filter predicate for entries `x` and `y`. A similar pair passes at its first shared shingle."""
    x, y = col("x"), col("y")
    sizes = x["n_shingles"], y["n_shingles"]
    length_filter = (
        least(*sizes) * bound.denominator >= greatest(*sizes) * bound.numerator
    )
    positional_filter = _is_similar(
        1 + least(x["remaining"], y["remaining"]), *sizes, bound
    )
    # Each hash bucket whose parities differ implies a shingle that is in only one of the suffixes.
    min_difference = reduce(
        add, (bit_count(x[name].bitwiseXOR(y[name])) for name in SUFFIX_COLUMNS)
    )
    max_suffix_overlap = shiftright(x["remaining"] + y["remaining"] - min_difference, 1)
    return (
        length_filter
        & positional_filter
        & _is_similar(1 + max_suffix_overlap, *sizes, bound)
    )


def _is_similar(
    overlap: Column, size: Column, other_size: Column, bound: Fraction
) -> Column:
    return (
        overlap * bound.denominator >= (size + other_size - overlap) * bound.numerator
    )


def _candidate_pairs_with_centres(entries: DataFrame, bound: Fraction) -> DataFrame:
    """Pair each text `b` with each prefix shingle's centre `a`, the text where its position is lowest."""
    with_centres = with_group_aggregates(
        entries.withColumnRenamed("entry", "y"),
        ["shingle"],
        F.min("y").alias("x"),
        spread_by=["y.digest"],
    )
    pairs = with_centres.filter(_passes_candidate_filters(bound)).select(
        col("x.digest").alias("a"), col("y.digest").alias("b")
    )
    # Deduplicate by unordered pair, since two texts may each be the other's centre.
    by_unordered_pair = pairs.filter("a != b").groupBy(
        least("a", "b"), greatest("a", "b")
    )
    return by_unordered_pair.agg(F.min(struct("a", "b")).alias("pair")).select("pair.*")


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _candidate_pairs_across_labels(
    entries: DataFrame, bound: Fraction, store: Materializer
) -> DataFrame:
    """Return the distinct pairs `a` < `b` that have different labels and pass the filters, with labels.

    At least one text of a pair has a different label from the shingle's centre, so only those texts
    are on the probe side. The smaller text must also have the shingle in its indexing prefix (early
    enough to match a text of its own size), so two texts that both have it later are never joined.
    This avoids pairing up pages that only share a template.
    """
    size = col("entry.n_shingles")
    label = col("entry.label")
    is_early = _is_similar(col("entry.remaining") + 1, size, size, bound)
    with_stats = with_group_aggregates(
        entries,
        ["shingle"],
        F.min(struct("entry.position", label))["label"].alias("main_label"),
        (F.min(label) != F.max(label)).alias("contested"),
        ceil(count_if(is_early) / TILE_TEXTS).alias("n_early"),
        ceil(count_if(~is_early) / TILE_TEXTS).alias("n_late"),
        spread_by=["entry.digest"],
    )
    multi_label_entries = store(
        with_stats.filter(col("contested") & (col("n_early") > 0))
    )

    # Tiles of early entries are numbered before tiles of late entries.
    digest_hash = xxhash64("entry.digest")
    n_early = col("n_early")
    n_late = col("n_late")
    tile_id = when(is_early, pmod(digest_hash, n_early)).otherwise(
        n_early + pmod(digest_hash, n_late)
    )
    probed_tiles = sequence(lit(0), n_early + when(is_early, n_late).otherwise(0) - 1)
    probes = multi_label_entries.filter(label != col("main_label")).select(
        "shingle", explode(probed_tiles).alias("tile"), col("entry").alias("x")
    )
    tiles = multi_label_entries.select(
        "shingle", tile_id.alias("tile"), "main_label", col("entry").alias("y")
    )
    is_canonical = (col("y.label") == col("main_label")) | (
        col("x.label") < col("y.label")
    )
    candidates = probes.join(tiles, ["shingle", "tile"]).filter(
        is_canonical & _passes_candidate_filters(bound)
    )
    endpoints = struct("x.digest", "x.label"), struct("y.digest", "y.label")
    a, b = least(*endpoints), greatest(*endpoints)
    return candidates.select(
        a["digest"].alias("a"),
        b["digest"].alias("b"),
        a["label"].alias("a_label"),
        b["label"].alias("b_label"),
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, bound: Fraction, carry=()
) -> DataFrame:
    """Return the pairs whose exact similarity meets the threshold, with a `jaccard` column.

    The joins are salted to avoid skew: a set with many candidates is replicated across several tasks.
    """
    salted = pairs.withColumns(
        {
            f"{side}_salt": pmod(xxhash64(other_side), lit(N_SALT_BUCKETS))
            for side, other_side in ("ab", "ba")
        }
    )
    joined = salted
    for side in "ab":
        side_sets = sets.filter(F.size("shared") > 0).select(
            col("digest").alias(side),
            col("n_shingles").alias(f"{side}_size"),
            col("shared").alias(f"{side}_set"),
        )
        replicated_sets = (
            salted.select(side, f"{side}_salt").distinct().join(side_sets, side)
        )
        joined = joined.join(replicated_sets, [side, f"{side}_salt"])
    overlap = col("overlap")
    sizes = (col("a_size"), col("b_size"))
    with_overlap = joined.withColumn(
        "overlap",
        with_pushdown_barrier(F.size(array_intersect("a_set", "b_set")).cast("long")),
    )
    jaccard = (overlap / (sizes[0] + sizes[1] - overlap)).alias("jaccard")
    return with_overlap.filter(_is_similar(overlap, *sizes, bound)).select(
        "a", "b", jaccard, *carry
    )


def _merge_labels(labelled_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel the texts so that each connected component of `edges` shares one label."""
    components = connected_components(edges).withColumnRenamed("node", "label")
    joined = skew_join(
        labelled_sets, components, ["label"], "left", spread_by=["digest"]
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
