"""Mask PII and the terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an address is not enough if a name that always co-occurs with it remains. Each detected
value is a protected entity c with information content IC(c) = -log p(c). A term t discloses
PMI(c; t) = log(p(c, t) / (p(c) p(t))) of that. Probabilities are fractions of all documents, and
p(c, t) counts documents that contain both the term and the entity, at any distance.

A term that discloses too large a share of an entity's information is generalised to its stem (a
fixed-length prefix) if the stem is common enough to be safe, and is redacted otherwise. This
applies throughout each document that mentions the entity; documents without PII are never changed.
Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_and,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    first,
    lit,
    log,
    lower,
    map_contains_key,
    map_from_entries,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from vaxlake.functions.evaluation import with_pushdown_barrier
from vaxlake.llm.columns import text_digest, text_or_empty
from vaxlake.llm.personal_data import (
    PII_RULES,
    extract_digits,
    find_match_spans,
    find_pii_spans,
    replace_spans,
)
from vaxlake.llm.storage import materialise, steps
from vaxlake.operators.joins import skew_join, with_group_aggregates
from vaxlake.workspace import Materializer

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term reveals an entity.

    A term is unsafe if it discloses at least `max_share` of an entity's information content. One
    mention is enough, so a rare word that co-occurs with a rare entity by chance is also replaced.
    """

    max_share: float = 0.9
    stem_chars: int = 3

    def __post_init__(self):
        if not 0 < self.max_share <= 1 or self.stem_chars < 1:
            raise ValueError("max_share must be in (0, 1], and stems can't be empty")


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's `doc_id`, sanitised `text` and replaced `spans`, sorted by start.

    A span has `start` and `end` code point offsets into the original text, a `replacement`, and a
    `kind`: a name from `personal_data.PII_RULES`, or `generalised` or `removed` for a revealing
    term. Only texts that contain PII are materialised and shuffled.

    Null text is treated as empty. Duplicate rows are counted and returned individually; ids are
    only passed through. Other columns are ignored. Empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scanned_df = texts.withColumn(
        "found", with_pushdown_barrier(find_pii_spans(col("text")))
    )
    pii_docs = materialise(
        scanned_df.filter(size("found") > 0).withColumn(
            "digest", text_digest(col("text"))
        )
    )
    with steps(docs.sparkSession) as store:
        n_documents = texts.count()
        mentions = store(_build_entity_mentions(pii_docs, store))
        limits = _compute_frequency_limits(mentions, n_documents, policy.max_share)
        terms = store(_find_rare_terms(texts, pii_docs, limits, policy, store))
        revealing_terms = find_revealing_terms(
            terms, mentions, n_documents, policy, store
        )
        replacements = materialise(_build_replacement_maps(revealing_terms))

    joined_df = skew_join(
        pii_docs, replacements, ["digest"], "left", spread_by=["doc_id"]
    )
    all_docs = joined_df.unionByName(
        scanned_df.filter(size("found") == 0), allowMissingColumns=True
    )
    spans = _build_redaction_spans(col("text"), col("found"), col("edits"))
    return all_docs.withColumn("spans", with_pushdown_barrier(spans)).select(
        "doc_id", replace_spans(col("text"), col("spans")).alias("text"), "spans"
    )


def find_revealing_terms(
    terms: DataFrame,
    mentions: DataFrame,
    n_documents: int,
    policy: DisclosurePolicy,
    store: Materializer,
) -> DataFrame:
    """Return one row per `digest`, `term` and revealed entity, with `stem` and `stem_is_safe`."""

    def is_unsafe(n_both: Column, n_term: Column) -> Column:
        information = log(n_documents / col("n_entity"))
        pmi = information + log(n_both / n_term)
        return (information > 0) & (pmi >= policy.max_share * information)

    # Before counting, prune terms that would be safe even if in all of the entity's documents.
    candidate_pairs = store(
        skew_join(terms, mentions, ["digest"], spread_by=["term"]).filter(
            is_unsafe(col("n_entity"), col("n_term"))
        )
    )
    n_both = F.sum("copies").alias("n_both")
    return (
        with_group_aggregates(
            candidate_pairs, ["entity", "term"], n_both, spread_by=["digest"]
        )
        .filter(is_unsafe(col("n_both"), col("n_term")))
        .select(
            "digest",
            "term",
            "stem",
            (~is_unsafe(col("n_entity"), col("n_stem"))).alias("stem_is_safe"),
        )
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _stem(policy: DisclosurePolicy) -> Column:
    return substring("term", 1, policy.stem_chars)


def _build_entity_mentions(pii_docs: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per text `digest` and `entity`, with its document frequency `n_entity`.

    Entities that occur in exactly the same texts have the same counts and are merged into one. This
    avoids pairing every name with every address in a long directory listing.
    """

    def hash_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        value = when(is_number, extract_digits(span["value"])).otherwise(
            lower(span["value"])
        )
        return text_digest(concat_ws(":", span["kind"], value))

    entities = explode(array_distinct(transform("found", hash_entity))).alias("entity")
    mentions = store(
        pii_docs.select("digest", entities).groupBy("digest", "entity").count()
    )
    hash_halves = (
        bit_xor(xxhash64(lit(half), "digest")).alias(half) for half in ("high", "low")
    )
    entity_aggs = struct(*hash_halves).alias("texts"), F.sum("count").alias("n_entity")
    return (
        with_group_aggregates(mentions, ["entity"], *entity_aggs, spread_by=["digest"])
        .select("digest", col("texts").alias("entity"), "n_entity")
        .distinct()
    )


def _compute_frequency_limits(
    mentions: DataFrame, n_documents: int, max_share: float
) -> DataFrame:
    """Return each `digest`'s document frequency `limit`, above which a term reveals no entity."""
    limit = ceil(F.pow(F.max("n_entity"), max_share) * n_documents ** (1 - max_share))
    return mentions.groupBy("digest").agg(limit.alias("limit"))


def _find_rare_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    limits: DataFrame,
    policy: DisclosurePolicy,
    store: Materializer,
) -> DataFrame:
    """Return one row per `digest` and `term` within its limit, with `copies`, `stem` and counts."""
    term_counts = (
        texts.select(explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    # A stem's most common term gives a lower bound on its frequency, which errs towards redaction.
    stemmed_terms = store(
        term_counts.select(
            "term", _stem(policy).alias("stem"), col("count").alias("n_term")
        )
    )
    stem_counts = stemmed_terms.groupBy("stem").agg(F.max("n_term").alias("n_stem"))
    distinct_docs = store(
        pii_docs.select("digest", _extract_terms(col("text")).alias("terms"))
        .groupBy("digest")
        .agg(count("*").alias("copies"), first("terms").alias("terms"))
        .join(limits.hint("merge"), "digest")
    )
    doc_terms = distinct_docs.select(
        "digest", "copies", "limit", explode("terms").alias("term")
    )
    rare_terms = stemmed_terms.filter(
        col("n_term") <= (distinct_docs.agg(F.max("limit")).first()[0] or 0)
    )
    candidates = store(
        rare_terms.join(doc_terms.select("term").distinct(), "term", "left_semi")
    )
    term_stats = store(skew_join(candidates, stem_counts, ["stem"], spread_by=["term"]))
    joined_df = skew_join(doc_terms, term_stats, ["term"], spread_by=["digest"])
    return joined_df.filter(col("n_term") <= col("limit")).drop("limit")


def _build_replacement_maps(revealing_terms: DataFrame) -> DataFrame:
    """Build a term-to-replacement map for each `digest` that has revealing terms."""
    replacement = when(col("stem_is_safe"), concat("stem", lit("*"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    return (
        revealing_terms.groupBy("digest", "term", "stem")
        .agg(bool_and("stem_is_safe").alias("stem_is_safe"))
        .groupBy("digest")
        .agg(map_from_entries(collect_list(struct("term", replacement))).alias("edits"))
    )


def _build_redaction_spans(
    text: Column, pii_spans: Column, replacements: Column
) -> Column:
    def build_span(
        span: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": span["start"],
            "rank": rank,
            "end": span["end"],
            "kind": kind,
        }
        return struct(
            *(v.alias(k) for k, v in fields.items()), replacement.alias("replacement")
        )

    def mask_pii(span: Column) -> Column:
        label = concat(lit("["), upper(span["kind"]), lit("]"))
        return build_span(span, span["rank"], span["kind"], label)

    def is_revealing(term: Column) -> Column:
        overlaps_pii = exists(
            pii_spans, lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"])
        )
        return map_contains_key(replacements, lower(term["value"])) & ~overlaps_pii

    def replace_term(term: Column) -> Column:
        replacement = replacements[lower(term["value"])]
        kind = when(replacement == REDACTION_PLACEHOLDER, "removed").otherwise(
            "generalised"
        )
        return build_span(term, lit(len(PII_RULES)), kind, replacement)

    term_spans = transform(
        F.filter(find_match_spans(text, TERM_PATTERN), is_revealing), replace_term
    )
    term_spans_or_empty = when(replacements.isNotNull(), term_spans).otherwise(array())
    sorted_spans = sort_array(
        concat(transform(pii_spans, mask_pii), term_spans_or_empty)
    )
    return transform(sorted_spans, lambda span: span.dropFields("rank"))
