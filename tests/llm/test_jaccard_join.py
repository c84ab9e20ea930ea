import hashlib
import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_df,
    make_random_text,
    stated,
    split_into_words,
)
from vaxlake.llm import jaccard_join, queries
from vaxlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_into_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(texts, width, threshold):
    shingle_sets = {
        text: shingle_set for text in texts if (shingle_set := shingles(text, width))
    }
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    }
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def reference_clusters(rows, width, threshold):
    clusters = {text: {text} for _, text in rows}
    for a, b in reference_similar_pairs(clusters, width, threshold):
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    for doc_id, text in rows:
        member_ids = [
            i
            for i, other_text in rows
            if other_text in clusters[text] and i is not None
        ]
        n_shingles = len(shingles(text, width))
        yield doc_id, n_shingles, (
            min(member_ids, default=None) if n_shingles else doc_id
        )


def make_near_duplicate_rows():
    """Generate repeatedly edited texts, so many pairs fall on either side of any threshold."""
    rng, texts = random.Random(0), []
    for seed in range(12):
        variants = [
            make_random_text(
                seed, rng.choice([12, 40, 90, 400]), rng.choice([8, 5000])
            ).split()
        ]
        for _ in range(20):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = ["x", "y"][
                : rng.randint(0, 2)
            ]
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0].upper(), "ÉMILE", "émile"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[5]),
        (None, "only without id"),
        (3, "same id"),
        (4, texts[4]),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.jaccard_classes(spark, medium_dir),
        stated(medium_dir, "jaccard_classes"),
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 4)
    rows = make_near_duplicate_rows()
    with settings(spark, LARGE_SCALE_CONF if width == 3 else {}):
        result = cluster_near_duplicates(
            make_df(spark, rows, clashing=True), width, threshold
        )
        assert_same_rows(
            result.drop("digest"), reference_clusters(rows, width, threshold)
        )


def test_pairs_match_brute_force_without_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 4)
    rows = make_near_duplicate_rows()
    pairs_df, members_df = find_similar_pairs(make_df(spark, rows), 3, 0.8)
    expected = [
        (
            *sorted(hashlib.sha256(text.encode()).hexdigest()[:32] for text in pair),
            float(similarity),
        )
        for pair, similarity in reference_similar_pairs(
            {text for _, text in rows}, 3, 0.8
        ).items()
    ]
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert_same_rows(pairs_df, expected)
    assert members_df.count() == len(rows)


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard_join._verified
    verified_pairs = []

    def spy_verify(pairs, *args, **kwargs):
        verified_pairs.extend(
            frozenset(pair) for pair in pairs.select("a", "b").collect()
        )
        return original_verify(pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verify)
    base_text = make_random_text(1, 150)
    texts = [replace_words(base_text, i % 150, tag=f"v{i}x") for i in range(1500)] + [
        base_text
    ] * 500
    result = cluster_near_duplicates(make_df(spark, texts), 3, 0.9)
    assert_same_rows(result.groupBy("component_id").count(), [(0, 2000)])
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * 1500


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = make_random_text(1, 100_000)
    other_text = make_random_text(2, 80)
    rows = [
        (9, long_text),
        (4, replace_words(long_text, 5, 99_000)),
        (None, long_text),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(5, "same id"), (6, None), (7, None), (None, "no id")]
    docs = make_df(spark, rows + rows[-2:] * 200, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_empty_table(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
