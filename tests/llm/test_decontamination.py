import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, get_query_plan, read_rows
from tests.llm.corpus import (
    ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_words,
    make_df,
    make_random_text,
)
from vaxlake.llm import queries
from vaxlake.llm.decontamination import (
    MatchConfig,
    flag_contamination,
    build_weighted_shingles,
)
from vaxlake.llm.simhash_index import MAX_RADIUS, HammingIndex


def normal_words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def simhash(words):
    hashes, weights, _ = build_weighted_shingles(pa.array([" ".join(words)]), 3)
    bit_signs = [
        (2 * (hashes >> np.uint64(bit) & np.uint64(1)).astype(int) - 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, signs in enumerate(bit_signs) if signs @ weights > 0)


def weighted_jaccard(a, b):
    bags = [Counter(), Counter()]
    for bag, words in zip(bags, (a, b)):
        for shingle in zip(words, words[1:], words[2:]):
            bag[shingle] += sum(min(len(word.encode()), 16) for word in shingle)
    return (bags[0] & bags[1]).total() / max((bags[0] | bags[1]).total(), 1)


def reference_leaks(text, items, match_config):
    """Yield each benchmark item's best match, if any, by scoring every window of the text."""
    words = normal_words(text)
    for item_id, item in enumerate(map(normal_words, items)):
        starts = range(max(len(words) - len(item), 0) + 1)
        matches = [
            (item_id, start, start + len(window), score)
            for start in starts
            if (
                score := weighted_jaccard(
                    window := words[start : start + len(item)], item
                )
            )
            >= match_config.min_similarity
        ]
        if matches:
            yield max(matches, key=lambda leak: leak[3])


@pytest.mark.parametrize("radius", [0, 4, 5, 14, 19])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    groups = np.arange(50) % 2
    flip_masks = [
        sum(1 << int(b) for b in rng.permutation(64)[: i % 22]) for i in range(5000)
    ]
    probes = np.tile(fingerprints, 100) ^ np.array(flip_masks, np.uint64)
    probe_groups = rng.integers(0, 2, 5000)
    within_radius = np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    matches = HammingIndex(fingerprints, groups, radius).search(probes, probe_groups)
    assert np.array_equal(
        np.stack(matches[:2]),
        np.nonzero(within_radius & (probe_groups[:, None] == groups)),
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, medium_dir):
    def normalize_and_pad(row):
        return f" {' '.join(normal_words(row['text']))} "

    items = [normalize_and_pad(item) for item in read_rows(medium_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize_and_pad(doc)
        for doc in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result = queries.benchmark_leaks(spark, medium_dir)
    assert any(flag for _, flag in expected)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)
    assert "Exchange" not in get_query_plan(result)


@pytest.mark.parametrize(
    "matching, part_bytes",
    [(MatchConfig(), 2**27), (MatchConfig(radius=19, min_similarity=0.4), 40_000)],
)
def test_leaks_match_brute_force_with_single_or_multiple_parts(
    spark, matching, part_bytes
):
    items = [
        make_random_text(1, 50),
        make_random_text(2, 50),
        make_random_text(3, 15),
        "große Straße, süße Grüße",
        "la " * 9,
        "a b",
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        f"{make_random_text(4, 30)} “{items[0].upper().replace(' ', ', ')}” {items[2]} {items[2]}",
        *(
            f"{make_random_text(5, 9)} {replace_words(items[1], *range(5, 50, gap))} x"
            for gap in (50, 25, 15, 8, 3)
        ),
        " ".join(items[0].split()[:46]),
        " ".join(items[0].split()[:10]),
        " ".join(reversed(items[0].split())),
        "GROSSE STRASSE—SÜSSE GRÜSSE!",
        "la " * 40,
    ]
    rows = [*enumerate(texts), (None, items[0]), (0, items[1]), (0, items[1])]
    benchmark_df = make_df(spark, [*items, (0, items[0])], ITEM_SCHEMA, clashing=True)
    result = flag_contamination(
        make_df(spark, rows, clashing=True), benchmark_df, matching, part_bytes
    )
    expected = [
        (doc_id, list(reference_leaks(text, items, matching))) for doc_id, text in rows
    ]
    assert sum(leak[3] < 1 for _, leaks in expected for leak in leaks) >= 3
    assert_same_rows(
        [
            (r.doc_id, list(map(tuple, r.leaks)), r.contaminated, r.found)
            for r in result.collect()
        ],
        [(doc_id, leaks, bool(leaks), "theirs") for doc_id, leaks in expected],
    )


def test_detects_near_duplicates_regardless_of_hamming_distance(spark):
    items = [make_random_text(seed, 21) for seed in range(1000)]
    copies = [replace_words(item, 10) for item in items]
    scores = [
        weighted_jaccard(copy.split(), item.split())
        for copy, item in zip(copies, items)
    ]
    similar_ids = [
        i for i, score in enumerate(scores) if score >= MatchConfig().min_similarity
    ]
    differing_bits = (
        simhash(items[i].split()) ^ simhash(copies[i].split()) for i in similar_ids
    )
    assert any(bits.bit_count() > MAX_RADIUS for bits in differing_bits)
    result = flag_contamination(
        make_df(spark, copies), make_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        result.selectExpr("doc_id", "inline(leaks)"),
        [(i, i, 0, 21, scores[i]) for i in similar_ids],
    )


def test_detects_leak_at_end_of_long_document(spark):
    item = make_random_text(1, 20)
    docs = make_df(spark, [f"{make_random_text(2, 500_000)} {item}"])
    (row,) = (
        flag_contamination(docs, make_df(spark, [item], ITEM_SCHEMA))
        .select("leaks")
        .collect()
    )
    assert list(map(tuple, row.leaks)) == [(0, 500_000, 500_020, 1.0)]


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_df(spark, []), make_df(spark, ["a b c"], ITEM_SCHEMA)
        ).collect()
        == []
    )
    result = flag_contamination(
        make_df(spark, EDGE_CASE_TEXTS), make_df(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(result.select("contaminated"), [(False,)] * len(EDGE_CASE_TEXTS))
