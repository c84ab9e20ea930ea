import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_df,
    make_random_text,
    stated,
    split_into_words,
)
from vaxlake.llm import queries
from vaxlake.llm.repeated_passages import remove_repeated_passages
from vaxlake.llm.suffix_automaton import build_automaton, compute_matching_statistics


def reference_passage_removal(rows, width):
    words_by_doc = [split_into_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(words), len(removed_indices), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeated_passages(
        make_df(spark, rows, clashing=True), width, **options
    ).collect()
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.removed))) for row in result],
        reference_passage_removal(rows, width),
    )


LETTERS = st.text("abc", max_size=12)


@examples(deadline=None, max_examples=300)
@given(st.lists(st.tuples(LETTERS, st.integers(1, 2)), max_size=4), LETTERS)
def test_matching_statistics_match_brute_force(passages, query):
    def count_occurrences(substring):
        return sum(
            n * text.startswith(substring, i)
            for text, n in passages
            for i in range(len(text))
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(query[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert compute_matching_statistics(build_automaton(passages), query) == expected


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.repeated_passages(spark, medium_dir)
    assert_same_rows(result, stated(medium_dir, "repeated_passages"))


@pytest.mark.parametrize(
    "options",
    [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 3000, "crowded_anchor": 3}],
    ids=["broadcast", "routed", "crowded"],
)
def test_all_execution_strategies_match_brute_force(spark, options):
    at_threshold = make_random_text(1, 35)
    below_threshold = make_random_text(2, 34)
    page = make_random_text(3, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(10 + i, 20)} {at_threshold} {make_random_text(30 + i, 9)} {below_threshold} end{i}"
            for i in range(8)
        ),
        page,
        page.replace(" ", "\n  "),
        page.upper(),
        replace_words(page, 34, 70, 105, 299),
        f"{make_random_text(4, 40)} between {make_random_text(4, 40)}",
        "same " * 35,
        "echo " * 36,
        "tick tock " * 5000,
        f"{make_random_text(5, 60_000)} {at_threshold}",
        *(
            " ".join(at_threshold.split()[word_slice])
            for word_slice in (slice(20), slice(20, None))
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, page),
        (None, make_random_text(6, 50)),
        *[(2**62 + 1, make_random_text(7, 40))] * 2,
    ]
    rows += [(None, make_random_text(9, 36))] * 200
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_brute_force(
            spark, [*rows, (2**62 + 1, make_random_text(8, 40))], 35, **options
        )


@pytest.mark.parametrize("width", [1, 2, 9])
def test_small_vocabulary_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (
            i,
            make_random_text(
                i, rng.randint(0, 60), 3 if width > 2 else 900 // width**4
            ),
        )
        for i in range(60)
    ]
    assert_matches_brute_force(
        spark, rows, width, broadcast_bytes=2000, crowded_anchor=40
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []
