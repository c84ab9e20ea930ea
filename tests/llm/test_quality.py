import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_query_plan,
    read_rows,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    split_into_words,
)
from vaxlake.llm import queries
from vaxlake.llm.quality import METRIC_COLUMNS, assess_quality, fit_beta_prior


def reference_quality_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_query_matches_brute_force_and_keeps_passing_documents(spark, medium_dir):
    rows = [
        (d["doc_id"], *reference_quality_metrics(d["text"]))
        for d in read_rows(medium_dir, "documents")
    ]
    result = queries.host_quality(spark, medium_dir).drop("host_failure_rate")
    assert_same_rows(result, [(*row, not row[-1]) for row in rows])
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


def test_edge_case_rows_long_texts_and_threshold_boundaries(spark):
    repeated_passage = make_random_text(1, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(2, 49),
        make_random_text(2, 50),
        f"{repeated_passage} {make_random_text(3, 50)} {repeated_passage}",
        f"{repeated_passage} {make_random_text(3, 49)} {repeated_passage}",
        "a a a a #*$%&|<>",
        "ab c d a bc d",
        make_random_text(4, 100_000, vocabulary=60),
        "same " * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    result = assess_quality(make_df(spark, rows, clashing=True))
    assert_same_rows(
        result.select("doc_id", *METRIC_COLUMNS, "base_failed", "row", "_salt"),
        [
            (doc_id, *reference_quality_metrics(text), "theirs", "theirs")
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("changes", [{}, LARGE_SCALE_CONF])
def test_rejects_all_documents_from_low_quality_host_unless_sample_is_small(
    spark, changes
):
    hosts = {f"good{i}": (40, 3 + i % 3) for i in range(12)}
    hosts |= {
        "https://www.Spam.example/a": (30, 27),
        "spam.example": (30, 27),
        "tiny": (3, 2),
    }
    hosts[None] = (10, 1)
    rows = [
        (i, "too short" if i < n_failed else make_random_text(i, 60), host)
        for host, (n_documents, n_failed) in hosts.items()
        for i in range(n_documents)
    ]
    with settings(spark, changes):
        result = assess_quality(make_df(spark, rows)).collect()
    assert len(result) == len(rows)
    rejected_sources = {
        row.source for row in result if not row.base_failed and not row.kept
    }
    assert rejected_sources == {"https://www.Spam.example/a", "spam.example"}
    assert not any(row.kept for row in result if row.base_failed)


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    n_documents = rng.integers(1, 80, 20_000)
    n_failed = rng.binomial(n_documents, rng.beta(3, 12, len(n_documents)))
    hosts_df = spark.createDataFrame(
        pa.table({"n_documents": n_documents, "n_failed": n_failed})
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((3, 12), rel=0.1)


def test_empty_table(spark):
    assert assess_quality(make_df(spark, [])).collect() == []
