import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    make_df,
    split_into_words,
    write_corpus,
)
from vaxlake.llm import queries
from vaxlake.llm.mixing import mix_sources, explode_copies, allocate_budget


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def compute_targets_by_bisection(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(100):
        mid = (low + high) / 2
        targets = {s: min(mid * weights[s], 2.0 * sizes[s]) for s in sizes}
        under_budget = sum(targets.values()) < 1.5 * sum(sizes.values())
        low, high = (mid, high) if under_budget else (low, mid)
    return targets


def assert_meets_targets(spark, data_dir):
    documents = group_by_source(read_rows(data_dir, "documents"))
    sizes = {
        s: sum(len(split_into_words(d["text"])) for d in group)
        for s, group in documents.items()
    }
    result = group_by_source(queries.balanced_mix(spark, data_dir).collect())
    for source, target in compute_targets_by_bisection(sizes).items():
        rows = result[source]
        assert_same_rows(
            [row[:4] for row in rows],
            [
                (d["doc_id"], len(split_into_words(d["text"])), sizes[source], target)
                for d in documents[source]
            ],
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, abs=0.02
        )
        abs_error = abs(sum(row.taken for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2 + 0.1
        assert all(
            math.floor(r.rate) <= r.copies <= min(math.ceil(r.rate), 2) for r in rows
        )


def test_query_meets_every_target(spark, medium_dir):
    assert_meets_targets(spark, medium_dir)


def test_skewed_null_tiny_and_empty_sources(spark, tmp_path):
    rows = [(i, "word " * (1 + i * 7 % 90), "hot") for i in range(400)]
    rows += [(500 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(600, "long " * 50_000, "Z"), (601, None, "void"), (602, "a b", "")]
    rows += [(603, "a b c", "～"), (604, "a b c d", "😀")]
    assert_meets_targets(spark, write_corpus(tmp_path, to_arrow_table(rows)))


def test_rates_are_exponential_in_size_and_match_mean_copies(spark):
    rows = [(i, "w " * (10, 30)[i % 2], "ab"[i // 2 % 2]) for i in range(8000)]
    mixed_df = mix_sources(make_df(spark, rows), {"a": 3, "b": 1}, budget=1.0)
    group_stats = mixed_df.groupBy("source", "size", "rate").avg("copies").collect()
    for short, long in (
        sorted(group) for group in group_by_source(group_stats).values()
    ):
        assert long.rate == pytest.approx(short.rate**3)
    assert [row[3] for row in group_stats] == pytest.approx(
        [row.rate for row in group_stats], abs=0.04
    )


def test_duplicate_rows_null_ids_and_partitioning(spark):
    rows = [(i, "w " * (5 + i), "a") for i in range(40)] + [
        (None, "x y", "a"),
        (1, "z", "b"),
    ] * 3
    docs_df = make_df(spark, rows, clashing=True)
    mixed_df = mix_sources(docs_df, {"a": 1}, budget=0.5, max_copies=1)
    result = mixed_df.collect()
    assert_same_rows(
        mix_sources(docs_df.coalesce(1), {"a": 1}, budget=0.5, max_copies=1), result
    )
    assert len({row.copies for row in result if row.doc_id is None}) == 1
    assert {row.copies for row in result if row.source == "b"} == {0}
    exploded_rows = explode_copies(mixed_df).collect()
    assert_same_rows(exploded_rows, [row for row in result for _ in range(row.copies)])
    assert {(row.plan, row.name, row["copy"]) for row in exploded_rows} == {
        ("theirs",) * 3
    }


def test_allocate_budget_redistributes_excess_within_limits():
    allocations = allocate_budget(
        100, np.array([5.0, 3.0, 2.0]), np.array([10.0, 40.0, 90.0])
    )
    assert allocations.tolist() == [10, 40, 50]
    assert allocate_budget(100, np.ones(2), np.array([10.0, 20.0])).tolist() == [10, 20]


def test_empty_table(spark):
    assert mix_sources(make_df(spark, []), queries.mix_weights).collect() == []
