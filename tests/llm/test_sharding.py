import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, read_rows, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from vaxlake.llm import queries, sharding
from vaxlake.llm.sharding import assign_shards, jump_hash, write_shards


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 2, 40, 100_000])
def test_jump_hash_matches_scalar_reference(n_shards):
    keys = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    assert jump_hash(keys, n_shards).tolist() == [
        reference_jump_hash(k, n_shards) for k in keys.tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, 400_000, np.uint64)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert np.bincount(before) == pytest.approx(10_000, rel=0.05)
    assert set(after[before != after]) == {40}
    assert (before != after).mean() == pytest.approx(1 / 41, rel=0.05)


def test_query_assigns_shards_by_doc_id_only(spark, small_dir, medium_dir):
    rows = queries.jump_shards(spark, medium_dir).collect()
    texts = {
        d["doc_id"]: d["text"].encode() for d in read_rows(medium_dir, "documents")
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [(i, len(t) + 16, zlib.crc32(t), "key") for i, t in texts.items()],
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    subset_rows = (
        queries.jump_shards(spark, small_dir).select("doc_id", "shard").collect()
    )
    assert set(map(tuple, subset_rows)) <= {(row.doc_id, row.shard) for row in rows}


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id"), (7, "again")] * 20,
        (-5, "long " * 200_000),
    ]
    sharded_df = assign_shards(make_df(spark, rows, clashing=True), 3, ties=["text"])
    result = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert_contiguous_slots(result)
    assert len({(row.doc_id, row.shard) for row in result}) == len(dict(rows))
    assert {(row.part, row.before) for row in result} == {("theirs", "theirs")}
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.select(columns), sharded_df.select(columns))


def test_skewed_key_gets_same_slots_when_split_across_tasks(spark, monkeypatch):
    rows = [(i if i % 3 else None, f"text {i % 7}") for i in range(900)]
    expected = assign_shards(make_df(spark, rows), 4, ties=["text"]).collect()
    monkeypatch.setattr(sharding, "MIN_CROWD", 50)
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            assign_shards(make_df(spark, rows), 4, ties=["text"]), expected
        )


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(make_df(spark, []), 40).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, []), 0)
