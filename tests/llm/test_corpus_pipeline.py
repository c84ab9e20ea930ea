from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, tables_left
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_arrow_table,
    replace_words,
    make_random_text,
    write_corpus,
)
from tests.llm.test_sharding import assert_contiguous_slots
from tests.test_workspace import is_materialized
from vaxlake.llm.storage import materialise


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    benchmark_item = make_random_text(-1, 30)
    clean = [
        (i, make_random_text(i + 2, 100), ["a", "b", None][i % 3]) for i in range(60)
    ]
    clean += [
        (None, make_random_text(70, 100), "a"),
        (60, make_random_text(71, 30_000), "long"),
    ]
    low_quality = [
        (100 + i, text, "a")
        for i, text in enumerate([*EDGE_CASE_TEXTS[:5], "spam " * 80])
    ]
    duplicates = [
        (200, clean[0][1], "b"),
        (201, replace_words(clean[1][1], 50), "a"),
        clean[2],
    ]
    contaminated = [
        (
            300,
            f"{make_random_text(80, 60)} {benchmark_item.upper()} {make_random_text(81, 60)}",
            "b",
        )
    ]
    table = to_arrow_table([*clean, *low_quality, *duplicates, *contaminated])
    for name in [*CONFLICTING_COLUMNS, "odd.name"]:
        table = table.append_column(name, pa.array(["theirs"] * len(table)))
    data_dir = write_corpus(tmp_path, table, [benchmark_item])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs.collect())

    for rows, expected in zip(
        outputs, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert_same_rows([row[:3] for row in rows], expected)
    for rows in outputs[:4]:
        assert list(rows[0].asDict()) == table.column_names
        assert {value for row in rows for value in row[3:]} == {"theirs"}
    mixed, sharded = outputs[3:]
    copy_counts = Counter(row[:3] for row in mixed)
    assert copy_counts.keys() <= set(clean) and max(copy_counts.values()) == 2
    assert Counter(row[:3] for row in sharded) == copy_counts
    assert_contiguous_slots(sharded)
    with tables_left(spark) as remaining_tables:
        assert_same_rows(corpus_pipeline.run(spark, data_dir), sharded)
    assert len(remaining_tables) == 1


def test_only_input_and_previous_output_remain_at_stage_start(
    spark, tmp_path, monkeypatch
):
    tables, remaining_indices = [], []

    def recording_stage(spark, docs, sf_dir):
        tables.append(docs)
        remaining_indices.append(
            [i for i, table in enumerate(tables) if is_materialized(table)]
        )
        tables.append(materialise(docs))
        return tables[-1]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", recording_stage)] * 4)
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, to_arrow_table(["a text"]))
    )
    assert remaining_indices == [[0], [0, 2], [0, 4], [0, 6]]
    assert_same_rows(result, [(0, "a text", None)])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, to_arrow_table([])))
    assert result.collect() == []
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]


def test_cli_writes_shards_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    data_dir = write_corpus(
        tmp_path, to_arrow_table([make_random_text(seed, 60) for seed in range(20)])
    )
    output_dir = str(tmp_path / "shards")
    corpus_pipeline.main(["--data", data_dir, "--out", output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", data_dir, "--out", output_dir])
    written_rows = spark.read.parquet(output_dir).collect()
    assert sorted(row.doc_id for row in written_rows) == list(range(20))
    assert_contiguous_slots(written_rows)
