"""Tests for the I/O and shuffle cost of loading landed files."""

import io
from types import SimpleNamespace

import pytest

from tests.helpers import (
    assert_same_rows,
    executed_plans,
    read_visible_files,
    make_input_df,
    make_municipality,
    get_shuffled_columns,
    stage_measures,
    make_zip,
)
from vaxlake import layout
from vaxlake.plans import dose_ingestion, file_loading
from vaxlake.queries.inputs import Inputs
from vaxlake.sources import files
from vaxlake.sources.tables import create_literal_table


@pytest.mark.parametrize(("claimed_size", "n_reads"), [(1000, 1), (2**31, 3)])
def test_only_small_files_are_fetched_in_single_read(
    monkeypatch, claimed_size, n_reads
):
    content = make_zip({"a.csv": "record_id\n1\n"})
    read_calls = []

    class FakeInputFile(io.BytesIO):
        def size(self):
            return claimed_size

        def read(self, *args):
            read_calls.append(args)
            return super().read(*args)

    filesystem = SimpleNamespace(open_input_file=lambda path: FakeInputFile(content))
    monkeypatch.setattr(files, "locate", lambda uri: (filesystem, uri))
    with files.open_content("a.zip") as stream:
        assert stream.read(4) + stream.read(4) + stream.read() == content
    assert len(read_calls) == n_reads


def test_cleaned_records_are_written_without_extra_shuffle(spark, lake, odd_dir):
    inputs = Inputs(spark, odd_dir)
    dose_ingestion.ingest_datasets(lake, inputs.web(), inputs.catalog_responses)
    with executed_plans(spark) as plans:
        cleaned_df = file_loading.clean_landed_files(lake, inputs.municipalities)
    (write_plan,) = [plan for plan in plans if layout.LANDED_DOSES.location in plan]
    assert not get_shuffled_columns([write_plan]) and not cleaned_df.isEmpty()


def test_records_pass_through_spark_writer_only_once(
    spark, lake, lake_dir, tmp_path, monkeypatch
):
    municipalities_df = make_input_df(
        spark, "municipalities", [make_municipality("1000011")]
    )
    path = tmp_path / "a.csv"
    header = "record_id;revision;ano;mes;doses;mun_raw;vaccine"
    schema = "url string, object_key string, path string"
    landed_df = create_literal_table(spark, [("a.csv", "a", str(path))], schema)
    monkeypatch.setattr(file_loading, "landed_files", lambda lake: landed_df)

    def write_and_clean(lines):
        path.write_text("\n".join([header, *lines]))
        return file_loading.clean_landed_files(lake, municipalities_df)

    write_and_clean(["1;1;1999;1;1;1000011;duo"])
    valid_lines = [
        f"{record_id};1;{2023 + record_id % 2};1;1;1000011; duo"
        for record_id in range(1000)
    ]
    # Deliberately invalid: one correction that is rejected and four records that fail to parse.
    invalid_lines = [
        "0;2;2023;1;-1;1000011; duo",
        *["1;2;2024;1;1;1000011;duo;extra", "x;1;;;;;"] * 2,
    ]
    with stage_measures(spark, lambda stage: stage.outputRecords()) as output_counts:
        cleaned_df = write_and_clean(valid_lines + invalid_lines)
    assert sum(output_counts) < 1100
    counts_df = cleaned_df.groupBy("ano", "revision", "vaccine").count()
    assert_same_rows(counts_df, [(2023, 1, "DUO", 499), (2024, 1, "DUO", 500)])
    stored_df = spark.read.parquet(lake.folder(layout.LANDED_DOSES).uri)
    assert set(stored_df.columns) == set(cleaned_df.columns)
    rejected_df = lake.read(layout.LANDED_REJECTS).select(
        "record_id", "ano", "vaccine", "problem"
    )
    assert_same_rows(rejected_df, [(0, 2023, " duo", "bad_doses")])
    quarantine_counts_df = lake.read(layout.LANDED_QUARANTINE).groupBy("reason").count()
    assert_same_rows(
        quarantine_counts_df, [("wrong_field_count", 2), ("bad_record_id", 2)]
    )
    assert not read_visible_files(lake_dir / "staging")
