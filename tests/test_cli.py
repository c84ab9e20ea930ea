"""End-to-end CLI tests that check printed output and stored data."""

import pytest

from tests.helpers import assert_same_rows, read_visible_files, run_reference_sql
from vaxlake import layout
from vaxlake.cli import main
from vaxlake.queries import all_queries


@pytest.fixture
def run(spark, odd_dir, lake_dir, capsys):
    def run_command(*args):
        assert main([*map(str, args), "--data", odd_dir, "--lake", str(lake_dir)]) == 0
        return capsys.readouterr().out

    return run_command


def test_every_query_is_listed_with_a_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_parquet(spark, run, odd_dir, tmp_path):
    run("query", "catalog_status", "--output", tmp_path / "result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, run_reference_sql(odd_dir, "catalog_status"))


def test_ingest_by_slug_writes_to_given_year_partition(run, lake, lake_dir):
    run("ingest-doses", "--recorded", "--year", 2019, "--slug", "é-rival")
    assert list(read_visible_files(lake_dir / "raw")) == ["pni/ano=2019/maio_2024.zip"]
    assert "pni/ano=2019/maio_2024.zip" in run("audit")
    run("load-files")
    assert_same_rows(
        lake.read(layout.FILE_RECORDS).select("record_id", "mun_raw"), [(20, "030004")]
    )


def test_strict_mode_fails_on_incomplete_dataset_listing(run, lake_dir):
    with pytest.raises(SystemExit, match="page_failed at .*/resource/0"):
        run("ingest-doses", "--recorded", "--strict", "--slug", "scraped")
    assert not read_visible_files(lake_dir / "raw")


def test_file_coverage_applies_column_renames(run, lake):
    # The file's only record has `revision` = 3 and `doses` = 4; the renames swap the two columns.
    mappings = ["VACCINE=vaccine", "revision=doses", "doses=revision"]
    rename_args = [arg for mapping in mappings for arg in ("--rename", mapping)]
    run(
        "file-coverage",
        "--start",
        "web",
        "--recorded",
        "--slug",
        "é-rival",
        *rename_args
    )
    coverage_df = lake.read(layout.FILE_COVERAGE).filter("n_records > 0")
    assert_same_rows(
        coverage_df.select("mun_code", "vaccine", "doses"), [("0300048", "DUO", 3)]
    )


def test_population_defaults_to_2024(run, lake_dir):
    run("ingest-population", "--recorded")
    assert {
        name[:8] for name in read_visible_files(lake_dir / "raw/ibge/populacao")
    } == {"ano=2024"}
    assert "replaced" in run("build-population")


def test_inspect_previews_selected_resource(run):
    output = run("inspect", "--recorded", "--year", 2024, "--position", 2, "--rows", 1)
    assert "ação/b.CSV" in output and "007" in output and "São João" not in output
    with pytest.raises(SystemExit, match="no_resource"):
        run("inspect", "--recorded", "--year", 2024, "--position", 0)


def test_lowest_prints_requested_row_count(run):
    assert run("lowest", "--year", 2023, "--count", 2, "--target", 5).count("\n|") == 3


def test_pipeline_from_feed_to_watch_list(run, lake, tmp_path):
    with pytest.raises(SystemExit, match="run `coverage` first"):
        run("train")
    run("coverage")
    run("export", tmp_path / "export", "--year", 2022)
    assert [name[:8] for name in read_visible_files(tmp_path / "export")] == [
        "ano=2022"
    ]
    with pytest.raises(SystemExit, match="run `train` first"):
        run("score")
    run("train")
    assert "contribution" in run("score", "--explain")
    assert lake.read(layout.WATCH_LIST).count() == 10
