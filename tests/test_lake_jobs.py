"""Tests for the lake state after batch job reruns, partial runs and crash recovery."""

import csv
import io
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from tests.helpers import (
    LARGE_SCALE_CONF,
    SimulatedCrash,
    assert_same_rows,
    make_dose,
    executed_plans,
    read_visible_files,
    make_input_df,
    make_municipality,
    settings,
    count_shuffled_rows,
    stage_measures,
    run_reference_sql,
    stopping,
    target,
)
from tests.odd_tables import FILES_URL
from vaxlake import layout, workspace
from vaxlake.plans import coverage, file_loading, ledgers, population, trusted_doses
from vaxlake.queries.inputs import Inputs
from vaxlake.sources import lake as lake_module
from vaxlake.sources.csv_files import write_csv
from vaxlake.sources.files import is_reachable
from vaxlake.sources.folders import Folder
from vaxlake.sources.lake import Lake, make_overwrite_writer

FIRST_BATCH = [
    make_dose(1),
    make_dose(2, mes=4),
    make_dose(3, mes=5),
    make_dose(4, 2, doses=-1),
    make_dose(5, ano=2023),
    make_dose(1),
]
SECOND_BATCH = [
    make_dose(2, 2, mes=6, doses=7, mun_raw="2000015"),
    make_dose(3, 2, mun_raw="?"),
    make_dose(4, 1),
    make_dose(1),
    make_dose(6, doses=2),
]
EXPECTED_MERGED = [(1, 1, 2024, 3), (2, 2, 2024, 6), (5, 1, 2023, 3), (6, 1, 2024, 3)]
EXPECTED_REJECTED = [(3, 2, "unknown_code"), (4, 2, "bad_doses")]
EXPECTED_COVERAGE = [
    ("1000011", 2023, 1, 0.1),
    ("1000011", 2024, 3, 0.3),
    ("2000015", 2024, 7, 0.7),
]


@pytest.fixture
def register(spark):
    return make_input_df(
        spark,
        "municipalities",
        [make_municipality("1000011"), make_municipality("2000015")],
    )


@pytest.fixture
def targets(spark):
    rows = [target(code, ano, 10) for code, ano, *_ in EXPECTED_COVERAGE]
    return make_input_df(spark, "target_populations", rows)


@pytest.fixture
def feed(spark):
    return lambda rows: make_input_df(spark, "dose_records", rows)


def assert_merged(lake):
    trusted_df = lake.read(layout.TRUSTED_DOSES).select(
        "record_id", "revision", "ano", "mes"
    )
    assert_same_rows(trusted_df, EXPECTED_MERGED)
    rejected_df = lake.read(layout.REJECTED_DOSES).select(
        "record_id", "revision", "problem"
    )
    assert_same_rows(rejected_df, EXPECTED_REJECTED)


def read_coverage_metrics(lake, table):
    return lake.read(table).select("mun_code", "ano", "doses", "coverage")


def match_writes_to(table):
    return lambda lake, written_table, *args: written_table == table


def test_rebuild_overwrites_previous_output(lake, feed, register):
    trusted_doses.rebuild_dose_tables(lake, feed(FIRST_BATCH), register)
    counts_df = trusted_doses.rebuild_dose_tables(
        lake, feed(FIRST_BATCH + SECOND_BATCH), register
    )
    assert_merged(lake)
    assert_same_rows(counts_df, [(2023, 3, 1), (2024, 3, 2), (2024, 6, 1)])


def test_every_record_is_either_trusted_or_rejected(spark, lake, odd_dir):
    inputs = Inputs(spark, odd_dir)
    columns = ["record_id", "revision", "problem"]
    with settings(spark, LARGE_SCALE_CONF):
        trusted_doses.rebuild_dose_tables(lake, inputs.feed, inputs.municipalities)
    combined_df = lake.read(layout.TRUSTED_DOSES).unionByName(
        lake.read(layout.REJECTED_DOSES), allowMissingColumns=True
    )
    expected = run_reference_sql(odd_dir, "flag_inconsistent")
    assert_same_rows(combined_df.select(columns), expected.select(columns))


def test_merge_changes_only_affected_partitions_and_is_idempotent(
    lake, lake_dir, feed, register
):
    trusted_doses.rebuild_dose_tables(lake, feed(FIRST_BATCH), register)
    files_2023 = read_visible_files(lake_dir / "trusted/doses/ano=2023")
    log_entry = trusted_doses.merge_delivery(
        lake, feed(SECOND_BATCH), register, "second"
    )
    assert_merged(lake)
    assert_same_rows(log_entry, [(2, "second", 1, 1, 1, 4, 11)])
    assert read_visible_files(lake_dir / "trusted/doses/ano=2023") == files_2023

    merged_files = read_visible_files(lake_dir / "trusted/doses")
    log_entry = trusted_doses.merge_delivery(
        lake, feed(FIRST_BATCH + SECOND_BATCH), register, "again"
    )
    assert_same_rows(log_entry, [(3, "again", 0, 0, 0, 4, 11)])
    assert read_visible_files(lake_dir / "trusted/doses") == merged_files
    assert not read_visible_files(lake_dir / "staging")


@pytest.mark.parametrize(
    "moment", ["before staging", "while publishing", "before logging"]
)
def test_next_merge_completes_interrupted_merge(
    spark, lake, feed, register, monkeypatch, moment
):
    trusted_doses.merge_delivery(lake, feed(FIRST_BATCH), register, "first")
    method, table = {
        "before staging": ("upsert", layout.TRUSTED_DOSES),
        "while publishing": ("_publish", layout.TRUSTED_DOSES),
        "before logging": ("write_partition", layout.MERGE_LOG),
    }[moment]
    with (
        stopping(monkeypatch, Lake, method, match_writes_to(table)),
        pytest.raises(SimulatedCrash),
    ):
        trusted_doses.merge_delivery(lake, feed(SECOND_BATCH), register, "second")
    if moment == "while publishing":
        # Worst case: a partition's old files are deleted before the new ones are written.
        lost_segment = lake.folder(table) / "ano=2024/mes=4/segment=1_0"
        make_overwrite_writer(spark.range(0).toDF("record_id")).parquet(
            lost_segment.uri
        )

    trusted_doses.merge_delivery(lake, feed([]), register, "third")
    assert_merged(lake)
    assert_same_rows(
        lake.read(layout.MERGE_LOG),
        [
            (1, "first", 4, 0, 0, 4, 4),
            (2, "second", 1, 1, 1, 4, 11),
            (3, "third", 0, 0, 0, 4, 11),
        ],
    )


def test_next_merge_restores_lost_segment_from_staging_and_cleans_up(
    spark, lake, lake_dir, feed, register, monkeypatch
):
    trusted_doses.rebuild_dose_tables(
        lake, feed([make_dose(1), make_dose(2), make_dose(3)]), register
    )
    with stopping(monkeypatch, Lake, "_publish"), pytest.raises(SimulatedCrash):
        trusted_doses.merge_delivery(lake, feed([make_dose(1, 2)]), register, "stopped")
    # Empty the segment so that records 2 and 3 exist only in the staged copy.
    lost_segment = lake.folder(layout.TRUSTED_DOSES) / "ano=2024/mes=3/segment=1_0"
    make_overwrite_writer(spark.range(0).toDF("record_id")).parquet(lost_segment.uri)
    trusted_doses.merge_delivery(lake, feed([make_dose(2, 2)]), register, "next")
    trusted_df = lake.read(layout.TRUSTED_DOSES).select("record_id", "revision")
    assert_same_rows(trusted_df, [(1, 2), (2, 2), (3, 1)])
    assert not read_visible_files(lake_dir / "staging")


def test_replayed_merge_does_not_duplicate_inserts(lake, feed, register, monkeypatch):
    trusted_doses.rebuild_dose_tables(
        lake, feed([make_dose(1), make_dose(2)]), register
    )
    is_log_write = match_writes_to(layout.MERGE_LOG)
    with (
        stopping(monkeypatch, Lake, "write_partition", is_log_write),
        pytest.raises(SimulatedCrash),
    ):
        trusted_doses.merge_delivery(
            lake, feed([make_dose(1, 2), make_dose(3)]), register, "stopped"
        )
    trusted_doses.merge_delivery(lake, feed([]), register, "next")
    trusted_df = lake.read(layout.TRUSTED_DOSES).select(
        "record_id", "revision", "segment"
    )
    assert_same_rows(trusted_df, [(1, 2, "1_0"), (2, 1, "1_0"), (3, 1, "1_0")])


def test_merge_does_not_read_or_rewrite_unaffected_partitions(
    lake, lake_dir, feed, register
):
    range_size = 2 ** ledgers.RANGE_BITS[0]
    trusted_doses.rebuild_dose_tables(
        lake,
        feed([make_dose(1), make_dose(range_size), make_dose(range_size + 1, mes=4)]),
        register,
    )
    # Corrupt these files on purpose, so that the merge fails if it reads any of them.
    unaffected_paths = [
        *(lake_dir / "control/dose_index/range_bits=20/id_range=0").rglob("*.parquet"),
        *(lake_dir / "trusted/doses/ano=2024/mes=3").rglob("*.parquet"),
    ]
    for path in unaffected_paths:
        path.write_bytes(b"unreadable")
    delivery_df = feed(
        [make_dose(range_size + 2), make_dose(range_size + 1, 2, mes=4, doses=5)]
    )
    log_entry = trusted_doses.merge_delivery(lake, delivery_df, register, "week")
    assert_same_rows(log_entry, [(2, "week", 1, 1, 0, 4, 8)])
    assert [path.read_bytes() for path in unaffected_paths] == [b"unreadable"] * 3


def test_merge_with_few_corrections_does_not_shuffle_table_or_index(
    spark, lake, feed, register
):
    def make_records(start, end):
        template_df = feed([make_dose(0)]).drop("record_id", "lot")
        ids_df = spark.range(start, end, numPartitions=1)
        return ids_df.selectExpr("id AS record_id", "md5(string(id)) AS lot").crossJoin(
            template_df
        )

    range_size = 2 ** ledgers.RANGE_BITS[0]
    trusted_doses.rebuild_dose_tables(lake, make_records(0, 50_000), register)
    delivery_df = make_records(range_size, range_size + 1000).unionByName(
        feed([make_dose(7, 2, mes=4), make_dose(8, 2, doses=-1)])
    )
    # The corrections fit under the broadcast threshold, but the full delivery does not.
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}),
        count_shuffled_rows(spark) as shuffled_rows_by_stage,
    ):
        log_entry = trusted_doses.merge_delivery(lake, delivery_df, register, "week")
    assert 0 < max(shuffled_rows_by_stage) < 2000
    assert_same_rows(log_entry, [(2, "week", 1000, 1, 1, 50_999, 50_999)])
    trusted_df = lake.read(layout.TRUSTED_DOSES)
    assert_same_rows(
        trusted_df.groupBy("mes", "revision").count(), [(3, 1, 50_998), (4, 2, 1)]
    )
    assert_same_rows(
        trusted_df.filter("record_id IN (7, 8)").select("record_id", "mes"), [(7, 4)]
    )


@pytest.fixture
def history(spark, feed):
    """Return enough records in a single segment to produce a large file."""
    template_df = feed([make_dose(0, applied_on=date(1500, 1, 1), notes="ação")]).drop(
        "record_id", "lot"
    )
    ids_df = spark.range(0, 30_000, numPartitions=1)
    return ids_df.selectExpr("id AS record_id", "md5(string(id)) AS lot").crossJoin(
        template_df
    )


def test_correction_preserves_other_rows_of_large_file_without_spark_rewrite(
    spark, lake, feed, register, history
):
    trusted_doses.rebuild_dose_tables(lake, history, register)
    rows_before = (
        lake.read(layout.TRUSTED_DOSES)
        .filter("record_id > 1")
        .toArrow()
        .sort_by("record_id")
    )
    delivery_df = feed([make_dose(0, 2), make_dose(1, 2, doses=-1)])
    with stage_measures(
        spark, lambda stage: stage.outputRecords()
    ) as written_rows_by_stage:
        trusted_doses.merge_delivery(lake, delivery_df, register, "week")
    assert 0 < sum(written_rows_by_stage) < 100
    trusted_df = lake.read(layout.TRUSTED_DOSES)
    assert (
        trusted_df.filter("record_id > 1")
        .toArrow()
        .sort_by("record_id")
        .equals(rows_before)
    )
    assert_same_rows(
        trusted_df.filter("record_id <= 1").select("record_id", "revision"), [(0, 2)]
    )


def test_crash_before_copying_large_files_loses_no_rows(
    lake, feed, register, history, monkeypatch
):
    trusted_doses.rebuild_dose_tables(lake, history, register)
    with (
        stopping(monkeypatch, lake_module, "copy_without"),
        pytest.raises(SimulatedCrash),
    ):
        trusted_doses.merge_delivery(
            lake, feed([make_dose(0, 2, mes=4)]), register, "stopped"
        )
    trusted_doses.merge_delivery(lake, feed([make_dose(1, 2, mes=4)]), register, "next")
    counts_df = lake.read(layout.TRUSTED_DOSES).groupBy("mes", "revision").count()
    assert_same_rows(counts_df, [(3, 1, 29_998), (4, 2, 2)])


def test_sparse_id_ranges_in_same_month_share_a_segment(lake, lake_dir, feed, register):
    ids = [i << ledgers.RANGE_BITS[0] for i in range(10)]
    trusted_doses.merge_delivery(
        lake, feed([make_dose(n) for n in ids]), register, "strays"
    )
    assert len(read_visible_files(lake_dir / "trusted/doses")) == 1
    trusted_doses.merge_delivery(
        lake, feed([make_dose(ids[-1], 2, mes=4)]), register, "correction"
    )
    trusted_df = lake.read(layout.TRUSTED_DOSES).select("record_id", "mes")
    assert_same_rows(trusted_df, [*((n, 3) for n in ids[:-1]), (ids[-1], 4)])


def test_merge_works_when_lake_is_only_accessible_through_spark(
    lake, feed, register, monkeypatch
):
    assert is_reachable(lake.root.uri) and not is_reachable("unheard://store/lake")
    monkeypatch.setattr("vaxlake.sources.lake.is_reachable", lambda uri: False)
    trusted_doses.rebuild_dose_tables(
        lake, feed([make_dose(1), make_dose(2)]), register
    )
    trusted_doses.merge_delivery(lake, feed([make_dose(1, 2)]), register, "second")
    trusted_df = lake.read(layout.TRUSTED_DOSES).select("record_id", "revision")
    assert_same_rows(trusted_df, [(1, 2), (2, 1)])


def test_sparse_ids_produce_few_index_files_and_still_match(
    lake, lake_dir, feed, register, monkeypatch
):
    monkeypatch.setattr(ledgers, "_MAX_RANGES", 100)
    sparse_ids = [i * 7_000_003 for i in range(-500, 500)]
    trusted_doses.rebuild_dose_tables(
        lake, feed([make_dose(0), make_dose(1)]), register
    )
    trusted_doses.merge_delivery(
        lake, feed([make_dose(n, 2) for n in sparse_ids]), register, "wide"
    )
    assert len(read_visible_files(lake_dir / "control/dose_index")) <= 17
    delivery_df = feed(
        [make_dose(sparse_ids[0], 3, doses=5), make_dose(sparse_ids[-1], 1, doses=9)]
    )
    log_entry = trusted_doses.merge_delivery(lake, delivery_df, register, "narrow")
    assert_same_rows(log_entry, [(3, "narrow", 0, 1, 0, 1001, 1005)])
    assert lake.read(layout.TRUSTED_DOSES).count() == 1001


def test_merge_raises_after_incomplete_rebuild(lake, feed, register, monkeypatch):
    with (
        stopping(monkeypatch, Lake, "write", match_writes_to(layout.DOSE_INDEX)),
        pytest.raises(SimulatedCrash),
    ):
        trusted_doses.rebuild_dose_tables(lake, feed(FIRST_BATCH), register)
    with pytest.raises(RuntimeError, match="run it again"):
        trusted_doses.merge_delivery(lake, feed(SECOND_BATCH), register, "too soon")


def test_rebuild_reads_feed_once(spark, lake, feed, register):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    trusted_doses.rebuild_dose_tables(
        lake, feed(FIRST_BATCH).mapInArrow(count_rows, feed([]).schema), register
    )
    assert rows_read.value == len(FIRST_BATCH)


def test_load_extracts_and_parses_each_file_once(spark, lake, odd_dir):
    with executed_plans(spark) as plans:
        file_loading.load_files(lake, Inputs(spark, odd_dir).files())
    for step in ("remote_files.parquet", "wrong_field_count"):
        assert sum(step in plan for plan in plans) == 1


def test_rebuild_supersedes_interrupted_merge(lake, feed, register, monkeypatch):
    with stopping(monkeypatch, Lake, "_publish"), pytest.raises(SimulatedCrash):
        trusted_doses.merge_delivery(lake, feed(FIRST_BATCH), register, "stopped")
    trusted_doses.rebuild_dose_tables(lake, feed(FIRST_BATCH + SECOND_BATCH), register)
    trusted_doses.merge_delivery(lake, feed([]), register, "next")
    assert_merged(lake)


def test_merge_by_arrival_year_resumes_from_last_merged_year(lake, feed, register):
    def with_arrival_year(year, rows):
        return [row | {"received_at": datetime(year, 1, 1)} for row in rows]

    early_rows = with_arrival_year(2023, FIRST_BATCH[:2]) + with_arrival_year(
        2024, FIRST_BATCH[2:5]
    )
    trusted_doses.merge_by_arrival_year(lake, feed(early_rows), register)
    late_rows = with_arrival_year(2024, SECOND_BATCH[:1]) + with_arrival_year(
        2025, SECOND_BATCH[1:3] + SECOND_BATCH[4:]
    )
    report_df = trusted_doses.merge_by_arrival_year(
        lake, feed(early_rows + late_rows), register
    )
    assert_merged(lake)
    assert_same_rows(
        report_df,
        [(2023, 2, 0, 0, 2, 2), (2024, 2, 1, 0, 4, 10), (2025, 1, 0, 1, 4, 11)],
    )
    assert lake.last_partition(layout.MERGE_LOG) == 4


def test_single_year_publish_overwrites_only_that_year(lake, feed, targets, register):
    coverage.publish_coverage(lake, feed(FIRST_BATCH), targets, register)
    coverage.publish_coverage(
        lake,
        feed([*FIRST_BATCH, *SECOND_BATCH, make_dose(9, ano=2023)]),
        targets,
        register,
        2024,
    )
    assert_same_rows(read_coverage_metrics(lake, layout.COVERAGE), EXPECTED_COVERAGE)


def test_yearly_coverage_excludes_records_revised_out_of_the_year(
    feed, targets, register
):
    rows = [
        make_dose(1, 5),
        make_dose(1, 6, ano=2023),
        make_dose(2, 4, ano=2023),
        make_dose(2, 5),
        make_dose(3, 5),
    ]
    lowest_coverage_df = coverage.find_lowest_coverage(
        feed([*rows, make_dose(3, 9, ano=None)]), targets, register, target=0.55
    )
    assert_same_rows(
        lowest_coverage_df.select("priority", "mun_code", "doses", "dose_gap"),
        [(1, "2000015", 0, 6), (2, "1000011", 1, 5)],
    )


def test_interrupted_or_repeated_refresh_does_not_double_count(
    lake, feed, targets, register, monkeypatch
):
    coverage.refresh_coverage(lake, feed(FIRST_BATCH), targets, register)
    is_log_write = match_writes_to(layout.REFRESH_LOG)
    with (
        stopping(monkeypatch, Lake, "write_partition", is_log_write),
        pytest.raises(SimulatedCrash),
    ):
        coverage.refresh_coverage(lake, feed(SECOND_BATCH), targets, register)
    restated_df = coverage.refresh_coverage(lake, feed(SECOND_BATCH), targets, register)
    assert_same_rows(
        restated_df.select("mun_code", "doses_before", "doses"), [("2000015", 0, 7)]
    )
    assert coverage.refresh_coverage(
        lake, feed(FIRST_BATCH + SECOND_BATCH), targets, register
    ).isEmpty()
    assert_same_rows(read_coverage_metrics(lake, layout.COVERAGE), EXPECTED_COVERAGE)


def test_incremental_refresh_matches_full_publish(spark, lake, feed, targets, register):
    coverage.publish_coverage(
        lake, feed([*FIRST_BATCH, make_dose(7, ano=2025)]), targets, register
    )
    restated_df = coverage.refresh_coverage(lake, feed(SECOND_BATCH), targets, register)
    assert_same_rows(
        restated_df.select("mun_code", "doses_before", "doses"), [("2000015", 0, 7)]
    )
    assert_same_rows(read_coverage_metrics(lake, layout.COVERAGE), EXPECTED_COVERAGE)

    # Add 2025, revise one 2024 denominator and remove the other. 2023 is omitted entirely.
    revised_targets = [target("1000011", 2025, 4), target("1000011", 2024, 6)]
    late_df = feed([make_dose(8, ano=2025)])
    coverage.refresh_coverage(
        lake,
        late_df,
        make_input_df(spark, "target_populations", revised_targets),
        register,
    )
    assert_same_rows(
        read_coverage_metrics(lake, layout.COVERAGE),
        [EXPECTED_COVERAGE[0], ("1000011", 2024, 3, 0.5), ("1000011", 2025, 2, 0.5)],
    )


def test_coverage_can_be_initialized_from_trusted_table(lake, feed, targets, register):
    with pytest.raises(LookupError):
        coverage.publish_coverage_from_trusted(lake, targets, register)
    trusted_doses.merge_delivery(lake, feed(FIRST_BATCH), register, "first")
    coverage.publish_coverage_from_trusted(lake, targets, register)
    coverage.refresh_coverage(lake, feed(SECOND_BATCH), targets, register)
    assert_same_rows(read_coverage_metrics(lake, layout.COVERAGE), EXPECTED_COVERAGE)


def test_single_year_export_overwrites_only_that_year(
    spark, lake, feed, targets, register, tmp_path
):
    export_dir = tmp_path / "export"
    coverage.export_csv(
        coverage.publish_coverage(lake, feed(FIRST_BATCH), targets, register),
        register,
        str(export_dir),
    )
    revised_df = coverage.publish_coverage(
        lake, feed(FIRST_BATCH + SECOND_BATCH), targets, register, 2024
    )
    coverage.export_csv(revised_df, register, str(export_dir))
    exported_df = coverage.read_export(spark, str(export_dir))
    assert_same_rows(
        exported_df.select("mun_code", "ano", "doses", "coverage"), EXPECTED_COVERAGE
    )
    assert list(read_visible_files(export_dir / "ano=2023").values()) == [
        b"mun_code,mun_name,doses,population,coverage\r\n1000011,Vila,1,10,0.1\r\n"
    ]


def test_export_splits_large_partition_into_files_with_headers(spark, tmp_path):
    write_csv(
        spark.range(100).selectExpr("2024 as ano", "id"), Folder(spark, tmp_path), 30
    )
    csv_texts = [data.decode() for data in read_visible_files(tmp_path).values()]
    assert len(csv_texts) == 4
    ids = [
        int(row["id"])
        for text in csv_texts
        for row in csv.DictReader(io.StringIO(text))
    ]
    assert sorted(ids) == list(range(100))


def test_revised_estimates_overwrite_only_their_year(spark, lake, odd_dir):
    def read_quarantine():
        return lake.read(layout.POPULATION_QUARANTINE).select(
            "ano", "code", "code_status"
        )

    inputs = Inputs(spark, odd_dir)
    responses_df = inputs.population_responses
    municipalities_df = inputs.municipalities
    rows_before = population.build_trusted_population(
        lake, responses_df, municipalities_df
    ).collect()
    quarantined_2023 = [(2023, None, "missing")] * 2
    assert_same_rows(
        read_quarantine(),
        [(2021, "100002", "ambiguous"), (2021, None, "missing"), *quarantined_2023],
    )

    labels_only_df = responses_df.filter("response_id = 4").replace(2023, 2021, "ano")
    after_df = population.build_trusted_population(
        lake, labels_only_df, municipalities_df
    )
    assert_same_rows(after_df, [row for row in rows_before if row.ano != 2021])
    assert_same_rows(read_quarantine(), quarantined_2023)


def test_landed_estimates_are_promoted_to_trusted_table_by_year(
    spark, lake, lake_dir, odd_dir
):
    inputs = Inputs(spark, odd_dir)
    population.land_responses(
        lake,
        inputs.population_responses.filter("year(fetched_at) < 2026 OR ano < 2024"),
    )
    population.promote_landed(lake, inputs.municipalities)
    files_2021 = read_visible_files(lake_dir / "trusted/population/ano=2021")
    population.land_responses(lake, inputs.population_responses.filter("ano = 2024"))
    audit_df = population.promote_landed(lake, inputs.municipalities, 2024)
    assert_same_rows(
        audit_df.select("population", "verdict"), [(130, "replaced"), (131, "ok")]
    )
    expected = run_reference_sql(odd_dir, "trusted_population")
    assert_same_rows(lake.read(layout.TRUSTED_POPULATION), expected)
    assert read_visible_files(lake_dir / "trusted/population/ano=2021") == files_2021


def test_load_files_is_idempotent(spark, lake, odd_dir):
    files_df = Inputs(spark, odd_dir).files()
    files_df = files_df.filter(
        files_df.url.isin(FILES_URL + "usual.zip", FILES_URL + "ragged.zip")
    )
    file_loading.load_files(lake, files_df)
    file_loading.load_files(lake, files_df)
    valid_df = lake.read(layout.FILE_RECORDS).filter(f"url = '{FILES_URL}usual.zip'")
    assert_same_rows(
        valid_df.select("row_no", "lot", "vaccine"), [(1, "007", None), (2, "NA", None)]
    )
    quarantined_df = (
        lake.read(layout.FILE_QUARANTINE).filter("row_no in (3, 7)").drop("url")
    )
    assert_same_rows(
        quarantined_df,
        [(3, "wrong_field_count", "4;1"), (7, "bad_doses", "7;1;1000011;2024;1; 1;;")],
    )


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    files = workspace.materialize(spark.range(1)).inputFiles()
    shared_uri = workspace.get_shared_folder(spark).uri
    assert files and all(
        Folder(spark, file).uri.startswith(shared_uri) for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
