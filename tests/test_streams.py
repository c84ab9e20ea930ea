"""Check that streaming results match batch across restarts, replays and out-of-order data."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    make_dose,
    executed_plans,
    settings,
    get_shuffled_columns,
    run_reference_sql,
    stopping,
    target,
    write_tables,
)
from vaxlake import layout
from vaxlake.queries import streams
from vaxlake.queries.inputs import Inputs
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import stream_table
from vaxlake.streaming import coverage, dose_feed, dose_files

TABLES = odd_tables.build_tables()


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream a table as three overlapping files, injecting a failure in the second micro-batch."""

    def run(table_name, start_query, failing_method, should_fail=lambda *args: True):
        def process_available():
            start_query(
                stream_table(spark, str(tmp_path), table_name, bytes_per_batch=1)
            ).awaitTermination()

        rows = TABLES[table_name]
        write_tables(tmp_path, **{table_name: rows[0::3]})
        process_available()
        write_tables(tmp_path, **{table_name: rows[1::3] + rows[:10]})
        with stopping(monkeypatch, Lake, failing_method, should_fail), pytest.raises(
            StreamingQueryException
        ):
            process_available()
        write_tables(tmp_path, **{table_name: rows[2::3] + rows[:10]})
        process_available()

    return run


def test_validation(spark, lake, odd_dir, deliver):
    municipalities = Inputs(spark, odd_dir).municipalities
    deliver(
        "dose_records",
        lambda feed: dose_feed.start_validation(lake, feed, municipalities),
        "write_partition",
        lambda lake, table, *args: table == layout.REJECTED_VERSIONS,
    )
    assert lake.last_partition(layout.ACCEPTED_VERSIONS) == 2
    assert lake.read(layout.ACCEPTED_VERSIONS).filter("mun_code is null").isEmpty()
    assert_same_rows(
        dose_feed.read_daily_verdicts(lake),
        run_reference_sql(odd_dir, "stream_validate_doses"),
    )


def test_arrival_monitor(spark, lake, odd_dir, deliver, tmp_path):
    municipalities = Inputs(spark, odd_dir).municipalities
    deliver(
        "dose_records",
        lambda feed: dose_feed.start_arrival_monitor(lake, feed, municipalities),
        "write",
    )
    # Resent records count as arrivals, so the expected result includes duplicates across files.
    input_dir = write_tables(tmp_path, municipalities=TABLES["municipalities"])
    expected = run_reference_sql(input_dir, "stream_arrival_windows")
    assert_same_rows(lake.read(layout.ARRIVAL_WINDOWS), expected)


def test_coverage(spark, lake, odd_dir, deliver):
    inputs = Inputs(spark, odd_dir)
    original_upsert = Lake.upsert

    def fail_after_upsert(*args):
        original_upsert(*args)
        return True

    deliver(
        "dose_records",
        lambda feed: coverage.start_coverage_updates(
            lake, feed, inputs.targets, inputs.municipalities
        ),
        "upsert",
        fail_after_upsert,
    )
    stored = lake.read(layout.STREAMED_COVERAGE)
    assert_same_rows(stored, run_reference_sql(odd_dir, "refined_coverage"))


def test_state_entry_size_is_bounded_and_late_targets_include_earlier_doses(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))

    def process_and_measure_state(**tables):
        inputs = Inputs(spark, write_tables(tmp_path, **tables))
        reference_tables = inputs.targets, inputs.municipalities
        feed = inputs.stream("dose_records")
        coverage.start_coverage_updates(
            lake, feed, *reference_tables
        ).awaitTermination()
        state = spark.read.format("statestore").load(
            (lake.root / layout.STREAM_PROGRESS / "coverage").uri
        )
        return state.selectExpr("max(length(value.groupState.versions))").first()[0]

    initial_entry_size = process_and_measure_state(
        dose_records=[make_dose(i, ano=2024 + i % 2) for i in range(2**13)],
        municipalities=TABLES["municipalities"],
        target_populations=[target("1000011", 2024, 10)],
    )
    final_entry_size = process_and_measure_state(
        dose_records=[make_dose(i) for i in range(2**13, 2**16)],
        target_populations=[target("1000011", 2025, 10)],
    )
    assert final_entry_size == initial_entry_size
    stored = lake.read(layout.STREAMED_COVERAGE).select("ano", "doses")
    assert_same_rows(stored, [(2024, 2**16 - 2**12), (2025, 2**12)])


def test_file_loading(spark, lake, odd_dir, deliver):
    deliver(
        "remote_files",
        lambda files: dose_files.start_file_loading(lake, files),
        "write_partition",
        lambda lake, table, *args: table == layout.STREAMED_TOTALS,
    )
    totals = dose_files.read_loaded_totals(lake).collect()
    with settings(spark, LARGE_SCALE_CONF), executed_plans(spark) as plans:
        assert_same_rows(totals, streams.stream_archive_load(spark, odd_dir))
    assert "url" in get_shuffled_columns(
        plans
    ) and "payload" not in get_shuffled_columns(plans)
    assert lake.read(layout.STREAMED_RECORDS).count() == sum(
        row.n_records for row in totals
    )
