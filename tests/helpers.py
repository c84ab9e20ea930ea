"""Helpers for building small test inputs and comparing results."""

import io
import math
import re
import zipfile
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vaxlake.queries import sql
from vaxlake.sources.tables import SCHEMAS
from vaxlake.workspace import get_shared_folder

# Disable broadcast joins and AQE partition coalescing so small inputs get large-scale query plans.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tables_left(spark):
    """Yield a list, populated on exit with the names of new tables left in the shared folder."""
    existing_tables = set(get_shared_folder(spark).names())
    new_tables = []
    yield new_tables
    new_tables += set(get_shared_folder(spark).names()) - existing_tables


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Append the given rows as one Parquet file to each named table in the folder."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL in DuckDB on the tables in `data_dir`; return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{pattern}'")
        return connection.sql(sql.load_sql(query_name)).to_arrow_table()


def as_tuples(rows):
    if isinstance(rows, pa.Table):
        return list(zip(*rows.to_pydict().values()))
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def assert_same_rows(actual, expected):
    """Assert rows are equal as multisets, with a float tolerance for summation order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) if both_floats else a == b
        )

    actual, expected = (
        sorted(as_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def submit_selected_tests(request, func):
    """Call `func` with the `name` parameter of each selected test in the module.

    Return the futures keyed by name. Calls run concurrently because small queries spend most of
    their time waiting on Spark's scheduler.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    names = {
        test.callspec.params.get("name") for test in tests if hasattr(test, "callspec")
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(func, name)
            for name in sorted(names - {None}, reverse=True)
        }


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def executed_plans(spark):
    """Yield a list, populated on exit with the physical plans of all actions run in the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions, plans = iter_executions(), []
    last_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    yield plans
    newest_first = iter_executions()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def stage_measures(spark, measure):
    """Yield a list, populated on exit with `measure(stage)` for each stage run in the block."""
    sc = spark.sparkContext._jsc.sc()

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            sc.statusStore().stageList(None, False, False, no_quantiles, []).iterator()
        )

    prior_stages, metrics = iter_stages(), []
    last_id = prior_stages.next().stageId() if prior_stages.hasNext() else -1
    yield metrics
    newest_first = iter_stages()
    while newest_first.hasNext() and (stage := newest_first.next()).stageId() > last_id:
        metrics.append(measure(stage))


def count_shuffled_rows(spark):
    return stage_measures(spark, lambda stage: stage.shuffleWriteRecords())


def get_shuffled_columns(plans):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def assert_only_equi_joins(df):
    plan = get_query_plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def read_visible_files(folder):
    """Return the bytes of every non-hidden file under a folder, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def make_zip(members, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def make_dose(record_id, revision=1, **changes):
    """Build a synthetic dose record with valid defaults, overridden by `changes`."""
    defaults = {
        "received_at": datetime(2024, 3, 10, 12),
        "mun_raw": "1000011",
        "ano": 2024,
        "mes": 3,
        "vaccine": "DUO",
        "age_band": "0-1",
        "doses": 1,
        "applied_on": date(2024, 3, 8),
        "dose_no": 1,
        "patient_id": record_id,
        "facility_id": 1,
    }
    return {"record_id": record_id, "revision": revision, **defaults, **changes}


def make_municipality(code, state_id=1, **changes):
    return {
        "mun_code": code,
        "mun_name": "Vila",
        "state_id": state_id,
        "macro_region": "R",
        **changes,
    }


def target(code, ano, population, **changes):
    defaults = {"district_id": 1, "vaccine": "DUO", "age_band": "0-1"}
    return {
        "mun_code": code,
        "ano": ano,
        "population": population,
        **defaults,
        **changes,
    }


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(monkeypatch, owner, method, when=lambda *args: True):
    """Patch a method to raise `SimulatedCrash` when its positional arguments satisfy `when`."""
    original = getattr(owner, method)

    def crash_on_match(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, crash_on_match)
        yield
