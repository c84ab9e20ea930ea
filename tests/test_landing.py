"""Tests for landing files in the raw layer, using recorded responses and a fake HTTP transport."""

import csv
import hashlib
import io
import json
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest
import requests
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from tests.brute_force import ExpectedResults
from tests.helpers import (
    LARGE_SCALE_CONF,
    SimulatedCrash,
    assert_same_rows,
    executed_plans,
    read_visible_files,
    read_rows,
    settings,
    get_shuffled_columns,
    stopping,
    write_tables,
)
from tests.odd_tables import FILES_URL, PORTAL_URL
from vaxlake import layout
from vaxlake.plans import dose_ingestion, landing, population
from vaxlake.plans.setup import check_setup
from vaxlake.sources.lake import Lake
from vaxlake.sources.tables import create_literal_table, read_table
from vaxlake.sources.web import HttpResponse, LiveWebClient, RecordedWebClient, http_get

CATALOG_URL = "https://portal.example/api/3/action/package_show?id="


def make_fake_web(routes, log_dir, stop_in=None):
    """Return a web client that serves `routes` and logs each request to a file in `log_dir`.

    `routes` maps each URL to a response body or an integer HTTP status. If `stop_in` is set,
    the job crashes partway through that request (counting from 1).
    """
    log_dir.mkdir(exist_ok=True)

    def iter_chunks(body):
        yield body[:1]
        if body == b"breaks off":
            raise ConnectionResetError("connection lost")
        if len(list(log_dir.iterdir())) == stop_in:
            raise RuntimeError("the application was stopped")
        yield body[1:]

    @contextmanager
    def transport(url, timeout):
        Path(log_dir, uuid.uuid4().hex).write_text(url)
        if url not in routes:
            raise TimeoutError("timed out")
        response = routes[url]
        yield (
            HttpResponse(response, [])
            if isinstance(response, int)
            else HttpResponse(200, iter_chunks(response))
        )

    return LiveWebClient(connections=1 if stop_in else 2, transport=transport)


def read_requested_urls(log_dir):
    return sorted(url.decode() for url in read_visible_files(log_dir).values())


def candidates(spark, *files):
    rows = [
        ("d", seq, None, url, f"pni/ano=2024/{name}")
        for seq, (url, name) in enumerate(files, 1)
    ]
    schema = "dataset string, seq int, name string, url string, object_key string"
    return create_literal_table(spark, rows, schema)


def test_raw_layer_contains_exactly_the_selected_files(spark, lake, lake_dir, odd_dir):
    expected = ExpectedResults(odd_dir)
    responses_df = read_table(spark, odd_dir, "catalog_responses")
    with settings(spark, LARGE_SCALE_CONF), executed_plans(spark) as plans:
        manifest_df = dose_ingestion.ingest_datasets(
            lake, RecordedWebClient(spark, odd_dir), responses_df
        )
    assert "url" in get_shuffled_columns(
        plans
    ) and "payload" not in get_shuffled_columns(plans)
    assert_same_rows(manifest_df.drop("run", "error", "landed_in"), expected.manifest)
    expected_files = {
        entry.object_key: expected.payloads[entry.url] for entry in expected.landed
    }
    assert read_visible_files(lake_dir / "raw") == expected_files
    assert not list((lake_dir / "staging").iterdir())
    assert {row.error for row in manifest_df.collect()} == {
        None,
        "HTTP 404",
        "no answer",
    }
    resource_counts = dict(
        lake.read(layout.DATASET_REPORTS).select("dataset", "n_resources").collect()
    )
    assert (
        resource_counts.keys() == expected.responses.keys()
        and resource_counts["doses-aplicadas-2024"] == 15
    )
    assert (
        lake.read(layout.DISCOVERY_PROBLEMS).filter("dataset = 'pageless'").count() == 1
    )


def test_recorded_files_are_written_once_and_share_one_receipt_file(
    spark, lake, lake_dir, tmp_path, monkeypatch
):
    routes = {f"url{i}": b"%d" % i for i in range(50)}
    recorded_responses = [
        {"url": url, "status": 200, "payload": body} for url, body in routes.items()
    ]
    client = RecordedWebClient(
        spark, write_tables(tmp_path / "web", remote_files=recorded_responses)
    )
    candidates_df = candidates(spark, *((url, url) for url in routes), ("url0", "twin"))
    original_store_files = landing.store_files
    staged_inodes = {}

    def store_files_spy(*args):
        paths = (path for path in (lake_dir / "staging").rglob("*") if path.is_file())
        staged_inodes.update({path.read_bytes(): path.stat().st_ino for path in paths})
        return original_store_files(*args)

    monkeypatch.setattr(landing, "store_files", store_files_spy)
    with stopping(monkeypatch, Lake, "write_partition"), pytest.raises(SimulatedCrash):
        landing.land_files(lake, client, candidates_df)
    partition_dir = lake_dir / "raw/pni/ano=2024"
    assert read_visible_files(partition_dir) == routes | {"twin": b"0"}
    assert [
        url
        for url in routes
        if (partition_dir / url).stat().st_ino != staged_inodes[routes[url]]
    ] == ["url0"]
    assert len(read_visible_files(lake_dir / layout.DOWNLOAD_RECEIPTS)) == 1

    empty_client = RecordedWebClient(
        spark, write_tables(tmp_path / "gone", remote_files=[])
    )
    assert_same_rows(
        landing.land_files(lake, empty_client, candidates_df).select("status"),
        [("ok",)] * 51,
    )


def test_live_ingestion_requests_each_url_once(lake, lake_dir, tmp_path):
    links = [f"/dataset/doses-aplicadas-2024/resource/{name}" for name in "abcda"]
    routes = {
        CATALOG_URL + "doses-aplicadas-2024": 503,
        PORTAL_URL
        + "doses-aplicadas-2024": "".join(f'href="{link}"' for link in links).encode(),
        FILES_URL + "1.zip": b"abc",
        FILES_URL + "2.zip": b"breaks off",
    }
    resources = [
        ("Maio", "1.zip"),
        ("Abril", "1.zip"),
        ("Junho", "2.zip"),
        ("Julho", "3.zip"),
    ]
    for link, (month, file) in zip(links, resources):
        routes["https://portal.example" + link] = (
            f'<h1>{month}</h1>"{FILES_URL}{file}"'.encode()
        )

    manifest_df = dose_ingestion.ingest_year(
        lake, make_fake_web(routes, tmp_path / "log")
    )
    digest = hashlib.sha256(b"abc").hexdigest()
    assert_same_rows(
        manifest_df.select("seq", "name", "status", "sha256", "error"),
        [
            (1, "Abril", "ok", digest, None),
            (2, "Maio", "ok", digest, None),
            (3, "Junho", "failed", None, "ConnectionResetError: connection lost"),
            (4, "Julho", "failed", None, "TimeoutError: timed out"),
        ],
    )
    assert read_visible_files(lake_dir / "raw/pni/ano=2024") == {
        "abril.zip": b"abc",
        "maio.zip": b"abc",
    }
    assert read_requested_urls(tmp_path / "log") == sorted(
        [*routes, FILES_URL + "3.zip"]
    )


def test_rerun_copies_only_missing_corrupt_or_changed_files(
    spark, lake, lake_dir, tmp_path
):
    names = ["kept", "late", "spoilt", "republished", "x" * 300]
    candidates_df = candidates(spark, *((name, name) for name in names))
    routes = dict.fromkeys(names, b"first") | {"late": 500}
    landing.land_files(lake, make_fake_web(routes, tmp_path / "log"), candidates_df)
    partition_dir = lake_dir / "raw/pni/ano=2024"
    (partition_dir / "spoilt").write_bytes(b"frist")
    original_mtime = (partition_dir / "kept").stat().st_mtime_ns

    routes |= {"late": b"", "republished": b"second"}
    manifest_df = landing.land_files(
        lake, make_fake_web(routes, tmp_path / "log"), candidates_df, recheck=True
    )
    assert read_visible_files(partition_dir) == {
        name: routes[name] for name in names[:4]
    }
    assert (partition_dir / "kept").stat().st_mtime_ns == original_mtime
    assert [row.landed_in for row in manifest_df.orderBy("seq").collect()] == [
        1,
        2,
        2,
        2,
        None,
    ]
    assert (
        manifest_df.filter("status = 'failed'")
        .first()
        .error.startswith("could not be stored")
    )


def test_rerun_reuses_files_after_crash_before_manifest_write(
    spark, lake, lake_dir, tmp_path, monkeypatch
):
    client = make_fake_web({"a": b"1"}, tmp_path / "log")
    candidates_df = candidates(spark, ("a", "a.zip"))
    with stopping(monkeypatch, Lake, "write_partition"), pytest.raises(SimulatedCrash):
        landing.land_files(lake, client, candidates_df)
    file = lake_dir / "raw/pni/ano=2024/a.zip"
    original_mtime = file.stat().st_mtime_ns
    assert landing.land_files(lake, client, candidates_df).first().status == "ok"
    assert file.stat().st_mtime_ns == original_mtime
    assert read_requested_urls(tmp_path / "log") == ["a"]


def test_rerun_after_crash_requests_only_incomplete_files(
    spark, lake, lake_dir, tmp_path
):
    routes = {name: name.encode() for name in "abcdef"}
    candidates_df = candidates(spark, *((name, name) for name in routes))
    with pytest.raises(PythonException):
        landing.land_files(
            lake, make_fake_web(routes, tmp_path / "first", stop_in=3), candidates_df
        )
    completed_files = read_visible_files(lake_dir / "raw/pni/ano=2024")
    assert len(completed_files) == 2 and completed_files.items() <= routes.items()

    manifest_df = landing.land_files(
        lake, make_fake_web(routes, tmp_path / "second"), candidates_df
    )
    assert read_requested_urls(tmp_path / "second") == sorted(
        routes.keys() - completed_files.keys()
    )
    assert read_visible_files(lake_dir / "raw/pni/ano=2024") == routes
    assert {row.status for row in manifest_df.collect()} == {"ok"}
    assert not read_visible_files(lake_dir / "staging")


def test_completed_files_are_downloaded_again_only_when_needed(
    spark, lake, lake_dir, tmp_path
):
    routes = {"kept": b"1", "old": b"2", "new": b"3", "late": 500}
    files = [("kept", "k"), ("old", "shared"), ("new", "shared"), ("late", "l")]
    landing.land_files(
        lake, make_fake_web(routes, tmp_path / "first"), candidates(spark, *files)
    )
    partition_dir = lake_dir / "raw/pni/ano=2024"
    (partition_dir / "shared").write_bytes(b"spoilt")

    client = make_fake_web(routes | {"new": 404, "late": b"4"}, tmp_path / "second")
    landing.land_files(lake, client, candidates(spark, *files, ("kept", "another")))
    assert read_requested_urls(tmp_path / "second") == ["late", "new", "old"]
    assert read_visible_files(partition_dir) == {
        "k": b"1",
        "another": b"1",
        "shared": b"2",
        "l": b"4",
    }


def test_storage_error_fails_task_instead_of_marking_file_failed(
    spark, lake, lake_dir, tmp_path
):
    (lake_dir / "raw/pni/ano=2024/a/in the way").mkdir(parents=True)
    client = make_fake_web({"a": b"1"}, tmp_path / "log")
    with pytest.raises(PythonException):
        landing.land_files(lake, client, candidates(spark, ("a", "a")))
    assert lake.last_partition(layout.MANIFESTS) == 0


def test_population_responses_land_as_csv_and_overwrite_by_year(
    spark, lake, lake_dir, odd_dir
):
    responses_df = read_table(spark, odd_dir, "population_responses")
    bodies = [row["body"] for row in read_rows(odd_dir, "population_responses")]
    with executed_plans(spark) as plans:
        outcomes = (
            population.land_responses(lake, responses_df)
            .filter("outcome = 'ok'")
            .collect()
        )
    assert sum("parse_table" in plan for plan in plans) == 1
    expected = []
    for outcome in outcomes:
        records, buffer = json.loads(bodies[outcome.response_id]), io.StringIO()
        rows = [[record.get(key) for key in records[0]] for record in records]
        csv.writer(buffer).writerows([list(records[0]), *rows])
        expected.append(
            (f"ano={outcome.ano}", ".csv", buffer.getvalue().replace("True", "true"))
        )
    files_before = read_visible_files(lake_dir / "raw/ibge/populacao")
    actual = [
        (str(Path(name).parent), Path(name).suffix, data.decode())
        for name, data in files_before.items()
    ]
    assert_same_rows(actual, expected)

    # On the rerun, 2024 has one valid response and every 2021 response is an HTTP error.
    status_col = when(col("ano") == 2021, 500).otherwise(col("status"))
    rerun_df = responses_df.filter("ano = 2021 or response_id = 9").withColumn(
        "status", status_col
    )
    population.land_responses(lake, rerun_df)
    files_after = read_visible_files(lake_dir / "raw/ibge/populacao")
    rewritten = [
        files_after.pop(name)
        for name in list(files_after)
        if name.startswith("ano=2024")
    ]
    assert rewritten == [
        "code,name,value\r\nCódigo,Município,Valor\r\n1000011,,131\r\n".encode()
    ]
    assert files_after == {
        name: data
        for name, data in files_before.items()
        if not name.startswith("ano=2024")
    }


def test_live_population_ingestion(lake, tmp_path):
    url = "https://stats.example/values/t/6579/n6/all/v/9324/p/2024"
    client = make_fake_web(
        {url: '[{"D": "Município"}, {"D": "Açu"}]'.encode()}, tmp_path / "log"
    )
    assert_same_rows(population.ingest_year(lake, client), [(2024, 2024, "ok", 1, "D")])
    assert_same_rows(
        population.read_landed(lake, ["D"]), [(2024, "Município"), (2024, "Açu")]
    )


def test_setup_check_reports_unreachable_endpoints(lake, tmp_path):
    results = check_setup(
        lake, make_fake_web({"https://portal.example": b"up"}, tmp_path / "log")
    )
    assert_same_rows(
        results,
        [
            (lake.root.uri, True, "ok"),
            ("https://portal.example", True, "ok 200"),
            ("https://stats.example", False, "no_answer"),
        ],
    )


@pytest.mark.parametrize(
    ("content_type", "encoding"),
    [("text/html", "utf-8"), ("text/html; charset=latin-1", "latin-1")],
)
def test_http_get_streams_body_and_reports_encoding(
    monkeypatch, content_type, encoding
):
    def fake_send(adapter, request, **kwargs):
        assert kwargs["stream"] and kwargs["timeout"] == 5
        response = requests.Response()
        response.status_code, response.raw, response.request = (
            200,
            io.BytesIO(b"body"),
            request,
        )
        response.headers["Content-Type"] = content_type
        response.encoding = requests.utils.get_encoding_from_headers(response.headers)
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    with http_get("https://portal.example/", 5) as result:
        assert (result.status, b"".join(result.chunks), result.encoding) == (
            200,
            b"body",
            encoding,
        )


def test_http_get_rejects_file_urls():
    with pytest.raises(OSError), http_get(Path(__file__).as_uri(), 5):
        pass
