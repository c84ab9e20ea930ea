"""Live and recorded clients for two web sources: an open-data portal and a statistics office."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import requests
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2, when

from vaxlake.functions.text import empty_to_null
from vaxlake.functions.urls import FIRST_ERROR_STATUS, form_encode, is_success
from vaxlake.operators.joins import prefilter_by_keys
from vaxlake.operators.row_tasks import flat_map_rows
from vaxlake.sources.files import (
    CHUNK_BYTES,
    StagedFile,
    compute_size_and_digest,
    stage_file,
)
from vaxlake.sources.tables import create_literal_table, read_table
from vaxlake.workspace import materialize, create_scratch_folder

DEFAULT_YEAR = 2024

# URL paths for a dataset's API entry and web page on the portal, and for a year's municipal
# population estimates (table 6579, variable 9324) at the statistics office.
CATALOG_PATH = "/api/3/action/package_show?id="
PAGE_PATH = "/dataset/"
POPULATION_PATH = "/values/t/6579/n6/all/v/9324/p/"

# Inactivity timeouts, in seconds, for page, population estimate and file requests.
PAGE_TIMEOUT = 30
POPULATION_TIMEOUT = 60
FILE_TIMEOUT = 300

_DOWNLOAD_RESULT_FIELDS = ["size bigint", "sha256 string", "path string"]


class DownloadSink(Protocol):
    """Stores downloads on an executor and records which ones have completed."""

    def __call__(
        self, url: str, claim: dict | None, chunks: Iterable[bytes]
    ) -> StagedFile:
        """Store the file from `url`, given the optional `claim` attached to its request."""

    def together(self) -> AbstractContextManager:
        """Defer recording downloads until the block exits. Suits files that are cheap to refetch."""


@dataclass(frozen=True)
class Endpoints:
    """Base URLs of the sources and the name prefix of the portal's yearly datasets."""

    portal: str = "https://portal.example"
    statistics: str = "https://stats.example"
    dataset_prefix: str = "doses-aplicadas-"

    def page_url(self, dataset: Column) -> Column:
        return concat(lit(self.portal + PAGE_PATH), dataset)

    def request(
        self, spark: SparkSession, year: int, slug: str | None = None
    ) -> DataFrame:
        """Return a DataFrame containing a single resolved request."""
        return self.resolve(
            create_literal_table(spark, [(year, slug)], "ano int, dataset_slug string")
        )

    def resolve(self, ingest_requests: DataFrame) -> DataFrame:
        """Apply the defaults to each request's `ano` and `dataset_slug`, and add its URLs."""
        year = coalesce("ano", lit(DEFAULT_YEAR))
        default_dataset = concat(lit(self.dataset_prefix), year)
        dataset = coalesce(empty_to_null(col("dataset_slug")), default_dataset)
        return ingest_requests.withColumns(
            {
                "ano": year,
                "dataset": dataset,
                "catalog_url": concat(
                    lit(self.portal + CATALOG_PATH), form_encode(dataset)
                ),
                "page_url": self.page_url(dataset),
                "population_url": concat(lit(self.statistics + POPULATION_PATH), year),
            }
        )


class WebClient(Protocol):
    """Maps DataFrames of requests to DataFrames of responses. Failures are returned as rows.

    Methods that take a DataFrame of `url`s return at most one row per URL. They may include extra
    URLs and omit unknown ones, so callers should join the result back to their own rows.
    """

    endpoints: Endpoints

    def catalogs(self, requests_df: DataFrame) -> DataFrame:
        """Return `dataset`, `ano`, `status`, `body` and `fetch_error` for resolved requests."""

    def populations(self, requests_df: DataFrame) -> DataFrame:
        """Return `response_id`, `ano`, `batch_id`, `status` and `body` for resolved requests."""

    def pages(self, urls_df: DataFrame) -> DataFrame:
        """Return `url`, `status` and `html` for each page."""

    def files(self, urls_df: DataFrame, keep_content: bool = True) -> DataFrame:
        """Return `url`, `status`, `fetch_error` and, on success, `size`, `sha256` and content."""

    def download(
        self, requests_df: DataFrame, sink: DownloadSink, url_substring: str = ""
    ) -> DataFrame:
        """Stream the file for each (`url`, `claim`) to `sink`, keeping its bytes out of the rows.

        Returns `url`, `status`, `fetch_error` and the fields returned by `sink`. Every requested
        URL must contain `url_substring`, which lets a client skip other URLs.
        """


class RecordedWebClient:
    """Replays traffic that was recorded in the input tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, endpoints: Endpoints = Endpoints()
    ):
        self._spark = spark
        self._data_dir = data_dir
        self.endpoints = endpoints

    def catalogs(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self._table("catalog_responses").drop("ano")
        return _deduplicate_datasets(requests_df).join(responses_df, "dataset", "left")

    def populations(self, requests_df: DataFrame) -> DataFrame:
        return self._table("population_responses").join(
            requests_df.select("ano"), "ano", "left_semi"
        )

    def pages(self, urls_df: DataFrame) -> DataFrame:
        return prefilter_by_keys(self._table("portal_pages"), urls_df.select("url"))

    def files(self, urls_df: DataFrame, keep_content: bool = True) -> DataFrame:
        payload = when(is_success(col("status")), col("payload"))
        files_df = prefilter_by_keys(
            self._table("remote_files"), urls_df.select("url")
        ).select(
            "url",
            "status",
            lit(None).cast("string").alias("fetch_error"),
            length(payload).cast("bigint").alias("size"),
            sha2(payload, 256).alias("sha256"),
            payload.alias("payload"),
        )
        return files_df if keep_content else files_df.drop("payload")

    def download(
        self, requests_df: DataFrame, sink: DownloadSink, url_substring: str = ""
    ) -> DataFrame:
        # Joining claims to the recorded files would shuffle the payloads, so no claim is passed.
        def replay_download(url: str, payload: bytes | None) -> Iterator[tuple]:
            staged_file = (
                (None, None, None) if payload is None else sink(url, None, [payload])
            )
            yield None, *staged_file

        recorded_df = self._table("remote_files").filter(
            col("url").contains(url_substring)
        )
        files_df = prefilter_by_keys(recorded_df, requests_df.select("url")).withColumn(
            "payload", when(is_success(col("status")), col("payload"))
        )
        schema = ", ".join(["fetch_error string", *_DOWNLOAD_RESULT_FIELDS])
        arg_columns = ["url", "payload"]
        passthrough_columns = ["url", "status"]
        return materialize(
            flat_map_rows(
                files_df,
                replay_download,
                arg_columns,
                passthrough_columns,
                schema,
                sink.together,
            )
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


class HttpResponse(NamedTuple):
    """An HTTP response whose body has not been read yet."""

    status: int
    chunks: Iterable[bytes]
    encoding: str = "utf-8"


Transport = Callable[[str, float], AbstractContextManager[HttpResponse]]


@contextmanager
def http_get(url: str, timeout: float) -> Iterator[HttpResponse]:
    """Send a GET request. Only HTTP(S) works, so a catalog can't point at an executor's files."""
    with requests.get(url, timeout=timeout, stream=True) as response:
        has_charset = "charset" in response.headers.get("Content-Type", "").lower()
        encoding = response.encoding if has_charset else "utf-8"
        yield HttpResponse(
            response.status_code, response.iter_content(CHUNK_BYTES), encoding
        )


class _RequestError(Exception):
    """A network or server failure, as opposed to a storage failure while saving the response."""


def _stream_response(
    transport: Transport, url: str, timeout: int
) -> Iterator[HttpResponse | bytes]:
    """Yield the response to a request, followed by the chunks of its body."""
    try:
        with transport(url, timeout) as response:
            yield response
            yield from response.chunks
    except (OSError, ValueError) as exc:
        raise _RequestError(f"{type(exc).__name__}: {exc}") from exc


class LiveWebClient:
    """Fetches from the network on the executors, with at most `connections` concurrent requests.

    Responses are materialized in the shared folder before they are returned, so later actions never
    repeat a request. Files are streamed there and referenced by `path` rather than held in rows. A
    failed request is returned as a row, but a storage error fails the task so that Spark retries it.
    """

    def __init__(
        self,
        endpoints: Endpoints = Endpoints(),
        connections: int = 8,
        transport: Transport = http_get,
    ):
        self.endpoints = endpoints
        self._connections = connections
        self._transport = transport

    def catalogs(self, requests_df: DataFrame) -> DataFrame:
        urls_df = _deduplicate_datasets(requests_df).withColumnRenamed(
            "catalog_url", "url"
        )
        return self._fetch(urls_df, PAGE_TIMEOUT, _read_text, ["body string"])

    def populations(self, requests_df: DataFrame) -> DataFrame:
        urls_df = requests_df.select("ano", col("population_url").alias("url"))
        responses_df = self._fetch(
            urls_df, POPULATION_TIMEOUT, _read_text, ["body string"]
        )
        # The statistics office returns one response per year, so the year is the response ID.
        return responses_df.withColumns(
            {
                "response_id": col("ano").cast("bigint"),
                "batch_id": lit(0).cast("bigint"),
            }
        )

    def pages(self, urls_df: DataFrame) -> DataFrame:
        return self._fetch(
            urls_df.select("url"), PAGE_TIMEOUT, _read_text, ["html string"]
        )

    def files(self, urls_df: DataFrame, keep_content: bool = True) -> DataFrame:
        urls_df = urls_df.select("url")
        if not keep_content:
            return self._fetch(
                urls_df,
                FILE_TIMEOUT,
                lambda response: compute_size_and_digest(response.chunks),
                _DOWNLOAD_RESULT_FIELDS[:2],
            )
        download_dir = create_scratch_folder(urls_df.sparkSession, "downloads").uri
        return self._fetch(
            urls_df,
            FILE_TIMEOUT,
            lambda response: stage_file(response.chunks, download_dir),
            _DOWNLOAD_RESULT_FIELDS,
        )

    def download(
        self, requests_df: DataFrame, sink: DownloadSink, url_substring: str = ""
    ) -> DataFrame:
        def write_to_sink(answer: HttpResponse, url: str, claim: dict | None) -> tuple:
            return sink(url, claim, answer.chunks)

        arg_columns = ["url", "claim"]
        responses_df = self._fetch(
            requests_df.select(arg_columns),
            FILE_TIMEOUT,
            write_to_sink,
            _DOWNLOAD_RESULT_FIELDS,
            arg_columns,
        )
        return responses_df.drop("claim")

    def _fetch(
        self,
        urls_df: DataFrame,
        timeout: int,
        handler: Callable[..., tuple],
        fields: Sequence[str],
        arg_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Fetch each URL and add the `fields` that `handler` returns for successful responses.

        `handler` is called with the response, followed by the row's values for `arg_columns`.
        """
        transport = self._transport

        def fetch_url(url: str, *args) -> Iterator[tuple]:
            status = None
            error = None
            values = (None,) * len(fields)
            try:
                with closing(_stream_response(transport, url, timeout)) as stream:
                    response = next(stream)._replace(chunks=stream)
                    status = response.status
                    if status < FIRST_ERROR_STATUS:
                        values = handler(response, *args)
            except _RequestError as exc:
                error = str(exc)
            yield status, error, *values

        repartitioned_df = urls_df.distinct().repartition(self._connections, "url")
        schema = ", ".join(["status int", "fetch_error string", *fields])
        responses_df = flat_map_rows(
            repartitioned_df, fetch_url, ["url", *arg_columns], urls_df.columns, schema
        )
        return materialize(responses_df)


def filter_successful_downloads(remote_files: DataFrame) -> DataFrame:
    """Return the recorded downloads that succeeded, including empty files."""
    return remote_files.filter(is_success(col("status")) & col("payload").isNotNull())


def _read_text(answer: HttpResponse) -> tuple[str]:
    try:
        return (b"".join(answer.chunks).decode(answer.encoding, "replace"),)
    except LookupError as exc:
        raise _RequestError(f"LookupError: {exc}") from exc


def _deduplicate_datasets(requests_df: DataFrame) -> DataFrame:
    return requests_df.groupBy("dataset", "catalog_url").agg(F.max("ano").alias("ano"))
