"""Download files to their object keys in the raw layer, checkpointing so interrupted runs can resume.

When a task finishes a download, it commits the file immediately if it is the top-ranked candidate
for its key, and writes a receipt as a checkpoint. The next run reads the receipts and earlier
manifests before making any requests. All decisions use names and checksums; file contents are never
shuffled.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)

from vaxlake import layout
from vaxlake.functions.urls import is_http_error
from vaxlake.ingestion.selection import DOSE_FILE_FOLDER
from vaxlake.operators.joins import skew_join
from vaxlake.operators.ordering import top_n_per_group
from vaxlake.sources.files import (
    StagedFile,
    InvalidFileNameError,
    list_files,
    make_subfolder,
    commit_staged_file,
    stage_file,
    store_files,
    compute_file_digests,
)
from vaxlake.sources.folders import Folder
from vaxlake.sources.lake import STAGING_DIR, Lake
from vaxlake.sources.tables import create_literal_table
from vaxlake.sources.web import WebClient
from vaxlake.workspace import Materializer, scratch_tables

CANDIDATE_KEY = ("dataset", "seq")

_RECEIPT_SCHEMA = "url string, size bigint, sha256 string"
_EXISTING_FILE_SCHEMA = "object_key string, held string, recorded struct<dataset: string, seq: int>, landed_in int"


def land_files(
    lake: Lake,
    web: WebClient,
    candidates: DataFrame,
    recheck: bool = False,
    precedence: Sequence[str] = CANDIDATE_KEY,
    marker: str = "",
) -> DataFrame:
    """Download the candidates, store one file per object key, and write and return the run's manifest.

    Among downloads that share a key, the last by `precedence` is marked 'ok' and the rest
    'superseded'. A failed download is marked 'failed' with its `error` and does not abort the run.

    A URL completed by an earlier or interrupted run is downloaded again only if its file is needed
    and is missing or has the wrong checksum. Set `recheck` to download every URL and detect
    republished files. `marker` is a substring common to all the URLs.
    """
    run_id = lake.last_partition(layout.MANIFESTS) + 1
    raw_dir = lake.root / layout.RAW
    receipts_dir = lake.root / f"{layout.DOWNLOAD_RECEIPTS}/{run_id}"
    with (
        scratch_tables(lake.spark) as persist,
        (lake.root / STAGING_DIR).working_child(
            f"landing-{uuid.uuid4().hex}"
        ) as staging_dir,
    ):
        sink = _StagingDownloadSink(raw_dir.uri, receipts_dir.uri, staging_dir.uri)
        existing_files = _get_existing_files(lake, candidates, persist)
        downloads = _read_completed_downloads(lake, receipts_dir, persist, recheck)
        top_candidates = _deduplicate_by_object_key(candidates, precedence).join(
            existing_files, "object_key", "left"
        )
        pending = _assign_key_claims(candidates, top_candidates).join(
            downloads, "url", "left_anti"
        )
        while True:
            new_downloads = pending.select("url").join(
                web.download(pending, sink, marker), "url", "left"
            )
            prior_downloads = downloads.join(pending, "url", "left_anti")
            downloads = persist(
                new_downloads.unionByName(prior_downloads, allowMissingColumns=True)
            )
            attempts = skew_join(
                candidates, downloads, ["url"], "left", spread_by=CANDIDATE_KEY
            )
            winners = persist(
                _select_winning_downloads(
                    attempts, existing_files, precedence, raw_dir, run_id
                )
            )
            # These were downloaded in an earlier run, but no valid copy remains, so fetch them again.
            missing = winners.filter(col("needs_copy") & col("path").isNull())
            if missing.isEmpty():
                break
            pending = _assign_key_claims(missing, missing)

        copy_results = store_files(winners.filter("needs_copy"), raw_dir, staging_dir)
        winner_keys = winners.select("object_key", "winner", "landed_in")
        outcomes = persist(winner_keys.join(copy_results, "object_key", "left"))
        lake.write_partition(
            layout.MANIFESTS, run_id, _build_manifest(attempts, outcomes)
        )
    return lake.read_partition(layout.MANIFESTS, run_id)


def landed_files(lake: Lake) -> DataFrame:
    """Return the latest 'ok' manifest entry for each object key, with the file's `path`."""
    entries = _read_committed_manifests(lake).filter(col("status") == "ok")
    path = concat(lit(f"{(lake.root / layout.RAW).uri}/"), "object_key")
    return top_n_per_group(entries, ["object_key"], [desc("run")]).withColumn(
        "path", path
    )


def audit_raw_files(lake: Lake) -> DataFrame:
    """Read every stored dose file and return its key, year, size, SHA-256 and the run that landed it."""
    year = regexp_extract("object_key", r"/ano=([^/]*)/", 1).try_cast("int")
    return (
        compute_file_digests(_list_stored_files(lake), ["object_key"])
        .join(
            landed_files(lake).select("object_key", "landed_in"), "object_key", "left"
        )
        .select("object_key", year.alias("ano"), "size", "sha256", "landed_in")
    )


class _StagingDownloadSink:
    """Stages downloads in a per-task folder and writes their receipts."""

    def __init__(self, raw_uri: str, receipts_uri: str, staging_uri: str):
        self._raw_uri = raw_uri
        self._receipts_uri = receipts_uri
        self._staging_uri = staging_uri
        self._own_uri: str | None = None
        self._waiting: list[str] | None = None

    def __call__(
        self, url: str, claim: dict | None, chunks: Iterable[bytes]
    ) -> StagedFile:
        size, sha256, path = self._stage(chunks)
        if claim and claim["held"] != sha256:
            # A key that is not a valid file name is reported later, when the winners are copied.
            with suppress(InvalidFileNameError):
                commit_staged_file(
                    path, target_path := f"{self._raw_uri}/{claim['object_key']}"
                )
                path = target_path
        receipt = json.dumps({"url": url, "size": size, "sha256": sha256})
        if self._waiting is None:
            self._record([receipt], hashlib.sha256(url.encode()).hexdigest())
        else:
            self._waiting.append(receipt)
        return StagedFile(size, sha256, path)

    @contextmanager
    def together(self) -> Iterator[None]:
        self._waiting = receipts = []
        try:
            yield
        finally:
            self._waiting = None
            if receipts:
                self._record(receipts, uuid.uuid4().hex)

    def _stage(self, chunks: Iterable[bytes]) -> StagedFile:
        self._own_uri = self._own_uri or make_subfolder(self._staging_uri)
        return stage_file(chunks, self._own_uri)

    def _record(self, receipts: list[str], name: str) -> None:
        staged = self._stage(["\n".join(receipts).encode()])
        commit_staged_file(staged.path, f"{self._receipts_uri}/{name}.json")


def _read_committed_manifests(lake: Lake) -> DataFrame:
    return lake.read(layout.MANIFESTS).filter(
        col("run") <= lake.last_partition(layout.MANIFESTS)
    )


def _read_completed_downloads(
    lake: Lake, receipts_dir: Folder, persist: Materializer, recheck: bool
) -> DataFrame:
    """Return `size` and `sha256` for each URL whose latest download succeeded; empty if `recheck`."""
    next_run_id = lake.last_partition(layout.MANIFESTS) + 1
    if recheck or (next_run_id == 1 and not receipts_dir.exists()):
        return create_literal_table(lake.spark, [], _RECEIPT_SCHEMA)
    history = _read_committed_manifests(lake).select("url", "size", "sha256", "run")
    if receipts_dir.exists():
        checkpointed = lake.spark.read.schema(_RECEIPT_SCHEMA).json(receipts_dir.uri)
        history = history.union(checkpointed.withColumn("run", lit(next_run_id)))
    return persist(
        top_n_per_group(history, ["url"], [desc("run"), desc("sha256")])
        .drop("run")
        .dropna()
    )


def _list_stored_files(lake: Lake) -> DataFrame:
    raw_dir = lake.root / layout.RAW
    files = list_files(lake.spark, raw_dir / DOSE_FILE_FOLDER)
    return files.withColumn("object_key", substr("path", lit(len(raw_dir.uri) + 2)))


def _get_existing_files(
    lake: Lake, candidates: DataFrame, persist: Materializer
) -> DataFrame:
    """Return the stored file's checksum (`held`) per candidate key, with any matching manifest entry."""
    if not (lake.root / layout.RAW / DOSE_FILE_FOLDER).exists():
        return create_literal_table(lake.spark, [], _EXISTING_FILE_SCHEMA)
    stored_files = _list_stored_files(lake).join(
        candidates.select("object_key").distinct(), "object_key"
    )
    manifest_entries = landed_files(lake).select(
        "object_key", "sha256", struct(*CANDIDATE_KEY).alias("recorded"), "landed_in"
    )
    digests = compute_file_digests(stored_files, ["object_key"]).join(
        manifest_entries, ["object_key", "sha256"], "left"
    )
    return persist(digests.withColumnRenamed("sha256", "held").drop("size"))


def _deduplicate_by_object_key(rows: DataFrame, precedence: Sequence[str]) -> DataFrame:
    return top_n_per_group(rows, ["object_key"], [desc(name) for name in precedence])


def _assign_key_claims(requested: DataFrame, top_candidates: DataFrame) -> DataFrame:
    """Return one row per `url`, with a `claim` on the key, if any, to commit its download to."""
    claims = top_candidates.select("url", struct("object_key", "held").alias("claim"))
    urls = claims.unionByName(requested.select("url"), allowMissingColumns=True)
    return urls.groupBy("url").agg(F.min("claim").alias("claim"))


def _select_winning_downloads(
    attempts: DataFrame,
    existing_files: DataFrame,
    precedence: Sequence[str],
    raw_dir: Folder,
    run_id: int,
) -> DataFrame:
    """Return each key's `winner`, with its `needs_copy` flag, source `path` and `landed_in` run."""
    candidate_key = struct(*CANDIDATE_KEY)
    target_path = concat(lit(f"{raw_dir.uri}/"), "object_key")
    is_unchanged = col("sha256").eqNullSafe(col("held"))
    is_committed = is_unchanged | col("path").eqNullSafe(target_path)
    prior_run_id = when(
        is_unchanged & (col("recorded") == candidate_key), col("landed_in")
    )
    deduplicated = _deduplicate_by_object_key(
        attempts.dropna(subset=["sha256"]), precedence
    )
    winners = deduplicated.join(existing_files, "object_key", "left")
    copy_sources = (
        winners.filter(is_committed)
        .groupBy("url")
        .agg(F.min(target_path).alias("copy"))
    )
    return winners.join(copy_sources, "url", "left").select(
        "object_key",
        "url",
        "held",
        candidate_key.alias("winner"),
        (~is_committed).alias("needs_copy"),
        coalesce("path", "copy").alias("path"),
        coalesce(prior_run_id, lit(run_id)).alias("landed_in"),
    )


def _build_manifest(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    http_status = col("status")
    download_error = coalesce(
        when(is_http_error(http_status), concat(lit("HTTP "), http_status)),
        "fetch_error",
        lit("no answer"),
    )
    error = when(col("sha256").isNull(), download_error).otherwise(col("store_error"))
    succeeded = col("error").isNull()
    is_winner = succeeded & (struct(*CANDIDATE_KEY) == col("winner"))
    return (
        skew_join(attempts, outcomes, ["object_key"], "left", spread_by=CANDIDATE_KEY)
        .withColumn("error", error)
        .withColumns(
            {
                "status": when(is_winner, "ok")
                .when(succeeded, "superseded")
                .otherwise("failed"),
                "size": when(succeeded, col("size")),
                "sha256": when(succeeded, col("sha256")),
                "landed_in": when(is_winner, col("landed_in")),
            }
        )
    )
